"""scorekeep: assessment scorecards and remote-query ingestion on Spark.

The package turns scored architecture-assessment controls into triaged,
ranked remediation plans and scorecard snapshots, and reads, decodes and
audits the results of remote SQL queries. Every step is a DataFrame
transformation, so the work is planned by Catalyst and spread over the
cluster; nothing is collected to the driver except bounded results.

Layout:
    functions/  Column expressions (status, triage, display, numbers, clock, text)
    sources/    Catalog scans, connector, JDBC and REST readers, page decoding
    operators/  DataFrame -> DataFrame building blocks
    plans/      Jobs that read a folder of tables and return a result
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.3.0"
