"""Jobs: each reads a folder of tables (``<table>.parquet``) and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can run as written on any folder of assessment or remote-query tables.
Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant, written for DuckDB over views named like the tables.
"""
