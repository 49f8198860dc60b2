"""Structured Streaming versions of the incremental jobs.

Each job reads landed tables as file streams, keeps its progress in a
checkpoint folder under the cluster's shared root, and writes either through
Spark's exactly-once file sink or through ``foreachBatch`` writes keyed by
batch id, so a replayed micro-batch overwrites exactly what it wrote before.
"""
