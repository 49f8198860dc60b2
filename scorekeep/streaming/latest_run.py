"""Keep each workspace's latest reload run as runs are logged.

Repeated deliveries of a run are dropped by ``dropDuplicates`` on
(workspace_id, run_id); the per-workspace aggregate keeps the run with the
largest id and the number of distinct runs. State holds one small row per
run and per workspace. Each micro-batch's complete result replaces the
state table, so a replayed batch gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorekeep.operators.state import PartitionedTable
from scorekeep.sources import catalog
from scorekeep.streaming.sources import stream_dir, table_stream


def latest_run_stream(run_log: DataFrame) -> DataFrame:
    runs = run_log.dropDuplicates(["workspace_id", "run_id"])
    return runs.groupBy("workspace_id").agg(
        F.max(F.struct("run_id", "status", "finished_at")).alias("latest"),
        F.count(F.lit(1)).alias("runs"))


def start(spark: SparkSession, folder: str, table: PartitionedTable, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    def commit(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch.select("workspace_id", "latest.run_id", "latest.status", "latest.finished_at", "runs"))

    writer = (latest_run_stream(table_stream(spark, folder, catalog.RUN_LOG)).writeStream
              .outputMode("complete").foreachBatch(commit).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Process every run-log row landed so far and return the latest run per workspace."""
    root = stream_dir(spark, "streaming_latest_run", folder)
    table = PartitionedTable(spark, f"{root}/latest_runs")
    start(spark, folder, table, f"{root}/checkpoint").awaitTermination()
    return table.current()
