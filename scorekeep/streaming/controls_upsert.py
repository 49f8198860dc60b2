"""Maintain the current-state control table continuously as runs land.

Each micro-batch of control rows is triaged and merged into the parts of the
state table that it touches (largest run per key wins, ties broken by the
remaining columns). The merge is idempotent, so a replayed micro-batch gives
the same state again, and restarting from the checkpoint loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorekeep.operators.state import PartitionedTable
from scorekeep.operators.upsert import apply_runs
from scorekeep.sources import catalog
from scorekeep.streaming.controls_triage import triage_stream
from scorekeep.streaming.sources import stream_dir, table_stream


def start(spark: SparkSession, folder: str, table: PartitionedTable, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    streams = {name: table_stream(spark, folder, name) for name in catalog.CONTROL_TABLES}
    writer = (triage_stream(streams).writeStream.foreachBatch(lambda batch, _: apply_runs(table, batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_controls_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every control row landed so far into the current-state table and return it."""
    root = stream_dir(spark, "streaming_controls_upsert", folder)
    table = PartitionedTable(spark, f"{root}/current_controls")
    start(spark, folder, table, f"{root}/checkpoint").awaitTermination()
    return table.current()
