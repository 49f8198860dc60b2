"""Triage control rows continuously as new runs land, appending to a Parquet table.

The transformation is stateless, so the file sink's commit log makes the
output exactly-once: a restart resumes from the checkpoint and never writes
a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorekeep.operators import assessment as asm
from scorekeep.sources import catalog
from scorekeep.streaming.sources import stream_dir, table_stream

RUN = ("workspace_id", "run_id")


def triage_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Triaged controls with workspace and run from per-table control streams."""
    return asm.triage_controls(asm.conform_controls(asm.controls_by_pillar(streams), RUN))


def start(spark: SparkSession, folder: str, sink: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    streams = {name: table_stream(spark, folder, name) for name in catalog.CONTROL_TABLES}
    writer = (triage_stream(streams).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def streaming_controls_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Process every control row landed so far and return the sink table."""
    root = stream_dir(spark, "streaming_controls_triage", folder)
    q = start(spark, folder, f"{root}/triaged_controls", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/triaged_controls")
