"""Consecutive numbering of rows in their current physical order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_in_place(df: DataFrame, col: str) -> DataFrame:
    """Add ``col`` = 1..n following partition order, then row order inside each partition.

    The same scheme as ``RDD.zipWithIndex`` expressed with DataFrame
    operators: per-partition counts (one row per partition) are turned into
    start offsets and broadcast back.
    """
    cols = df.columns
    ided = df.withColumn("_row_id", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright(F.col("_row_id"), 33),
        "_pos": F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)),
    })
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return ided.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_start") + F.col("_pos") + F.lit(1)).cast("bigint").alias(col))
