"""Tables that are merged into, of which a merge rewrites only the parts that it touches.

A table is split into parts, such as hash buckets of a key or days. Every part
has two places. A merge writes the touched parts whole into the places not in
use and then logs them as current, so a job that stops on the way leaves the
table as it was, and running it again overwrites what it had begun. One job at
a time may merge into a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_PARTS = 32


def hash_part(*key: str, parts: int = HASH_PARTS) -> Column:
    """A part number by the hash of a key; more parts make smaller rewrites."""
    return F.pmod(F.xxhash64(*key), F.lit(parts))


class PartitionedTable:
    """A table at ``path`` that merges change part by part."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def places(self) -> dict[str, int]:
        """The place in use of each part."""
        try:
            log = self.spark.read.schema("part string, place int, merge long").parquet(f"{self.path}/log")
        except AnalysisException as err:
            if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return {}
            raise
        return {r.part: r.place for r in log.groupBy("part").agg(F.max_by("place", "merge").alias("place")).collect()}

    def read(self, places: dict[str, int], parts: Iterable[str]) -> DataFrame | None:
        paths = [f"{self.path}/parts/_place={places[p]}/_part={p}" for p in parts if p in places]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths).where("_live").drop("_live") if paths else None

    def current(self) -> DataFrame | None:
        """All rows, or None before the first merge."""
        places = self.places()
        return self.read(places, places)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace a table that is kept in one part; returns the table, which has the columns of ``rows`` even if there are none."""
        return self.merge(rows, F.lit("all"), lambda _, new: new, ["all"])

    def merge(self, changes: DataFrame, part: Column, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
              touched: list[str] | None = None, arranged: bool = False) -> DataFrame:
        """Replace the rows of the parts that ``changes`` touch by ``combine(their rows, changes)``; returns the table.

        ``part`` gives a row's part, of letters, digits and dashes; combined
        rows must stay in the parts touched. These are found by a pass over
        the changes unless ``touched`` names them. Combined rows are shuffled
        by part before they are written, unless they come ``arranged``, with
        few parts in each partition.
        """
        places = self.places()
        if touched is None:
            touched = [r[0] for r in changes.select(part.cast("string")).distinct().collect()]
        rows = combine(self.read(places, touched), changes)
        if touched:
            target = self.spark.createDataFrame([(p, 1 - places.get(p, 1)) for p in touched], "_part string, _place int")
            placed = rows.withColumn("_part", part.cast("string")).join(F.broadcast(target), "_part").withColumn("_live", F.lit(True))
            # A marker row per part, so that parts left without rows are overwritten too.
            marked = placed.unionByName(target.coalesce(1).withColumn("_live", F.lit(False)), allowMissingColumns=True)
            ((marked if arranged else marked.hint("rebalance", "_part"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_place", "_part").parquet(f"{self.path}/parts"))
            number = self.spark.read.parquet(f"{self.path}/log").agg(F.max("merge")).first()[0] + 1 if places else 1
            (target.select(F.col("_part").alias("part"), F.col("_place").alias("place"), F.lit(number).cast("long").alias("merge"))
             .coalesce(1).write.mode("append").parquet(f"{self.path}/log"))
        state = self.current()
        return rows if state is None else state
