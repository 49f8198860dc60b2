"""Land the results of a list of queries, whatever their columns, and describe every column."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep.operators import audit as au
from scorekeep.operators.state import PartitionedTable
from scorekeep.plans.audit import query_lists
from scorekeep.sources import files
from scorekeep.sources.connector import read_query, stringify_options
from scorekeep.streaming.sources import stream_dir

PROFILE_SCHEMA = "batch_id bigint, query_index int, column_pos int, column_name string, data_type string, row_count bigint, null_count bigint"


def storable(df: DataFrame) -> DataFrame:
    """``df`` with names that differ whatever their case, and types that files can hold."""
    columns, taken = [], set()
    for pos, (name, field) in enumerate(zip([f"_{i}" for i in range(len(df.columns))], df.schema, strict=True), 1):
        unique = field.name
        while not unique or unique.lower() in taken:
            unique = f"{unique}_{pos}"
        taken.add(unique.lower())
        column = F.col(name)
        if isinstance(field.dataType, (T.NullType, T.CalendarIntervalType)):
            column = column.cast("string")
        columns.append(column.alias(unique))
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]).select(*columns)


def profile_columns(landed: DataFrame) -> tuple[int, list[int]]:
    """Rows of a landed result and the nulls in each of its columns, in one pass."""
    names = [f"_{i}" for i in range(len(landed.columns))]
    counts = landed.toDF(*names).agg(F.count("*"), *[F.count(n) for n in names]).first()
    return counts[0], [counts[0] - n for n in counts[1:]]


def without_values(text: str | None, options: Mapping[str, str]) -> str | None:
    """``text`` with every option value blotted out; short values only where they stand alone."""
    for value in sorted(filter(None, options.values()), key=len, reverse=True):
        pattern = re.escape(value) if len(value) > 3 else rf"(?<!\w){re.escape(value)}(?!\w)"
        text = text and re.sub(pattern, "***", text)
    return text


class QueryLanding:
    """Landed results under a folder: a table for each query of a list, the outcomes, and a description of all columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def result(self, batch_id: int, query_index: int) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/results/{batch_id}-{query_index}")

    def land(self, read: Callable[[str], DataFrame], batch_id: int, rows: list, options: Mapping[str, str]) -> tuple[list[tuple], list[tuple]]:
        """Run one list; returns the descriptions of all landed columns, and one outcome per query."""
        columns, outcomes = [], []
        for row in rows:
            table, described = self.result(batch_id, row.query_index), []

            def run(row=row, table=table, described=described) -> int:
                found = read(row.query_text)
                count, nulls = profile_columns(table.replace(storable(found)))
                described += [(batch_id, row.query_index, pos, field.name, field.dataType.simpleString(), count, missing)
                              for pos, (field, missing) in enumerate(zip(found.schema, nulls, strict=True), 1)]
                return count

            outcome = au.record_outcome(self.spark, row.query_index, row.query_text, "land", run)
            if outcome.status == au.FAILED and table.places():  # what an earlier run landed no longer holds
                table.replace(self.spark.createDataFrame([], "nothing string"))
            outcome.error_message = without_values(outcome.error_message, options)
            outcome.errors = [{**e, "message": without_values(e["message"], options)} for e in outcome.errors]
            columns += described
            outcomes.append(outcome.as_row(batch_id))
        return columns, outcomes


def connector_query_landing(spark: SparkSession, folder: str, fmt: str | None = None, options: Mapping | None = None, query_key: str = "query",
                            root: str | None = None) -> DataFrame:
    """Run each listed query through a connector, land its full result and describe the landed columns.

    ``fmt`` names the connector, which gets ``options`` as text and the query
    under ``query_key``. Without one, the folder's own tables are queried. A
    failed query lands nothing and doesn't stop the others; its error is among
    the outcomes, without option values. Landing a list again replaces its results.
    """
    lists = [(batch, [r for r in rows if (r.mode or "").strip().lower() == "spark"]) for batch, rows in query_lists(spark, folder)]
    lists = [(batch, rows) for batch, rows in lists if rows]
    if not lists:
        raise au.EmptyQueryListError("there are no queries to land")
    texts = stringify_options(options)
    if fmt is None:
        files.register_views(spark, folder)
        read = au.read_only_sql(spark)
    else:
        read = lambda query: read_query(spark, fmt, query, texts, query_key)
    landing = QueryLanding(spark, root or stream_dir(spark, "connector_query_landing", folder))
    landed = [landing.land(read, batch, rows, texts) for batch, rows in lists]
    outcomes = spark.createDataFrame([o for _, part in landed for o in part], au.OUTCOME_SCHEMA)
    PartitionedTable(spark, f"{landing.root}/outcomes").replace(outcomes)
    return PartitionedTable(spark, f"{landing.root}/columns").replace(spark.createDataFrame([c for part, _ in landed for c in part], PROFILE_SCHEMA))
