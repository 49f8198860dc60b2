"""Query-list audits over the tables of a folder, visible under their own names.

``audit_queries`` holds submitted lists: one row per query, ``batch_id``
naming the list and ``query_index`` its position. The list table is a small
control table (one row per submitted query), so it is read on the driver to
drive the runs; every query itself runs as a distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep import session as sess
from scorekeep.operators import audit as au
from scorekeep.sources import files

LISTS = "audit_queries"
# Query-list modes: 'spark' reads each result in full, 'jdbc' fetches a sample.
MODE_OF = {"spark": au.COUNT, "jdbc": au.SAMPLE}

RESULT_COLUMNS = ("batch_id", "query_index", "status", "row_count", "error_message", "query", "elapsed_ms",
                  "started_at_utc", "finished_at_utc")
REJECTED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True),
                                T.StructField("mode", T.StringType(), True),
                                T.StructField("reason", T.StringType(), False)])


def query_lists(spark: SparkSession, folder: str) -> list[tuple[int, list]]:
    """Submitted lists in batch order, each in index order; repeated rows count once."""
    lists = files.read_table(spark, folder, LISTS).dropDuplicates(["batch_id", "query_index"])
    rows = lists.orderBy("batch_id", "query_index").collect()
    batches: dict[int, list] = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append(r)
    return list(batches.items())


def _run_lists(spark: SparkSession, folder: str, mode_for_batch) -> tuple[DataFrame, DataFrame]:
    files.register_views(spark, folder)
    read = au.read_only_sql(spark)
    outcomes, rejected = [], []
    lists = query_lists(spark, folder)
    if not lists:
        raise au.EmptyQueryListError("there are no queries to audit")
    for batch_id, rows in lists:
        mode, label, reason = mode_for_batch(rows)
        if reason:
            rejected.append((batch_id, label, reason))
            continue
        for r in rows:
            o = au.run_one(spark, read, r.query_index, r.query_text, mode, r.sample_rows)
            o.mode = label
            outcomes.append(o.as_row(batch_id))
    result = spark.createDataFrame(outcomes, au.OUTCOME_SCHEMA)
    return result, spark.createDataFrame(rejected, REJECTED_SCHEMA)


def audit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Run every listed query in full, counting all its rows; one outcome per query."""
    result, _ = _run_lists(spark, folder, lambda rows: (au.COUNT, au.COUNT, None))
    return result.select(*RESULT_COLUMNS)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch up to each list's sample size of rows from every listed query."""
    result, _ = _run_lists(spark, folder, lambda rows: (au.SAMPLE, au.SAMPLE, None))
    return result.select(*RESULT_COLUMNS)


def audit_error_chain(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed query of a full-count audit, its chain of errors, one row per link."""
    result, _ = _run_lists(spark, folder, lambda rows: (au.COUNT, au.COUNT, None))
    failed = result.where(F.col("status") == au.FAILED)
    return failed.select("batch_id", "query_index", "query", F.explode("errors").alias("e")).select(
        "batch_id", "query_index", "e.depth", "e.error_class", "e.sql_state", "e.condition", "e.vendor_code",
        "e.message", "query")


def batch_mode(rows) -> tuple[str | None, str | None, str | None]:
    """(audit mode, normalised label, rejection reason) of one list."""
    labels = {(r.mode or "").strip().lower() for r in rows}
    if len(labels) != 1:
        return None, None, f"mixed modes {sorted(labels)}"
    label = labels.pop()
    if label not in MODE_OF:
        return None, label, f"unknown mode {label!r}"
    return MODE_OF[label], label, None


def run_query_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(outcomes, rejected batches) of every submitted list, each run in its own mode."""
    return _run_lists(spark, folder, batch_mode)


def query_batch_audit(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run each list in its mode, publish the outcome table and the rejected batches."""
    out = output_dir or sess.output_dir(spark, "query_batch_audit")
    result, rejected = run_query_batches(spark, folder)
    result.write.mode("overwrite").parquet(f"{out}/outcomes")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_batches")
    return spark.read.parquet(f"{out}/outcomes").select(
        "batch_id", "query_index", "mode", *RESULT_COLUMNS[2:])
