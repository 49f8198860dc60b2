"""Audit of query lists: run each query, record its outcome, never stop at a failure.

The loop over a list runs on the driver, one query at a time as the lists
are meant to be run; every scan, count and sample inside it is a
distributed Spark job. Results are materialised to the ``noop`` sink so
every column of every row is evaluated, and counted by an observed metric
in the same pass. Queries are wrapped as a derived table, so only a single
read-only query can run: statements that would change a table, and text
holding two statements, fail to parse instead.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep.functions import clock

COUNT, SAMPLE = "count", "sample"
SUCCESS, FAILED = "SUCCESS", "FAILED"
DEFAULT_SAMPLE_ROWS = 20
DEFAULT_TIMEOUT_S = 900

ERROR_STRUCT = T.StructType([
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("error_class", T.StringType(), True),
    T.StructField("sql_state", T.StringType(), True),
    T.StructField("condition", T.StringType(), True),
    T.StructField("vendor_code", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("query_index", T.IntegerType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("elapsed_ms", T.LongType(), False),
    T.StructField("started_at_utc", T.StringType(), False),
    T.StructField("finished_at_utc", T.StringType(), False),
    T.StructField("errors", T.ArrayType(ERROR_STRUCT), False),
])


class EmptyQueryError(ValueError):
    """Raised for a query whose text is empty."""


class EmptyQueryListError(ValueError):
    """Raised before running anything when a query list is empty."""


class QueryTimeoutError(TimeoutError):
    """Raised when a query's jobs were cancelled at the time limit."""


def read_only_sql(spark: SparkSession) -> Callable[[str], DataFrame]:
    """A reader that runs one query as a derived table, so it cannot change any table."""

    def read(query: str) -> DataFrame:
        text = (query or "").strip()
        while text.endswith(";"):
            text = text[:-1].rstrip()
        if not text:
            raise EmptyQueryError("the query text is empty")
        spark.sql(f"EXPLAIN {text}")  # raises unless the text is one statement by itself
        return spark.sql(f"SELECT * FROM (\n{text}\n) AS audited_query")

    return read


def materialise(df: DataFrame, limit: int | None = None) -> int:
    """Evaluate every column of every row (or of the first ``limit``) and return the row count."""
    if limit:
        df = df.limit(limit)
    obs = Observation(f"audit_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def _java_links(throwable, depth: int) -> list[dict]:
    """Links of a JVM throwable: its causes and, for SQL exceptions, their next exceptions."""
    links, seen = [], set()
    pending = [throwable]
    while pending:
        t = pending.pop(0)
        if t is None:
            continue
        key = t.hashCode()
        if key in seen:
            continue
        seen.add(key)
        try:
            state, vendor, following = t.getSQLState(), t.getErrorCode(), t.getNextException()
        except (Py4JError, AttributeError):  # not an SQL exception
            state = vendor = following = None
        links.append({"depth": depth + len(links), "error_class": t.getClass().getName().rsplit(".", 1)[-1], "sql_state": state,
                      "condition": None, "vendor_code": None if vendor is None else str(vendor),
                      "message": t.getMessage()})
        pending += [following, t.getCause()]
    return links


def error_chain(exc: BaseException) -> list[dict]:
    """The exception and its underlying errors: class, SQL state, condition, vendor code, message.

    Python causes are followed first; a JVM error reached through Py4J is
    expanded into its own cause chain, including each SQL exception's
    next exceptions with their SQL state and vendor error code.
    """
    chain, seen = [], set()
    current: BaseException | None = exc
    while current is not None and id(current) not in seen:
        seen.add(id(current))
        java = getattr(current, "java_exception", None)
        if java is not None:
            chain.extend(_java_links(java, len(chain)))
            break
        state = cond = None
        if hasattr(current, "getSqlState"):
            state = current.getSqlState()
            cond = current.getCondition()
        chain.append({"depth": len(chain), "error_class": type(current).__name__, "sql_state": state,
                      "condition": cond, "vendor_code": None, "message": error_text(current)})
        current = current.__cause__ or current.__context__
    return chain


def error_text(exc: BaseException) -> str:
    text = str(exc).strip()
    return text.split("\n\nJVM stacktrace:")[0]


@dataclass
class Outcome:
    query_index: int
    mode: str
    status: str
    row_count: int | None
    error_message: str | None
    query: str
    elapsed_ms: int
    started_at_utc: str
    finished_at_utc: str
    errors: list

    def as_row(self, batch_id: int | None) -> tuple:
        return (batch_id, self.query_index, self.mode, self.status, self.row_count, self.error_message, self.query,
                self.elapsed_ms, self.started_at_utc, self.finished_at_utc, self.errors)


def _with_timeout(spark: SparkSession, timeout_s: float | None, fn: Callable[[], int]) -> int:
    """Run ``fn`` with its jobs tagged, cancelling them when the time limit passes."""
    sc = spark.sparkContext
    tag = f"scorekeep-audit-{uuid.uuid4().hex}"
    fired = threading.Event()

    def cancel():
        fired.set()
        sc.cancelJobsWithTag(tag)

    timer = threading.Timer(timeout_s, cancel) if timeout_s else None
    sc.addJobTag(tag)
    try:
        if timer:
            timer.start()
        return fn()
    except Exception as err:
        if fired.is_set():
            raise QueryTimeoutError(f"cancelled after {timeout_s} s") from err
        raise
    finally:
        if timer:
            timer.cancel()
        sc.removeJobTag(tag)


def run_one(spark: SparkSession, read: Callable[[str], DataFrame], index: int, query: str, mode: str = COUNT,
            sample_rows: int = DEFAULT_SAMPLE_ROWS, timeout_s: float | None = DEFAULT_TIMEOUT_S) -> Outcome:
    """Run one query in full or for a sample, and record its outcome."""
    limit = {COUNT: None, SAMPLE: max(0, int(sample_rows or 0))}
    return record_outcome(spark, index, query, mode, lambda: materialise(read(query), limit[mode]), timeout_s)


def record_outcome(spark: SparkSession, index: int, query: str, mode: str, run: Callable[[], int],
                   timeout_s: float | None = DEFAULT_TIMEOUT_S) -> Outcome:
    """Do what ``run`` does for a query, which returns its rows, and record the outcome; a failure is captured, never raised."""
    start = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    try:
        status, count, message, errors = SUCCESS, _with_timeout(spark, timeout_s, run), None, []
    except Exception as err:
        status, message, errors = FAILED, f"{type(err).__name__}: {error_text(err)}", error_chain(err)
        count = None if mode == COUNT else -1
    elapsed = int((time.monotonic() - t0) * 1000)
    end = dt.datetime.now(dt.timezone.utc)
    return Outcome(index, mode, status, count, message, query, max(0, elapsed), clock.iso_utc(start),
                   clock.iso_utc(end), errors)


def audit(spark: SparkSession, read: Callable[[str], DataFrame], queries: Sequence[str], mode: str = COUNT,
          sample_rows: int = DEFAULT_SAMPLE_ROWS, timeout_s: float | None = DEFAULT_TIMEOUT_S,
          batch_id: int | None = None, indexes: Sequence[int] | None = None) -> DataFrame:
    """One outcome row per query, in list order; an empty list is rejected before running any."""
    if not queries:
        raise EmptyQueryListError("the query list is empty")
    if mode not in (COUNT, SAMPLE):
        raise ValueError(f"unknown audit mode {mode!r}")
    indexes = list(indexes) if indexes is not None else list(range(1, len(queries) + 1))
    outcomes = [run_one(spark, read, i, q, mode, sample_rows, timeout_s) for i, q in zip(indexes, queries)]
    rows = [o.as_row(batch_id) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA).orderBy("query_index")
