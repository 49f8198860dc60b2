"""Orderings, consecutive ranks and top-k selections.

Ranks over a whole table are computed without a single-partition window:
rows are range-partitioned on the full sort key plus a content hash (which
spreads rows that tie on the sort key but differ elsewhere) and the index of
the input partition the row came from (which spreads exact copies of one row,
so a hot group of copies splits at input-partition boundaries instead of
landing in one task). The sorted rows are checkpointed, so that counting and
numbering see the same partitions whatever Spark reuses or computes again.
Rows that still tie are exact copies, whose order does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep.functions import status as st
from scorekeep.functions import triage
from scorekeep.operators.assessment import PLAN_COLUMNS, union_all
from scorekeep.operators.ordering import number_in_place
from scorekeep.session import ensure_checkpoint_dir

DEFAULT_TOP_N = 15
DEFAULT_BUCKET_K = 8
DEFAULT_LISTING_N = 60


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``, with no gaps.

    The result keeps the range partitioning, so it is also physically sorted.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    keyed = df.withColumns({"_row_tiebreak": content_hash(df), "_row_source": F.spark_partition_id()})
    full_order = [*order, F.col("_row_tiebreak").asc(), F.col("_row_source").asc()]
    ordered = keyed.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order).select(*cols)
    ensure_checkpoint_dir(spark)
    return number_in_place(ordered.checkpoint(), rank_col)


def content_hash(df: DataFrame) -> Column:
    """A deterministic 64-bit hash of all columns (maps hashed through their JSON text)."""
    parts = [F.to_json(F.col(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)
             for f in df.schema.fields]
    return F.xxhash64(*parts)


def number_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows in ``order``, each with its 1-based ``rank_col`` (int).

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``), so
    each partition keeps only ``n`` candidates; the numbering then runs over at
    most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                         rank_col: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    A ``row_number() <= k`` filter plans as ``WindowGroupLimit`` before and
    after the shuffle, so a hot group sends at most ``k`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


DEFAULT_SAMPLE_ROWS = 20


def sample_rows(df: DataFrame, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Up to ``n`` unchanged rows in no set order; 0 means every row."""
    return df if not n else df.limit(int(n))


def parse_top_n(value, default: int = DEFAULT_TOP_N) -> int:
    """A top-N parameter: an integer of at least 1; unparsable values give ``default``."""
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        n = default
    return max(1, n)


def gap_desc() -> Column:
    """Gap descending; Spark orders NaN above every number, so NaN comes first."""
    return F.col("gap_to_threshold").desc_nulls_last()


def plan_order(columns: Sequence[str] = PLAN_COLUMNS) -> list[Column]:
    """Action-plan order: timeframe rank, severity rank, gap descending, pillar, waf_id,
    then the remaining plan columns ascending, nulls first."""
    lead = [
        triage.timeframe_rank(F.col("suggested_timeframe")).asc(),
        triage.severity_rank(F.col("severity")).asc(),
        gap_desc(),
        asc("pillar"),
        asc("waf_id"),
    ]
    rest = [asc(c) for c in columns if c not in ("gap_to_threshold", "pillar", "waf_id")]
    return lead + rest


def recommendation_order(columns: Sequence[str]) -> list[Column]:
    """Urgency order: severity rank, gap descending, pillar, waf_id, then the rest ascending."""
    lead = [triage.severity_rank(F.col("severity")).asc(), gap_desc(), asc("pillar"), asc("waf_id")]
    rest = [asc(c) for c in columns if c not in ("gap_to_threshold", "pillar", "waf_id")]
    return lead + rest


def control_order(columns: Sequence[str]) -> list[Column]:
    """Controls by gap descending, then pillar, waf_id and the other columns ascending."""
    rest = [asc(c) for c in columns if c not in ("gap_to_threshold", "pillar", "waf_id")]
    return [gap_desc(), asc("pillar"), asc("waf_id"), *rest]


def pillar_order() -> list[Column]:
    """Pillars worst first: completion ascending with nulls first, then label and counts."""
    return [asc("completion_percent"), asc("pillar"), asc("total_controls"), asc("implemented_controls")]


def ranked_plan(plan: DataFrame) -> DataFrame:
    """The action plan with ``plan_rank`` 1..n in plan order."""
    return rank_rows(plan, plan_order(), "plan_rank")


def rank_controls(triaged: DataFrame) -> DataFrame:
    """Triaged controls with ``control_rank`` 1..n, largest gap first."""
    return rank_rows(triaged, control_order(triaged.columns), "control_rank")


def top_recommendations(recs: DataFrame, n=DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most urgent triaged recommendations with ``rec_rank``."""
    return number_top(recs, recommendation_order(recs.columns), parse_top_n(n), "rec_rank")


def top_actions_by_timeframe(plan: DataFrame, k: int = DEFAULT_BUCKET_K) -> DataFrame:
    """The first ``k`` plan rows of each timeframe bucket, with ``bucket_rank``.

    Buckets hold large parts of the plan, so each known one is first cut to its
    top ``k``, for which a task keeps ``k`` candidates instead of sorting its rows.
    """
    timeframe = F.col("suggested_timeframe")
    tops = [plan.where(timeframe == tf).orderBy(*plan_order()).limit(max(0, k)) for tf in triage.TIMEFRAMES]
    others = plan.where(timeframe.isNull() | ~timeframe.isin(*triage.TIMEFRAMES))
    ranked = number_top_per_group(union_all([*tops, others]), ["suggested_timeframe"], plan_order(), k, "bucket_rank")
    return ranked.select("bucket_rank", *PLAN_COLUMNS)


def rank_pillars(pillars: DataFrame) -> DataFrame:
    """Pillar scores with ``pillar_rank`` (int), worst completion first."""
    return rank_rows(pillars, pillar_order(), "pillar_rank").withColumn(
        "pillar_rank", F.col("pillar_rank").cast("int"))


def lowest_pillar(pillars: DataFrame) -> DataFrame:
    """One row: the worst pillar and its completion (null read as 0.0); ``n/a`` when empty.

    Taken as the first row of the pillar order, so a null percentage wins.
    """
    first = pillars.orderBy(*pillar_order()).limit(1)
    pillar = F.coalesce(first.select(F.coalesce(F.col("pillar"), F.lit(st.UNKNOWN))).scalar(), F.lit("n/a"))
    pct = F.coalesce(first.select(F.col("completion_percent").cast("double")).scalar(), F.lit(0.0))
    return pillars.sparkSession.range(1).select(pillar.alias("pillar"), pct.alias("completion_percent"))


def capped_listing(df: DataFrame, order: Sequence[Column], rank_col: str, n: int = DEFAULT_LISTING_N) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered, with ``total_rows`` and a caption when the listing is cut."""
    total = df.select(F.count(F.lit(1))).scalar()
    caption = F.when(F.col("total_rows") > F.lit(n),
                     F.format_string("Showing %d of %d rows.", F.lit(n), F.col("total_rows")))
    return (number_top(df, order, n, rank_col).withColumn(rank_col, F.col(rank_col).cast("bigint"))
            .withColumn("total_rows", total.cast("bigint"))
            .withColumn("caption", caption))
