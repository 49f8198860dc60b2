"""Data-quality checks on control and totals tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.functions import status as st

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASONS = ("score_missing", "score_nan", "score_out_of_range", "threshold_missing", "threshold_nan",
           "threshold_out_of_range", "status_missing", "status_unrecognised")


def _range_reasons(col: str, name: str):
    c = F.col(col)
    return [
        (c.isNull(), f"{name}_missing"),
        (F.isnan(c), f"{name}_nan"),
        ((c < 0) | (c > 100), f"{name}_out_of_range"),
    ]


def quarantine_reason(score: str = "score_percentage", threshold: str = "threshold_percentage",
                      reported: str = "threshold_met") -> F.Column:
    """The first validation failure of a raw control row, or null when the row is clean."""
    norm = st.normalize_status(F.col(reported))
    checks = [*_range_reasons(score, "score"), *_range_reasons(threshold, "threshold"),
              (norm == st.UNKNOWN, "status_missing"),
              (~norm.isin(st.MET, st.NOT_MET), "status_unrecognised")]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_quarantine(controls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, bad rows with ``reason``) of conformed controls with raw statuses."""
    flagged = controls.withColumn("reason", quarantine_reason())
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def duplicate_controls(rows: DataFrame, key=("workspace_id", "run_id", "pillar", "waf_id")) -> DataFrame:
    """Keys with more than one row, with the number of rows and of different rows.

    Exact copies are collapsed by a first aggregation over all columns
    (nulls equal, NaN equal), which Spark combines map-side, so even a
    very large group of copies shrinks before the shuffle.
    """
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(*key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
    ).where(F.col("rows") > 1)


def verdict(score: str = "score_percentage", threshold: str = "threshold_percentage") -> F.Column:
    """What score and threshold say: unscored, passing or failing."""
    s, t = F.col(score), F.col(threshold)
    return (F.when(s.isNull() | t.isNull() | F.isnan(s) | F.isnan(t), F.lit("unscored"))
            .when(s >= t, F.lit("passing")).otherwise(F.lit("failing")))


def status_score_agreement(triaged: DataFrame) -> DataFrame:
    """Row counts per (pillar, normalised status, verdict)."""
    return triaged.groupBy("pillar", F.col("threshold_met").alias("status"), verdict().alias("verdict")).agg(
        F.count(F.lit(1)).alias("rows"))


def pillar_totals_reconciliation(totals: DataFrame, controls: DataFrame, pillars) -> DataFrame:
    """Reported pillar totals next to the distinct controls present for the same run and pillar."""
    reported = totals.where(F.col("pillar").isin(*pillars)).select(
        "workspace_id", "run_id", "pillar", "total_controls", "implemented_controls",
        "completion_percent").dropDuplicates()
    counted = controls.groupBy("workspace_id", "run_id", "pillar").agg(
        F.count_distinct("waf_id").alias("counted_controls"),
        F.count_distinct(F.when(F.col("implemented") == "Yes", F.col("waf_id"))).alias("counted_implemented"),
    )
    joined = reported.join(counted, ["workspace_id", "run_id", "pillar"], "left")
    return joined.select(
        "workspace_id", "run_id", "pillar", "total_controls", "implemented_controls", "completion_percent",
        F.coalesce(F.col("counted_controls"), F.lit(0)).cast("bigint").alias("counted_controls"),
        F.coalesce(F.col("counted_implemented"), F.lit(0)).cast("bigint").alias("counted_implemented"),
        F.coalesce(F.col("total_controls") == F.coalesce(F.col("counted_controls"), F.lit(0)), F.lit(False))
        .alias("totals_match"),
    )
