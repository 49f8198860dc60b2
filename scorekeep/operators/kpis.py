"""Headline figures of a snapshot, as one-row and grouped aggregates.

All of them are plain aggregates, so Spark combines partial results on each
partition before any shuffle; the one-row KPI table is assembled from scalar
subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.functions import numbers
from scorekeep.functions import status as st
from scorekeep.functions import triage
from scorekeep.operators import ranking


def overall_completion(pillars: DataFrame) -> DataFrame:
    """Implemented over total controls across all pillar rows, weighted, to one decimal."""
    sums = pillars.agg(
        F.coalesce(F.sum(F.coalesce(F.col("total_controls").cast("bigint"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("total_controls"),
        F.coalesce(F.sum(F.coalesce(F.col("implemented_controls").cast("bigint"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("implemented_controls"),
    )
    return sums.withColumn(
        "overall_completion_percent", numbers.percent(F.col("implemented_controls"), F.col("total_controls")))


def not_met_count(triaged_controls: DataFrame) -> DataFrame:
    """Number of controls whose normalised status is exactly ``Not Met``."""
    return triaged_controls.agg(
        F.count_if(F.col("threshold_met") == F.lit(st.NOT_MET)).cast("bigint").alias("not_met_count"))


def severity_counts(plan: DataFrame) -> DataFrame:
    """Critical and High actions in the plan."""
    return plan.agg(
        F.count_if(F.col("severity") == F.lit(triage.CRITICAL)).cast("bigint").alias("critical_count"),
        F.count_if(F.col("severity") == F.lit(triage.HIGH)).cast("bigint").alias("high_count"),
    )


def action_counts(plan: DataFrame) -> DataFrame:
    """Planned actions per (pillar, severity), labels grouped as stored."""
    return plan.groupBy("pillar", "severity").agg(F.count(F.lit(1)).alias("action_count"))


def owner_workload(plan: DataFrame) -> DataFrame:
    """Actions, critical actions and total gap per (owner, timeframe); NaN gaps skipped."""
    gap = F.col("gap_to_threshold")
    return plan.groupBy("suggested_owner", "suggested_timeframe").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(F.col("severity") == F.lit(triage.CRITICAL)).cast("bigint").alias("critical_count"),
        F.sum(F.when(~F.isnan(gap), gap)).alias("total_gap"),
    )


def kpi_row(pillars: DataFrame, triaged_controls: DataFrame, plan: DataFrame) -> DataFrame:
    """One row of headline figures; empty inputs give zeros, 0.0 and ``n/a``."""
    overall = overall_completion(pillars)
    not_met = not_met_count(triaged_controls)
    sev = severity_counts(plan)
    low = ranking.lowest_pillar(pillars)
    return overall.select(
        "total_controls", "implemented_controls", "overall_completion_percent",
        not_met.scalar().alias("not_met_count"),
        sev.select("critical_count").scalar().alias("critical_count"),
        sev.select("high_count").scalar().alias("high_count"),
        low.select("pillar").scalar().alias("lowest_pillar"),
        low.select("completion_percent").scalar().alias("lowest_completion_percent"),
    )
