"""Approximate statistics with stated error bounds, computed by mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.9)
# percentile_approx keeps the rank error within n / accuracy.
QUANTILE_ACCURACY = 10_000
# A theta sketch counts exactly up to 2^14 distinct values, and within about 0.8% beyond that.
DISTINCT_LOG2 = 14
# A KLL sketch of this size keeps the rank error of one quantile near 0.4%, however often sketches are merged.
SUMMARY_SIZE = 800


def score_quantiles(controls: DataFrame, group: str = "pillar", value: str = "score_percentage") -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile per group, null and NaN excluded."""
    v = F.col(value)
    scored = controls.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, list(QUANTILES), QUANTILE_ACCURACY)
    out = scored.groupBy(group).agg(F.count(F.lit(1)).alias("scores"), q.alias("_q"))
    return out.select(group, "scores", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def approx_distinct_controls(controls: DataFrame) -> DataFrame:
    """Per workspace: estimated distinct (pillar, waf_id) pairs and distinct runs."""
    return controls.groupBy("workspace_id").agg(
        F.theta_sketch_agg(F.concat("pillar", F.lit("\0"), "waf_id"), DISTINCT_LOG2).alias("controls_approx"),
        F.theta_sketch_agg("run_id", DISTINCT_LOG2).alias("runs_approx"),
    ).withColumns({name: F.theta_sketch_estimate(name) for name in ("controls_approx", "runs_approx")})


def score_summaries(controls: DataFrame) -> DataFrame:
    """Per run and pillar, the number of scores and a mergeable sketch of them, null and NaN excluded.

    Runs without any score keep their rows, with a count of 0.
    """
    score = F.when(~F.isnan("score_percentage"), F.col("score_percentage"))
    return controls.groupBy("run_id", "pillar").agg(F.count(score).alias("scores"), F.kll_sketch_agg_double(score, SUMMARY_SIZE).alias("sketch"))


def merged_quantiles(summaries: DataFrame, *group: str) -> DataFrame:
    """Count, quartiles and 90th percentile per group, from the summaries of any set of runs."""
    merged = summaries.where("scores > 0").groupBy(*group).agg(
        F.sum("scores").alias("scores"), F.kll_merge_agg_double("sketch", SUMMARY_SIZE).alias("_all"))
    return merged.select(*group, "scores", *[F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(f"p{int(p * 100)}") for p in QUANTILES])
