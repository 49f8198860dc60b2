"""Triage rules: gap to threshold, severity, timeframe, owner and sort ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL, HIGH, MEDIUM, LOW = "Critical", "High", "Medium", "Low"
SEVERITIES = (CRITICAL, HIGH, MEDIUM, LOW)

# Suggested remediation windows, by severity.
NEAR, MID, LATER = "0-30 days", "30-60 days", "60-90 days"
TIMEFRAMES = (NEAR, MID, LATER)

# Severity cut-offs: a gap of at least 50 points or a score under 25 is
# critical, a gap of at least 25 is high, any positive gap is medium.
CRITICAL_GAP = 50.0
HIGH_GAP = 25.0
CRITICAL_SCORE = 25.0

# Owning team by the first keyword found in the pillar label, ignoring case.
OWNER_KEYWORDS = (
    ("governance", "Data governance / platform owner"),
    ("cost", "FinOps / platform owner"),
    ("performance", "Data engineering / platform owner"),
    ("reliability", "Platform operations / workload owner"),
)
DEFAULT_OWNER = "Platform owner"


def gap_to_threshold(score: Column, threshold: Column) -> Column:
    """Threshold minus score, floored at 0.0.

    A null on either side gives 0.0 (``greatest`` skips nulls); NaN on either
    side stays NaN because Spark orders NaN above every number.
    """
    return F.greatest(threshold.cast("double") - score.cast("double"), F.lit(0.0))


def severity(score: Column, threshold: Column) -> Column:
    """Severity from a score and threshold, nulls read as 0.

    Computed from its own difference, not from :func:`gap_to_threshold`, so a
    null score is ``Critical`` although its gap is 0. NaN fails every test.
    """
    s = F.coalesce(score.cast("double"), F.lit(0.0))
    t = F.coalesce(threshold.cast("double"), F.lit(0.0))
    d = t - s
    known = ~F.isnan(d)
    return (
        F.when(~F.isnan(s) & (s < F.lit(CRITICAL_SCORE)), F.lit(CRITICAL))
        .when(known & (d >= F.lit(CRITICAL_GAP)), F.lit(CRITICAL))
        .when(known & (d >= F.lit(HIGH_GAP)), F.lit(HIGH))
        .when(known & (d > F.lit(0.0)), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def timeframe(sev: Column) -> Column:
    """Suggested remediation window for a severity; unknown ones get 30-60 days."""
    return (
        F.when(sev.isin(CRITICAL, HIGH), F.lit(NEAR))
        .when(sev == F.lit(MEDIUM), F.lit(MID))
        .when(sev == F.lit(LOW), F.lit(LATER))
        .otherwise(F.lit(MID))
    )


def owner(pillar: Column, keywords=OWNER_KEYWORDS, default: str = DEFAULT_OWNER) -> Column:
    """Owning team by ordered, case-insensitive keyword match on the pillar."""
    p = F.lower(pillar)
    expr = None
    for word, team in keywords:
        cond = p.contains(word)
        expr = F.when(cond, F.lit(team)) if expr is None else expr.when(cond, F.lit(team))
    return expr.otherwise(F.lit(default))


def severity_rank(sev: Column) -> Column:
    """Sort rank of a severity: Critical 1, High 2, Medium 3, anything else 4."""
    return (
        F.when(sev == F.lit(CRITICAL), 1)
        .when(sev == F.lit(HIGH), 2)
        .when(sev == F.lit(MEDIUM), 3)
        .otherwise(4)
    )


def timeframe_rank(tf: Column) -> Column:
    """Sort rank of a timeframe: 0-30 days 1, 30-60 days 2, anything else 3."""
    return F.when(tf == F.lit(NEAR), 1).when(tf == F.lit(MID), 2).otherwise(3)
