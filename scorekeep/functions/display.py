"""Report display helpers: colour bands, bar widths and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorekeep.functions.triage import CRITICAL, HIGH, LOW, MEDIUM

GOOD_SCORE = 80.0
WARN_SCORE = 50.0

# HTML entities for the five characters that are unsafe in markup; '&' must
# be replaced first so nothing is escaped twice.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def clamp_pct(c: Column) -> Column:
    """Score for a bar width: null read as 0.0, clamped to 0..100 (NaN gives 100)."""
    v = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), v))


def score_band(width: Column) -> Column:
    """Colour band of a clamped score: good at 80 or more, warn at 50 or more, else bad."""
    return F.when(width >= F.lit(GOOD_SCORE), "good").when(width >= F.lit(WARN_SCORE), "warn").otherwise("bad")


def severity_band(sev: Column) -> Column:
    """Colour band of a severity: Critical and High bad, Medium warn, Low good, else neutral."""
    return (
        F.when(sev.isin(CRITICAL, HIGH), "bad")
        .when(sev == F.lit(MEDIUM), "warn")
        .when(sev == F.lit(LOW), "good")
        .otherwise("neutral")
    )


def severity_label(sev: Column) -> Column:
    """Severity as printed: ``Unknown`` when null or empty."""
    return F.when(sev.isNull() | (sev == F.lit("")), F.lit("Unknown")).otherwise(sev)


def escape_html(c: Column) -> Column:
    """HTML-escape ``& < > " '``; a null cell becomes the empty string."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
