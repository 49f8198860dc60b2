"""Normalisation of reported control statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported spellings recognised as a pass or a failure, after outer white
# space is removed and the text is lower-cased.
MET_WORDS = ("met", "pass", "passed", "yes", "true")
NOT_MET_WORDS = ("not met", "fail", "failed", "no", "false")

MET = "Met"
NOT_MET = "Not Met"
UNKNOWN = "Unknown"

# Unicode white space (Java's \s under (?U)) plus the separators U+001C-U+001F,
# which is the set Python's str.strip() removes.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(c: Column) -> Column:
    """Remove all Unicode white space from both ends of a string."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def status_key(c: Column) -> Column:
    """The comparison key of a status: stripped and lower-cased."""
    return F.lower(strip_unicode(c))


def normalize_status(
    c: Column,
    met_words: tuple[str, ...] = MET_WORDS,
    not_met_words: tuple[str, ...] = NOT_MET_WORDS,
) -> Column:
    """Map a reported status to ``Met``, ``Not Met`` or ``Unknown``.

    Null and the empty string become ``Unknown``; any other unrecognised
    value, blank ones included, is returned exactly as it came.
    """
    key = status_key(c)
    return (
        F.when(key.isin(*met_words), F.lit(MET))
        .when(key.isin(*not_met_words), F.lit(NOT_MET))
        .when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN))
        .otherwise(c)
    )
