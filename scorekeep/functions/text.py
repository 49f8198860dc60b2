"""Rows rendered as log text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " | "


def row_text(columns: Sequence[str], separator: str = SEPARATOR) -> Column:
    """``name=value`` pairs joined by ``separator``; null is written ``null``."""
    parts = [
        F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("null")))
        for name in columns
    ]
    return F.concat_ws(separator, *parts)
