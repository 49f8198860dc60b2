"""Lenient number parsing and report number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around a number.
SPACE = r"[ \t\n\x0B\f\r]"
# Whole numbers: optional sign and ASCII digits.
WHOLE_NUMBER = rf"^{SPACE}*[+-]?[0-9]+{SPACE}*$"
# Dot-decimal numbers with an optional exponent.
DECIMAL_NUMBER = rf"^{SPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE}*$"


def _strip(s: Column) -> Column:
    return F.regexp_replace(s, rf"^{SPACE}+|{SPACE}+$", "")


def parse_long(c: Column) -> Column:
    """Whole-number text as bigint, or null when it does not fit the form."""
    s = c.cast("string")
    return F.when(s.rlike(WHOLE_NUMBER), _strip(s).try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Dot-decimal text as double, or null when it does not fit the form."""
    s = c.cast("string")
    return F.when(s.rlike(DECIMAL_NUMBER), _strip(s).try_cast("double"))


def lenient_long(c: Column, default: int = 0) -> Column:
    """Whole number, or ``default`` when absent or unparsable ('3.7' included)."""
    return F.coalesce(parse_long(c), F.lit(default).cast("bigint"))


def lenient_double(c: Column, default: float = 0.0) -> Column:
    """Decimal number, or ``default`` when absent or unparsable ('12,50' included)."""
    return F.coalesce(parse_double(c), F.lit(float(default)))


def format_fixed(c: Column, digits: int) -> Column:
    """Fixed-point text rounded half to even on the exact binary value.

    ``format_number`` with a pattern uses ``DecimalFormat``, which rounds the
    exact binary value half to even and writes no grouping separator for a
    plain pattern. NaN and infinities are written as ``nan``, ``inf``, ``-inf``.
    """
    pattern = "0" if digits == 0 else "0." + "0" * digits
    v = c.cast("double")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.call_function("format_number", v, F.lit(pattern)))
    )


def round_half_even(c: Column, digits: int = 1) -> Column:
    """A double rounded like Python's ``round``: half to even on the binary value."""
    return format_fixed(c, digits).cast("double")


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part * 100 / whole`` rounded to ``digits``, or 0.0 when whole is 0 or null."""
    q = part.cast("double") * F.lit(100.0) / whole.cast("double")
    return F.when(whole.isNotNull() & (whole != 0), round_half_even(q, digits)).otherwise(F.lit(0.0))
