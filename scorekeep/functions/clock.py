"""UTC time text and elapsed durations."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorekeep.functions import numbers

SNAPSHOT_ID_PATTERN = "yyyyMMdd'T'HHmmss'Z'"
SNAPSHOT_TS_PATTERN = "yyyy-MM-dd HH:mm:ss"


def as_utc(instant: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; naive values are taken to be UTC already."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def snapshot_id(instant: dt.datetime) -> str:
    """The snapshot id of an instant, e.g. ``20240131T120000Z``."""
    return as_utc(instant).strftime("%Y%m%dT%H%M%SZ")


def snapshot_ts(instant: dt.datetime) -> str:
    """The snapshot timestamp text of an instant, e.g. ``2024-01-31 12:00:00``."""
    return as_utc(instant).strftime("%Y-%m-%d %H:%M:%S")


def iso_utc(instant: dt.datetime) -> str:
    """ISO-8601 UTC text with microseconds, for audit start and end times."""
    return as_utc(instant).isoformat(timespec="microseconds")


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp as UTC text whatever the session time zone.

    Date and time of day come from the microseconds since 1970, so no local
    time, which may not exist in a clock change, is ever passed through.
    ``pattern`` may hold yyyy, MM, dd, HH, mm, ss, punctuation and quoted text.
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86_400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86_400))
    fields = {"yyyy": (F.year(day), 4), "MM": (F.month(day), 2), "dd": (F.day(day), 2), "HH": (F.floor(of_day / 3600), 2),
              "mm": (F.floor(of_day / 60) % 60, 2), "ss": (of_day % 60, 2)}
    parts = re.findall(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|[^A-Za-z']+", pattern)
    return F.concat(*[F.lpad(fields[p][0].cast("string"), fields[p][1], "0") if p in fields else F.lit(p.strip("'")) for p in parts])


def utc_text_with_fraction(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and six digits when the fraction is non-zero."""
    base = utc_text(ts, SNAPSHOT_TS_PATTERN)
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.when(ts.isNull(), F.lit(None)).when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; null if either is null."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    d = elapsed_micros(start, end)
    return F.when(d >= 0, F.floor(d / F.lit(1000))).otherwise(-F.floor(-d / F.lit(1000))).cast("bigint")


def elapsed_seconds(start: Column, end: Column, digits: int = 2) -> Column:
    """Seconds from ``start`` to ``end`` as a double, rounded to ``digits`` half to even on its binary value."""
    return numbers.round_half_even(elapsed_micros(start, end) / F.lit(1_000_000.0), digits)
