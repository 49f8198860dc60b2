"""Column expressions on small rows built here, odd values included."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorekeep.functions import clock, display, numbers, status, text, triage


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_normalize_status_cases(spark):
    cases = {
        "Met": "Met", " PASS ": "Met", "passed": "Met", "yes": "Met", "TRUE": "Met", "\tMet\n": "Met",
        " met ": "Met", "\x1cmet\x1f": "Met", "　Yes": "Met",
        "NOT MET": "Not Met", " fail": "Not Met", "No": "Not Met", "false\r\n": "Not Met",
        None: "Unknown", "": "Unknown", "  ": "  ", " Partial ": " Partial ", "Not  Met": "Not  Met",
        "not_met": "not_met", "N/A": "N/A", "1": "1", "Ｍｅｔ": "Ｍｅｔ", "Mét": "Mét",
        "Unknown": "Unknown",
    }
    df = one_col(spark, list(cases)).select("v", status.normalize_status(F.col("v")).alias("s"))
    got = {r.v: r.s for r in df.collect()}
    assert got == cases


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t \x1cMetNoPASyufilsr_", max_size=12)),
                min_size=1, max_size=30))
def test_normalize_status_idempotent(spark, values):
    df = one_col(spark, values).select(status.normalize_status(F.col("v")).alias("a"))
    twice = df.select("a", status.normalize_status(F.col("a")).alias("b")).collect()
    assert all(r.a == r.b for r in twice)
    for v, r in zip(values, df.collect()):
        key = (v or "").strip().lower()
        if key in status.MET_WORDS:
            assert r.a == "Met"
        elif key in status.NOT_MET_WORDS:
            assert r.a == "Not Met"
        else:
            assert r.a == (v or "Unknown")


def triaged(spark, rows):
    df = spark.createDataFrame(rows, "score double, threshold double, pillar string")
    sev = triage.severity(F.col("score"), F.col("threshold"))
    return df.select(triage.gap_to_threshold(F.col("score"), F.col("threshold")).alias("gap"), sev.alias("sev"),
                     triage.timeframe(sev).alias("tf"), triage.owner(F.col("pillar")).alias("owner")).collect()


def test_triage_rules(spark):
    nan = float("nan")
    rows = [(10.0, 20.0, "Cost Governance"), (None, 50.0, "reliability "), (90.0, 80.0, None),
            (nan, 60.0, "PERFORMANCE"), (70.0, nan, "x"), (20.0, None, "Cost"), (40.0, 90.0, "Data & AI Governance"),
            (50.0, 80.0, "Reliability"), (60.0, 70.0, "Security"), (30.0, 30.0, "cost")]
    out = triaged(spark, rows)
    assert [r.sev for r in out] == ["Critical", "Critical", "Low", "Low", "Low", "Critical", "Critical", "High",
                                    "Medium", "Low"]
    assert out[1].gap == 0.0 and out[2].gap == 0.0 and math.isnan(out[3].gap) and math.isnan(out[4].gap)
    assert out[5].gap == 0.0
    assert [r.tf for r in out[:3]] == ["0-30 days", "0-30 days", "60-90 days"]
    assert out[8].tf == "30-60 days"
    assert out[0].owner == "Data governance / platform owner"
    assert out[1].owner == "Platform operations / workload owner"
    assert out[2].owner == "Platform owner"
    assert out[3].owner == "Data engineering / platform owner"
    assert out[8].owner == "Platform owner"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-50, 150)), st.one_of(st.none(), st.floats(-50, 150))),
                min_size=1, max_size=40))
def test_gap_never_negative(spark, pairs):
    out = triaged(spark, [(s, t, "p") for s, t in pairs])
    assert all(r.gap >= 0 for r in out)


def test_format_and_percent(spark):
    values = [62.5, 6.25, 0.15, -1.25, 2.675, 99.95, float("nan"), 1234567.25, 0.0]
    df = one_col(spark, values, "double").select(
        "v", numbers.format_fixed(F.col("v"), 1).alias("d1"), numbers.format_fixed(F.col("v"), 0).alias("d0"))
    got = {(r.v if not math.isnan(r.v) else "nan"): (r.d1, r.d0) for r in df.collect()}
    for v in values:
        key = "nan" if math.isnan(v) else v
        assert got[key] == (f"{v:.1f}", f"{v:.0f}"), v
    ratios = spark.createDataFrame([(1, 16), (3, 2000), (0, 0), (5, None)], "a int, b int").select(
        numbers.percent(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r.p for r in ratios] == [6.2, 0.1, 0.0, 0.0]


def test_lenient_numbers(spark):
    df = one_col(spark, [" 42 ", "3.7", "abc", None, "-5", "+7", "1e3", "12,50", ".5", "9" * 30]).select(
        "v", numbers.lenient_long(F.col("v")).alias("l"), numbers.lenient_double(F.col("v")).alias("d"))
    got = {r.v: (r.l, r.d) for r in df.collect()}
    assert got[" 42 "] == (42, 42.0) and got["3.7"] == (0, 3.7) and got["abc"] == (0, 0.0)
    assert got[None] == (0, 0.0) and got["-5"] == (-5, -5.0) and got["+7"] == (7, 7.0)
    assert got["1e3"] == (0, 1000.0) and got["12,50"] == (0, 0.0) and got[".5"] == (0, 0.5)
    assert got["9" * 30][0] == 0


def test_display_and_escape(spark):
    df = one_col(spark, [None, -5.0, 79.9, 80.0, 150.0, float("nan"), 50.0], "double").select(
        "v", display.clamp_pct(F.col("v")).alias("w"))
    widths = [r.w for r in df.collect()]
    assert widths == [0.0, 0.0, 79.9, 80.0, 100.0, 100.0, 50.0]
    bands = df.select(display.score_band(F.col("w")).alias("b")).collect()
    assert [b.b for b in bands] == ["bad", "bad", "warn", "good", "good", "good", "warn"]
    raw = ["a & b < c > \"d\" 'e'", None, "&amp;", "日本語 text"]
    esc = one_col(spark, raw).select("v", display.escape_html(F.col("v")).alias("e")).collect()
    import html
    for r in esc:
        assert not any(ch in r.e for ch in "<>\"'")
        assert html.unescape(r.e) == (r.v or "")
        assert len(r.e) >= len(r.v or "")
    sev = one_col(spark, ["Critical", "High", "Medium", "Low", None, ""]).select(
        display.severity_band(F.col("v")).alias("b"), display.severity_label(F.col("v")).alias("l")).collect()
    assert [r.b for r in sev] == ["bad", "bad", "warn", "good", "neutral", "neutral"]
    assert [r.l for r in sev][-2:] == ["Unknown", "Unknown"]


def test_clock_text(spark):
    instant = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
    assert clock.snapshot_id(instant) == "20240131T120000Z"
    assert clock.snapshot_ts(instant) == "2024-01-31 12:00:00"
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 1, 5000)),
            (dt.datetime(2024, 1, 1, 0, 0, 2), dt.datetime(2024, 1, 1, 0, 0, 0, 994999)),
            (dt.datetime(2024, 1, 1, 0, 0, 0), None),
            (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 0, 125000)),
            (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 0, 375000))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp").select(
        clock.elapsed_ms(F.col("a"), F.col("b")).alias("ms"),
        clock.elapsed_seconds(F.col("a"), F.col("b")).alias("s"),
        clock.utc_text_with_fraction(F.col("b")).alias("t"))
    out = df.collect()
    assert [r.ms for r in out] == [1005, -1005, None, 125, 375]
    # 1.005 lies just below as a double; halves that a double holds exactly go to the even digit.
    assert [r.s for r in out] == [1.0, -1.01, None, 0.12, 0.38]
    assert out[0].t == "2024-01-01 00:00:01.005000" and out[2].t is None


def test_row_text(spark):
    df = spark.createDataFrame([(1000001000, "ws-ab12", None, 3, 0)],
                               "run_id bigint, workspace_id string, status string, tables_succeeded int, "
                               "tables_failed int")
    line = df.select(text.row_text(df.columns).alias("l")).first().l
    assert line == "run_id=1000001000 | workspace_id=ws-ab12 | status=null | tables_succeeded=3 | tables_failed=0"


def test_format_fixed_matches_python_on_many_values(spark):
    import random
    rnd = random.Random(11)
    values = [rnd.uniform(-200, 200) for _ in range(1500)]
    values += [k / 8 for k in range(-800, 800)] + [k / 20 for k in range(-2000, 2000, 7)]
    values += [rnd.randint(0, 10_000) / 100 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", numbers.format_fixed(F.col("v"), 1).alias("d1"), numbers.format_fixed(F.col("v"), 0).alias("d0"),
        numbers.round_half_even(F.col("v"), 1).alias("r1"))
    for r in df.collect():
        assert r.d1 == f"{r.v:.1f}", r.v
        assert r.d0 == f"{r.v:.0f}", r.v
        assert r.r1 == round(r.v, 1), r.v


def test_utc_text_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP '2024-07-01 12:34:56.5 UTC' AS t")
        r = df.select(clock.utc_text(F.col("t"), clock.SNAPSHOT_ID_PATTERN).alias("a"),
                      clock.utc_text_with_fraction(F.col("t")).alias("b")).first()
        assert (r.a, r.b) == ("20240701T123456Z", "2024-07-01 12:34:56.500000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_normalize_status_strips_every_unicode_space(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    words = ["met", "NOT MET", "Passed", "no", "x", ""]
    values = [f"{a}{w}{b}" for w in words for a in spaces for b in (spaces[0], spaces[-1], "")]
    values += ["​met", "met᠎", "﻿yes"]

    def rule(v):
        key = v.strip().lower()
        if key in status.MET_WORDS:
            return "Met"
        if key in status.NOT_MET_WORDS:
            return "Not Met"
        return v or "Unknown"

    got = one_col(spark, values).select("v", status.normalize_status(F.col("v")).alias("s")).collect()
    mismatches = [(repr(r.v), r.s, rule(r.v)) for r in got if r.s != rule(r.v)]
    assert not mismatches, mismatches[:5]
