"""Ranks, top-k and listings checked against brute-force orderings in Python."""

import math
import random

import pytest
from pyspark.sql import functions as F
from scorekeep.operators import ranking


def plan_rows(n=300, seed=7):
    rnd = random.Random(seed)
    sev = ["Critical", "High", "Medium", "Low", None]
    tf = ["0-30 days", "30-60 days", "60-90 days", "later"]
    rows = []
    for _ in range(n):
        gap = rnd.choice([0.0, 10.0, 25.5, float("nan"), 60.0])
        rows.append((rnd.choice(tf), rnd.choice(sev), "owner", rnd.choice(["A", "B", None]),
                     rnd.choice(["X-1", "X-2", None]), "p", "bp", 1.0, 2.0, gap, "r"))
    rows += [rows[0]] * 40
    return rows


def py_plan_key(r):
    tf_rank = {"0-30 days": 1, "30-60 days": 2}.get(r[0], 3)
    sev_rank = {"Critical": 1, "High": 2, "Medium": 3}.get(r[1], 4)
    gap = r[9]
    gap_key = -math.inf if math.isnan(gap) else -gap

    def nf(v):
        return (0, "") if v is None else (1, v)
    return (tf_rank, sev_rank, gap_key, nf(r[3]), nf(r[4]), nf(r[0]), nf(r[1]), nf(r[2]), nf(r[5]), nf(r[6]),
            nf(r[7]), nf(r[8]), nf(r[10]))


def canon(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_parse_top_n():
    assert ranking.parse_top_n("15") == 15
    assert ranking.parse_top_n(" 0 ") == 1
    assert ranking.parse_top_n(-3) == 1
    assert ranking.parse_top_n("abc") == 15
    assert ranking.parse_top_n(None) == 15
    assert ranking.parse_top_n("2.5") == 15


def test_lowest_pillar_null_wins_and_empty(spark):
    pillars = spark.createDataFrame([("Cost Optimization", 10, 5, 50.0), (None, 3, 1, None), ("Reliability", 4, 0, 0.0)],
                                    "pillar string, total_controls int, implemented_controls int, completion_percent double")
    low = ranking.lowest_pillar(pillars).first()
    assert (low.pillar, low.completion_percent) == ("Unknown", 0.0)
    empty = ranking.lowest_pillar(pillars.where(F.lit(False))).first()
    assert (empty.pillar, empty.completion_percent) == ("n/a", 0.0)


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    rows = spark.range(60_000).selectExpr("pmod(hash(id), 5000) as v", "id")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = ranking.rank_rows(rows, [F.col("v").asc()], "r", 16)
        got = ranked.select("r", "v").orderBy("r").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert [g.r for g in got] == list(range(1, 60_001))
    assert all(a.v <= b.v for a, b in zip(got, got[1:]))
