"""Approximate statistics within their stated error bounds, checked by brute force."""

import math

from scorekeep.plans import fleet


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.pillar: r for r in fleet.score_quantiles_by_pillar(spark, sf01).collect()}
    controls = fleet.read_controls_with_run(spark, sf01).select("pillar", "score_percentage").collect()
    by_pillar = {}
    for r in controls:
        v = r.score_percentage
        if v is not None and not math.isnan(v):
            by_pillar.setdefault(r.pillar, []).append(v)
    assert set(got) == set(by_pillar)
    for pillar, values in by_pillar.items():
        values.sort()
        n = len(values)
        row = got[pillar]
        assert row.scores == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(row, name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{pillar} {name} {v} not an input value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf01):
    est = {r.workspace_id: r for r in fleet.approx_distinct_controls(spark, sf01).collect()}
    rows = fleet.read_controls_with_run(spark, sf01).select("workspace_id", "pillar", "waf_id", "run_id").collect()
    exact_c, exact_r = {}, {}
    for r in rows:
        exact_c.setdefault(r.workspace_id, set()).add((r.pillar, r.waf_id))
        exact_r.setdefault(r.workspace_id, set()).add(r.run_id)
    for ws, row in est.items():
        for got, exact in ((row.controls_approx, len(exact_c[ws])), (row.runs_approx, len(exact_r[ws]))):
            if exact <= 10:
                assert got == exact
            else:
                assert abs(got - exact) <= 0.05 * exact
