"""Scorecard jobs against their reference SQL on the small and odd tables."""

import pytest

from scorekeep.plans import scorecard as sc
from tests.oracle import assert_same

CASES = [
    ("pillar_scores", sc.PILLAR_SCORES_SQL),
    ("union_by_name", sc.UNION_BY_NAME_SQL),
    ("normalize_status", sc.NORMALIZE_STATUS_SQL),
    ("conform_controls", sc.CONFORM_CONTROLS_SQL),
    ("triage_controls", sc.TRIAGE_CONTROLS_SQL),
    ("suggested_owner", sc.SUGGESTED_OWNER_SQL),
    ("conform_recommendations", sc.CONFORM_RECOMMENDATIONS_SQL),
    ("recommendations_from_controls", sc.RECOMMENDATIONS_FROM_CONTROLS_SQL),
    ("triage_recommendations", sc.TRIAGE_RECOMMENDATIONS_SQL),
    ("action_plan", sc.ACTION_PLAN_SQL),
    ("rank_controls", sc.RANK_CONTROLS_SQL),
    ("top_recommendations", sc.TOP_RECOMMENDATIONS_SQL),
    ("top_actions_by_timeframe", sc.TOP_ACTIONS_BY_TIMEFRAME_SQL),
    ("rank_pillars", sc.RANK_PILLARS_SQL),
    ("lowest_pillar", sc.LOWEST_PILLAR_SQL),
    ("capped_listing", sc.CAPPED_LISTING_SQL),
    ("overall_completion", sc.OVERALL_COMPLETION_SQL),
    ("not_met_count", sc.NOT_MET_COUNT_SQL),
    ("severity_counts", sc.SEVERITY_COUNTS_SQL),
    ("action_counts", sc.ACTION_COUNTS_SQL),
    ("owner_workload", sc.OWNER_WORKLOAD_SQL),
    ("kpi_row", sc.KPI_ROW_SQL),
    ("display_bands", sc.DISPLAY_BANDS_SQL),
    ("escape_html", sc.ESCAPE_HTML_SQL),
    ("format_pct", sc.FORMAT_PCT_SQL),
    ("scalar_lookup", sc.SCALAR_LOOKUP_SQL),
    ("quoted_table_scan", sc.QUOTED_TABLE_SCAN_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, query):
    folder = request.getfixturevalue(which)
    assert_same(getattr(sc, name)(spark, folder), folder, query)
