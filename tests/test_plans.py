"""Physical plans keep the intended operators: no Python evaluation, top-k kept, pruned scans."""

import re

from pyspark.sql import functions as F

from scorekeep.plans import fleet, report, scorecard


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_triage_has_no_python_evaluation(spark, sf001):
    for df in (scorecard.triage_controls(spark, sf001), scorecard.action_plan(spark, sf001),
               fleet.fleet_latest_frame(spark, sf001)):
        assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan_text(df))


def test_top_k_operators(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(scorecard.top_recommendations(spark, sf001))
    assert "WindowGroupLimit" in plan_text(scorecard.top_actions_by_timeframe(spark, sf001))
    assert "WindowGroupLimit" in plan_text(fleet.top_recommendations_per_workspace(spark, sf001))


def test_timeframe_lists_do_not_sort_the_plan(spark, sf001):
    for df in (scorecard.top_actions_by_timeframe(spark, sf001), report.report_sections(spark, sf001)):
        limited = plan_text(df).split("== Initial Plan ==")[0].split("WindowGroupLimit [")[-1]
        assert re.search("TakeOrderedAndProject|FileScan", limited)[0] == "TakeOrderedAndProject"


def test_scan_reads_only_needed_columns(spark, sf001):
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(scorecard.not_met_count(spark, sf001)))
    assert len(read) == 4
    assert all("best_practice" not in r and "description" not in r and "principle" not in r for r in read)


def test_ranks_have_no_gaps_and_no_window_over_the_whole_plan(spark, sf001):
    df = scorecard.action_plan(spark, sf001)
    ranks = sorted(r.plan_rank for r in df.collect())
    assert ranks == list(range(1, df.count() + 1))
    # The only window runs over the counts per partition, not over the ranked rows.
    windows = plan_text(df).split("== Initial Plan ==")[0].split("Window [")[1:]
    assert len(windows) == 1 and "HashAggregate(keys=[_part" in windows[0]


def test_one_sort_serves_all_outputs_of_a_snapshot(spark, sf001, monkeypatch):
    from scorekeep.operators import ranking
    from scorekeep.plans import snapshot
    calls = []
    rank = ranking.rank_rows
    monkeypatch.setattr(ranking, "rank_rows", lambda *args, **kwargs: calls.append(args[2]) or rank(*args, **kwargs))
    snapshot.assessment_snapshot(spark, sf001, target_namespace=("spark_catalog", "sorted_once"))
    assert calls.count("plan_rank") == 1


def test_counts_laws(spark, sf001):
    plan_rows = scorecard.action_plan(spark, sf001).count()
    counts = scorecard.action_counts(spark, sf001)
    assert counts.agg(F.sum("action_count")).first()[0] == plan_rows
    assert counts.where("action_count = 0").count() == 0
    work = scorecard.owner_workload(spark, sf001)
    assert work.agg(F.sum("action_count")).first()[0] == plan_rows
    not_met = scorecard.not_met_count(spark, sf001).first().not_met_count
    assert not_met == scorecard.recommendations_from_controls(spark, sf001).count()
