"""Failure episodes and what follows from them, on hand-worked histories and against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorekeep.operators import episodes as ep
from scorekeep.plans import remediation
from tests.oracle import assert_same

CASES = [("failure_episodes", remediation.FAILURE_EPISODES_SQL), ("remediation_backlog", remediation.REMEDIATION_BACKLOG_SQL),
         ("remediation_times", remediation.REMEDIATION_TIMES_SQL), ("completion_drivers", remediation.COMPLETION_DRIVERS_SQL)]


@pytest.mark.parametrize(("name", "query"), CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, query):
    folder = request.getfixturevalue(which)
    assert_same(getattr(remediation, name)(spark, folder), folder, query)


def day(n):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def history(spark, states, waf_id="GOV-01", workspace="w"):
    """One control's runs: F fails, M met, U neither, - absent; run n starts on day n. Severity worsens with the run."""
    status = {"F": "Not Met", "M": "Met", "U": "Unknown"}
    rows = [(workspace, "Cost Optimization", waf_id, n, status[s], "Low" if n < 5 else "High") for n, s in enumerate(states, 1) if s != "-"]
    return spark.createDataFrame(rows, "workspace_id string, pillar string, waf_id string, run_id long, threshold_met string, severity string")


def log(spark, runs, workspace="w"):
    return spark.createDataFrame([(workspace, n, day(n)) for n in runs], "workspace_id string, run_id long, triggered_at timestamp")


def spans(episodes):
    return sorted((r.first_run_id, r.last_run_id, r.failing_runs, r.fixed_run_id) for r in episodes.collect())


@pytest.mark.parametrize(("states", "expected"), [
    ("MFFM", [(2, 3, 2, 4)]), ("FUFM", [(1, 3, 2, 4)]), ("F-F", [(1, 3, 2, None)]), ("FUUM", [(1, 1, 1, 4)]), ("FMFMF", [(1, 1, 1, 2), (3, 3, 1, 4), (5, 5, 1, None)]),
    ("MMUM", []), ("UFU", [(2, 2, 1, None)]), ("MMF", [(3, 3, 1, None)])])
def test_episodes_of_a_control(spark, states, expected):
    rows = history(spark, states)
    assert spans(ep.failure_episodes(rows, log(spark, range(1, 9)))) == expected
    assert spans(ep.failure_episodes(rows.union(rows), log(spark, [*range(1, 9), 1, 2]))) == expected


def test_a_failing_row_beats_a_passing_one_in_the_same_run(spark):
    rows = history(spark, "FM").union(history(spark, "MF"))
    assert spans(ep.failure_episodes(rows, log(spark, [1]))) == [(1, 2, 2, None)]


def test_times_come_from_the_log_where_there_is_an_entry(spark):
    rows = {r.first_run_id: r for r in ep.failure_episodes(history(spark, "FMFM"), log(spark, [1, 4])).select(
        "first_run_id", F.unix_micros("opened_at").alias("a"), F.unix_micros("fixed_at").alias("b")).collect()}
    micros = lambda n: int(day(n).timestamp() * 1_000_000)
    assert (rows[1].a, rows[1].b, rows[3].a, rows[3].b) == (micros(1), None, None, micros(4))


def test_backlog_is_due_by_the_severity_of_the_last_failing_run(spark):
    episodes = ep.failure_episodes(history(spark, "MFUUF").union(history(spark, "F", "GOV-02")).union(history(spark, "FM", "GOV-03")), log(spark, [1, 2]))
    rows = {r.waf_id: r for r in ep.remediation_backlog(episodes, F.lit(day(40))).select(
        "*", ((F.unix_micros("due_at") - F.unix_micros("opened_at")) / ep.DAY_MICROS).alias("days")).collect()}
    assert set(rows) == {"GOV-01", "GOV-02"}
    assert (rows["GOV-01"].severity, rows["GOV-01"].days, rows["GOV-01"].overdue) == ("High", 30, True)
    assert (rows["GOV-02"].severity, rows["GOV-02"].days, rows["GOV-02"].overdue) == ("Low", 90, False)


def test_median_counts_open_failures_as_still_running(spark):
    def median(lengths):
        rows = [("k", "x", int(n * ep.DAY_MICROS), fixed) for n, fixed in lengths]
        found = ep.survival_medians(spark.createDataFrame(rows, "pillar string, waf_id string, length long, fixed boolean"), ("pillar", "waf_id")).collect()
        return found[0].median_days if found else None

    assert median([(1, True), (2, True), (3, True), (4, True)]) == 2
    # Survival after the fix at 1 is 3/4, after the fix at 3 it is 3/8: the failure open since 2 no longer counts.
    assert median([(1, True), (2, False), (3, True), (4, True)]) == 3
    assert median([(1, True), (2, False), (2, False), (2, False)]) is None
    assert median([(0.001, True), (0.002, True), (0.003, True)]) == pytest.approx(0.002)


def test_drivers_explain_every_change(spark):
    rows = history(spark, "MMF", "a").union(history(spark, "FM-", "b")).union(history(spark, "-MU", "c")).union(history(spark, "UUM", "d"))
    found = {r.run_id: tuple(r)[3:] for r in ep.completion_drivers(ep.control_states(rows)).collect()}
    # previous run; controls before, after; met before, after; fixed, regressed, newly met, no longer met
    assert found == {1: (None, 0, 3, 0, 1, 0, 0, 1, 0), 2: (1, 3, 4, 1, 3, 1, 0, 1, 0), 3: (2, 4, 3, 3, 1, 0, 1, 1, 2)}
