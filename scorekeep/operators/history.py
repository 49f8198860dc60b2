"""Fleet and run-history analytics across workspaces and reload runs.

Latest runs are found with a per-workspace ``max`` aggregate (combined on
each partition before the shuffle, so a hot workspace costs one row per
partition) and joined back on ``(workspace_id, run_id)``. Spark broadcasts
that one-row-per-workspace side only when its measured size is under the
broadcast threshold and otherwise uses a sort-merge join, whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.functions import clock, numbers
from scorekeep.functions import status as st
from scorekeep.functions import triage as tr
from scorekeep.operators import ranking


def latest_run_per_workspace(runs: DataFrame) -> DataFrame:
    """``(workspace_id, run_id)`` of each workspace's largest run id."""
    return runs.groupBy("workspace_id").agg(F.max("run_id").alias("run_id"))


def rows_of_latest_run(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of ``df`` that belong to their workspace's latest run."""
    return df.join(latest, ["workspace_id", "run_id"], "left_semi")


def latest_runs_per_workspace(run_log: DataFrame, n: int = 5) -> DataFrame:
    """Each workspace's n runs with the largest run id, exact repeats counted once."""
    cols = ["workspace_id", "run_id", "triggered_at", "finished_at", "status", "tables_succeeded", "tables_failed"]
    runs = run_log.select(*cols).dropDuplicates()
    order = [F.col("run_id").desc(), *[ranking.asc(c) for c in cols[2:]]]
    ranked = ranking.number_top_per_group(runs, ["workspace_id"], order, n, "run_rank")
    return ranked.select("workspace_id", F.col("run_rank").cast("int"), *cols[1:])


def run_health_summary(run_log: DataFrame) -> DataFrame:
    """Per workspace: runs by outcome, unfinished runs, failed tables and mean duration."""
    runs = run_log.dropDuplicates()
    outcome = st.status_key(F.col("status"))
    minutes = clock.elapsed_micros(F.col("triggered_at"), F.col("finished_at")) / F.lit(60_000_000.0)

    def runs_where(cond):
        return F.count_distinct(F.when(cond, F.col("run_id")))

    return runs.groupBy("workspace_id").agg(
        F.count_distinct("run_id").alias("runs"),
        runs_where(outcome == "success").alias("success_runs"),
        runs_where(outcome == "partial").alias("partial_runs"),
        runs_where(outcome == "failed").alias("failed_runs"),
        runs_where(F.col("finished_at").isNull()).alias("unfinished_runs"),
        F.coalesce(F.sum(F.coalesce(F.col("tables_failed"), F.lit(0))), F.lit(0)).cast("bigint")
        .alias("tables_failed_total"),
        F.avg(minutes).alias("mean_minutes"),
    )


def orphan_control_runs(control_runs: DataFrame, run_log: DataFrame) -> DataFrame:
    """``(workspace_id, run_id)`` pairs with control rows but no run-log entry for the run id."""
    counted = control_runs.groupBy("workspace_id", "run_id").agg(F.count(F.lit(1)).alias("control_rows"))
    logged = run_log.select("run_id").distinct()
    return counted.join(logged, "run_id", "left_anti").select("workspace_id", "run_id", "control_rows")


def completion_history(totals: DataFrame) -> DataFrame:
    """Overall completion of every (workspace, run) from its pillar totals, repeats counted once."""
    rows = totals.dropDuplicates()
    sums = rows.groupBy("workspace_id", "run_id").agg(
        F.sum(F.coalesce(F.col("total_controls").cast("bigint"), F.lit(0))).alias("total_controls"),
        F.sum(F.coalesce(F.col("implemented_controls").cast("bigint"), F.lit(0))).alias("implemented_controls"),
    )
    return sums.withColumn("completion_percent",
                           numbers.percent(F.col("implemented_controls"), F.col("total_controls")))


def completion_trend(history: DataFrame) -> DataFrame:
    """Completion of each run with the previous run's id and the change from it.

    One row per run of a workspace is tiny next to the control tables, and
    the window spills to disk if a workspace holds very many runs.
    """
    w = Window.partitionBy("workspace_id").orderBy("run_id")
    prev_id = F.lag("run_id").over(w)
    prev_pct = F.lag("completion_percent").over(w)
    return history.select("workspace_id", "run_id", "completion_percent", prev_id.alias("previous_run_id"),
                          (F.col("completion_percent") - prev_pct).alias("delta"))


def last_two_runs(runs: DataFrame) -> DataFrame:
    """Per workspace with two or more runs: ``latest_run_id`` and ``previous_run_id``."""
    distinct_runs = runs.select("workspace_id", "run_id").distinct()
    top2 = ranking.number_top_per_group(distinct_runs, ["workspace_id"], [F.col("run_id").desc()], 2, "_r")
    return top2.groupBy("workspace_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("run_id"))).alias("latest_run_id"),
        F.max(F.when(F.col("_r") == 2, F.col("run_id"))).alias("previous_run_id"),
    ).where(F.col("previous_run_id").isNotNull())


def control_regressions(triaged: DataFrame) -> DataFrame:
    """Controls that were Met in a workspace's previous run and are Not Met in its latest run."""
    pairs = last_two_runs(triaged)
    roles = pairs.select("workspace_id", F.explode(F.array(
        F.struct(F.col("latest_run_id").alias("run_id"), F.lit("latest").alias("role")),
        F.struct(F.col("previous_run_id").alias("run_id"), F.lit("previous").alias("role")),
    )).alias("r")).select("workspace_id", "r.run_id", "r.role")
    rows = triaged.join(roles, ["workspace_id", "run_id"])
    flags = rows.groupBy("workspace_id", "pillar", "waf_id").agg(
        F.max((F.col("role") == "previous") & (F.col("threshold_met") == st.MET)).alias("was_met"),
        F.max((F.col("role") == "latest") & (F.col("threshold_met") == st.NOT_MET)).alias("now_failing"),
    ).where(F.col("was_met") & F.col("now_failing"))
    return flags.join(pairs, "workspace_id").select("workspace_id", "pillar", "waf_id", "previous_run_id",
                                                    "latest_run_id")


def control_failure_streaks(triaged: DataFrame) -> DataFrame:
    """Consecutive failing runs of each control up to its latest run with rows.

    Two aggregations and no all-pairs step: per (key, run) whether it failed,
    then per key the latest passing run; the streak is the number of runs
    after it.
    """
    key = ["workspace_id", "pillar", "waf_id"]
    per_run = triaged.groupBy(*key, "run_id").agg(
        F.max(F.col("threshold_met") == st.NOT_MET).alias("failed"))
    w = Window.partitionBy(*key)
    marked = per_run.withColumn("_last_pass", F.max(F.when(~F.col("failed"), F.col("run_id"))).over(w))
    tail = marked.where(F.col("_last_pass").isNull() | (F.col("run_id") > F.col("_last_pass")))
    return tail.groupBy(*key).agg(
        F.count(F.lit(1)).alias("streak"),
        F.max("run_id").alias("latest_run_id"),
        F.min("run_id").alias("first_run_id"),
    )


def fleet_latest_snapshot(raw_by_pillar: dict[str, DataFrame]) -> DataFrame:
    """Per workspace and pillar, counts by status over the workspace's latest run.

    ``raw_by_pillar`` maps a pillar label to its control table as stored;
    exact repeats are counted once within a pillar's table.
    """
    present = {p: df for p, df in raw_by_pillar.items() if df is not None}
    runs = None
    for df in present.values():
        part = df.select("workspace_id", "run_id")
        runs = part if runs is None else runs.unionByName(part)
    latest = latest_run_per_workspace(runs)
    frames = []
    for label, df in present.items():
        rows = rows_of_latest_run(df, latest).dropDuplicates()
        normalised = st.normalize_status(F.col("threshold_met"))
        sev = tr.severity(F.col("score_percentage"), F.col("threshold_percentage"))
        frames.append(rows.groupBy("workspace_id", "run_id").agg(
            F.count(F.lit(1)).alias("controls"),
            F.count_if(normalised == st.MET).alias("met"),
            F.count_if(normalised == st.NOT_MET).alias("not_met"),
            F.count_if(~normalised.isin(st.MET, st.NOT_MET)).alias("other"),
            F.count_if((normalised == st.NOT_MET) & (sev == tr.CRITICAL)).alias("critical"),
        ).withColumn("pillar", F.lit(label)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("workspace_id", "pillar", "run_id", *[F.col(c).cast("bigint") for c in
                                                             ("controls", "met", "not_met", "other", "critical")],
                      numbers.percent(F.col("met"), F.col("controls")).alias("completion_percent"))


def fleet_completion_by_pillar(totals: DataFrame, pillars: Sequence[str]) -> DataFrame:
    """Fleet-wide completion per pillar over every workspace's latest run."""
    latest = latest_run_per_workspace(totals.select("workspace_id", "run_id"))
    rows = rows_of_latest_run(totals, latest).where(F.col("pillar").isin(*pillars)).dropDuplicates()
    sums = rows.groupBy("pillar").agg(
        F.count_distinct("workspace_id").alias("workspaces"),
        F.sum(F.coalesce(F.col("total_controls").cast("bigint"), F.lit(0))).alias("total_controls"),
        F.sum(F.coalesce(F.col("implemented_controls").cast("bigint"), F.lit(0))).alias("implemented_controls"),
    )
    return sums.withColumn("completion_percent",
                           numbers.percent(F.col("implemented_controls"), F.col("total_controls")))


def failing_control_frequency(triaged: DataFrame) -> DataFrame:
    """Per control key, how many workspaces have it in their latest run and how many fail it."""
    latest = latest_run_per_workspace(triaged.select("workspace_id", "run_id"))
    rows = rows_of_latest_run(triaged, latest)
    per_ws = rows.groupBy("pillar", "waf_id", "workspace_id").agg(
        F.max(F.col("threshold_met") == st.NOT_MET).alias("failing"))
    return per_ws.groupBy("pillar", "waf_id").agg(
        F.count(F.lit(1)).alias("workspaces"),
        F.count_if(F.col("failing")).alias("failing_workspaces"),
    ).withColumn("fail_share", F.col("failing_workspaces") / F.col("workspaces"))


def top_recommendations_per_workspace(triaged_recs: DataFrame, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
    """Per workspace, the n most urgent recommendations of its latest run."""
    latest = latest_run_per_workspace(triaged_recs.select("workspace_id", "run_id"))
    rows = rows_of_latest_run(triaged_recs, latest)
    cols = [c for c in rows.columns if c not in ("workspace_id", "run_id")]
    ranked = ranking.number_top_per_group(rows, ["workspace_id"], ranking.recommendation_order(cols),
                                          ranking.parse_top_n(n), "rec_rank")
    return ranked.select("workspace_id", "run_id", F.col("rec_rank").cast("int"), *cols)


def recommendation_source_gap(failing: DataFrame, curated: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (workspace, run): failing controls only in the controls, only in the curated list, in both.

    ``failing`` and ``curated`` hold ``workspace_id, run_id, pillar, waf_id``;
    ``runs`` every ``(workspace_id, run_id)`` to report. Null pillars never match.
    """
    keys = ["workspace_id", "run_id", "pillar", "waf_id"]
    a = failing.select(*keys).distinct().withColumn("_a", F.lit(True))
    b = curated.select(*keys).distinct().withColumn("_b", F.lit(True))
    cond = [a[k] == b[k] for k in keys]
    joined = a.join(b, cond, "full_outer").select(
        F.coalesce(a["workspace_id"], b["workspace_id"]).alias("workspace_id"),
        F.coalesce(a["run_id"], b["run_id"]).alias("run_id"), a["_a"], b["_b"])
    counts = joined.groupBy("workspace_id", "run_id").agg(
        F.count_if(F.col("_a") & F.col("_b").isNull()).alias("only_in_controls"),
        F.count_if(F.col("_b") & F.col("_a").isNull()).alias("only_in_recommendations"),
        F.count_if(F.col("_a") & F.col("_b")).alias("in_both"),
    )
    all_runs = runs.select("workspace_id", "run_id").distinct()
    return all_runs.join(counts, ["workspace_id", "run_id"], "left").select(
        "workspace_id", "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("only_in_controls", "only_in_recommendations", "in_both")])
