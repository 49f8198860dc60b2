"""Failure episodes of controls, and what follows from them: backlog, time to fix, change per run.

A control's history is cut into episodes by one running count of its passing
runs: failing runs with the same count belong together, and the next passing
run, which raises the count, ends them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.functions import clock
from scorekeep.functions import status as st
from scorekeep.functions import triage

CONTROL_KEY = ("workspace_id", "pillar", "waf_id")
EPISODE_COLUMNS = (*CONTROL_KEY, "first_run_id", "last_run_id", "failing_runs", "fixed_run_id", "opened_at", "fixed_at")
FAILING, MET, NEITHER = "failing", "met", "neither"
# Days until a remediation is due: the upper end of each suggested window.
DUE_DAYS = {triage.NEAR: 30, triage.MID: 60, triage.LATER: 90}
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def control_states(triaged: DataFrame) -> DataFrame:
    """One row per control and run: its state there, and the worst severity of its failing rows.

    Failing if any row is Not Met, else met if any is Met, else neither.
    Repeated rows change nothing.
    """
    fails, status = F.col("threshold_met") == st.NOT_MET, F.col("threshold_met")
    return triaged.groupBy(*CONTROL_KEY, "run_id").agg(
        F.when(F.bool_or(fails), FAILING).when(F.bool_or(status == st.MET), MET).otherwise(NEITHER).alias("state"),
        F.min(F.when(fails, triage.severity_rank(F.col("severity")))).alias("severity_rank"))


def run_times(run_log: DataFrame) -> DataFrame:
    """Start time of every logged run; copies of a run count once."""
    return run_log.groupBy("run_id").agg(F.min("triggered_at").alias("at"))


def failure_episodes(triaged: DataFrame, run_log: DataFrame) -> DataFrame:
    """Every longest series of failing runs of a control without a passing run between them.

    Runs in which a control neither fails nor passes don't end or prolong an
    episode. Adds severity to the columns of the episode: the worst one in its
    last failing run.
    """
    in_order = Window.partitionBy(*CONTROL_KEY).orderBy("run_id")
    failing, passing = F.col("state") == FAILING, F.col("state") == MET
    passed = F.count_if(passing).over(in_order) - F.when(passing, 1).otherwise(0)
    runs = control_states(triaged).where(failing | passing).withColumn("_passed", passed)
    found = runs.groupBy(*CONTROL_KEY, "_passed").agg(
        F.min(F.when(failing, F.col("run_id"))).alias("first_run_id"), F.max(F.when(failing, F.col("run_id"))).alias("last_run_id"),
        F.count_if(failing).alias("failing_runs"), F.max(F.when(passing, F.col("run_id"))).alias("fixed_run_id"),
        F.max_by("severity_rank", F.when(failing, F.col("run_id"))).alias("_rank")).where("failing_runs > 0")
    times = run_times(run_log)
    opened = times.select(F.col("run_id").alias("first_run_id"), F.col("at").alias("opened_at"))
    fixed = times.select(F.col("run_id").alias("fixed_run_id"), F.col("at").alias("fixed_at"))
    severity = F.element_at(F.array(*map(F.lit, triage.SEVERITIES)), F.col("_rank"))
    return found.join(opened, "first_run_id", "left").join(fixed, "fixed_run_id", "left").select(*EPISODE_COLUMNS, severity.alias("severity"))


def days_later(start: Column, days: Column) -> Column:
    """``start`` plus days of 24 hours, whatever the session time zone."""
    return F.timestamp_micros(F.unix_micros(start) + days.cast("bigint") * F.lit(DAY_MICROS))


def remediation_backlog(episodes: DataFrame, as_of: Column) -> DataFrame:
    """Controls that still fail, with severity, owner and due date, and whether that lies before ``as_of``."""
    window = triage.timeframe(F.col("severity"))
    days = F.create_map(*[F.lit(x) for pair in DUE_DAYS.items() for x in pair])[F.col("suggested_timeframe")]
    return (episodes.where("fixed_run_id is null").withColumns({"suggested_timeframe": window, "suggested_owner": triage.owner(F.col("pillar"))})
            .withColumn("due_at", days_later(F.col("opened_at"), days))
            .select(*CONTROL_KEY, "first_run_id", "opened_at", "severity", "suggested_timeframe", "suggested_owner", "due_at",
                    (F.col("due_at") < as_of).alias("overdue")))


def survival_medians(lengths: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Kaplan-Meier median of ``length`` (microseconds) per ``key``; ``fixed`` says which lengths ended.

    The estimate needs, for every length, how many others are as long. To keep
    a key with very many episodes out of a single task, lengths are first
    counted per hour, and sorted only within their hour.
    """
    hour = [*key, "_hour"]
    counts = (lengths.groupBy(*key, "length").agg(F.count("*").alias("_n"), F.count_if("fixed").alias("_ended"))
              .withColumn("_hour", F.floor(F.col("length") / HOUR_MICROS)))
    later = Window.partitionBy(*key).orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy(*hour).agg(F.sum("_n").alias("_all")).select(*hour, F.coalesce(F.sum("_all").over(later), F.lit(0)).alias("_longer"))
    at_risk = F.col("_longer") + F.sum("_n").over(Window.partitionBy(*hour).orderBy(F.col("length").desc()))
    # Logarithms add up; where all that are left end at once, nothing survives.
    step = F.when(F.col("_ended") == at_risk, F.lit(-1e9)).otherwise(F.log1p(-F.col("_ended") / at_risk))
    steps = counts.join(hours, hour).withColumn("_step", step)
    earlier = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.groupBy(*hour).agg(F.sum("_step").alias("_sum")).select(*hour, F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_before"))
    survival = F.col("_before") + F.sum("_step").over(Window.partitionBy(*hour).orderBy("length"))
    return (steps.join(before, hour).withColumn("_survival", survival).where(F.col("_survival") <= math.log(0.5 + 1e-9))
            .where("_ended > 0").groupBy(*key).agg((F.min("length") / DAY_MICROS).alias("median_days")))


def remediation_times(episodes: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per control, its episodes over all workspaces and the median number of days until one is fixed.

    Open episodes count as lasting at least until their workspace's latest
    logged run. Episodes without both times, or that end before they open,
    are counted but not timed.
    """
    key = ("pillar", "waf_id")
    latest = run_log.groupBy("workspace_id").agg(F.max("triggered_at").alias("_latest"))
    fixed = F.col("fixed_run_id").isNotNull()
    length = clock.elapsed_micros(F.col("opened_at"), F.when(fixed, F.col("fixed_at")).otherwise(F.col("_latest")))
    spans = episodes.join(latest, "workspace_id", "left").select(*key, fixed.alias("fixed"), F.when(length >= 0, length).alias("length"))
    counts = spans.groupBy(*key).agg(F.count("*").alias("episodes"), F.count_if(~F.col("fixed")).alias("open_episodes"),
                                     F.count_if(F.col("length").isNull()).alias("untimed_episodes"))
    return counts.join(survival_medians(spans.where("length is not null"), key), list(key), "left")


def completion_drivers(states: DataFrame) -> DataFrame:
    """Per workspace, run and pillar, how controls changed since the workspace's previous run.

    Every state counts once as its own run's and once as what came before the
    next run, so both sides of a comparison meet in one aggregation.
    """
    in_order = Window.partitionBy("workspace_id").orderBy("run_id")
    runs = states.select("workspace_id", "run_id").distinct().select(
        "workspace_id", "run_id", F.lag("run_id").over(in_order).alias("previous_run_id"), F.lead("run_id").over(in_order).alias("_next"))
    sides = F.array(F.struct(F.col("run_id").alias("run"), F.lit(None).cast("string").alias("before"), F.col("state").alias("after")),
                    F.struct(F.col("_next").alias("run"), F.col("state").alias("before"), F.lit(None).cast("string").alias("after")))
    pairs = (states.join(runs.drop("previous_run_id"), ["workspace_id", "run_id"]).select(*CONTROL_KEY, F.inline(sides)).where("run is not null")
             .groupBy(*CONTROL_KEY, F.col("run").alias("run_id")).agg(F.max("before").alias("before"), F.max("after").alias("after")))
    was, now = F.col("before"), F.col("after")
    count = lambda condition, name: F.count_if(F.coalesce(condition, F.lit(False))).alias(name)
    counted = pairs.groupBy("workspace_id", "run_id", "pillar").agg(
        F.count("before").alias("controls_before"), F.count("after").alias("controls_after"), count(was == MET, "met_before"), count(now == MET, "met_after"),
        count((was == FAILING) & (now == MET), "fixed"), count((was == MET) & (now == FAILING), "regressed"),
        count((now == MET) & (was.isNull() | (was == NEITHER)), "newly_met"), count((was == MET) & (now.isNull() | (now == NEITHER)), "no_longer_met"))
    return counted.join(runs.drop("_next"), ["workspace_id", "run_id"]).select("workspace_id", "run_id", "pillar", "previous_run_id", *counted.columns[3:])
