"""Remediation jobs: how long controls fail, what is still open, and what moves completion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.functions import clock
from scorekeep.operators import episodes as ep
from scorekeep.plans import sql
from scorekeep.plans.fleet import read_triaged_with_run
from scorekeep.sources import catalog, files


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return ep.failure_episodes(read_triaged_with_run(spark, folder), files.read_table(spark, folder, catalog.RUN_LOG))


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of runs in which a control failed, with its start and its fix."""
    return read_episodes(spark, folder).select(*ep.EPISODE_COLUMNS)


STATES_SQL = f"""
SELECT workspace_id, pillar, waf_id, run_id, bool_or(threshold_met = 'Not Met') AS fails,
       NOT bool_or(threshold_met = 'Not Met') AND bool_or(threshold_met = 'Met') AS passes,
       min(CASE WHEN threshold_met = 'Not Met' THEN {sql.severity_rank('severity')} END) AS severity_rank
FROM ({sql.TRIAGED_CONTROLS_WITH_RUN}) GROUP BY workspace_id, pillar, waf_id, run_id
"""

# The fix of a failing run is the next passing run; failing runs with the same fix are one episode.
EPISODES_WITH_SEVERITY_SQL = f"""
WITH s AS ({STATES_SQL}),
f AS (SELECT *, min(CASE WHEN passes THEN run_id END) OVER (PARTITION BY workspace_id, pillar, waf_id ORDER BY run_id
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS fixed_run_id FROM s),
e AS (SELECT workspace_id, pillar, waf_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failing_runs,
             fixed_run_id, arg_max(severity_rank, run_id) AS severity_rank
      FROM f WHERE fails GROUP BY workspace_id, pillar, waf_id, fixed_run_id),
r AS (SELECT run_id, min(triggered_at) AS at FROM run_log GROUP BY run_id)
SELECT e.*, o.at AS opened_at, x.at AS fixed_at
FROM e LEFT JOIN r o ON o.run_id = e.first_run_id LEFT JOIN r x ON x.run_id = e.fixed_run_id
"""

FAILURE_EPISODES_SQL = f"SELECT {', '.join(ep.EPISODE_COLUMNS)} FROM ({EPISODES_WITH_SEVERITY_SQL})"


def remediation_backlog(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every control that still fails, with its severity, owner and due date.

    ``as_of`` decides what is overdue; by default it is the latest start in the run log.
    """
    latest = files.read_table(spark, folder, catalog.RUN_LOG).agg(F.max("triggered_at")).scalar()
    return ep.remediation_backlog(read_episodes(spark, folder), latest if as_of is None else F.lit(clock.as_utc(as_of)))


REMEDIATION_BACKLOG_SQL = f"""
SELECT workspace_id, pillar, waf_id, first_run_id, opened_at, severity, {sql.timeframe('severity')} AS suggested_timeframe,
       {sql.owner('pillar')} AS suggested_owner, due_at, due_at < (SELECT max(triggered_at) FROM run_log) AS overdue
FROM (SELECT *, opened_at + to_hours(24 * CASE severity_rank WHEN 3 THEN 60 WHEN 4 THEN 90 ELSE 30 END) AS due_at,
             ['Critical', 'High', 'Medium', 'Low'][severity_rank] AS severity
      FROM ({EPISODES_WITH_SEVERITY_SQL}) WHERE fixed_run_id IS NULL)
"""


def remediation_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each control takes to get fixed, with open failures taken into account."""
    return ep.remediation_times(read_episodes(spark, folder), files.read_table(spark, folder, catalog.RUN_LOG))


REMEDIATION_TIMES_SQL = f"""
WITH w AS (SELECT workspace_id, max(triggered_at) AS latest FROM run_log GROUP BY workspace_id),
e AS (SELECT pillar, waf_id, fixed_run_id IS NOT NULL AS fixed,
             epoch_us(CASE WHEN fixed_run_id IS NULL THEN latest ELSE fixed_at END) - epoch_us(opened_at) AS span
      FROM ({EPISODES_WITH_SEVERITY_SQL}) LEFT JOIN w USING (workspace_id)),
n AS (SELECT pillar, waf_id, span, count(*) AS n, count_if(fixed) AS d FROM e WHERE span >= 0 GROUP BY pillar, waf_id, span),
k AS (SELECT *, sum(n) OVER (PARTITION BY pillar, waf_id ORDER BY span DESC) AS risk FROM n),
s AS (SELECT *, product(1 - d / risk) OVER (PARTITION BY pillar, waf_id ORDER BY span) AS survival FROM k)
SELECT pillar, waf_id, count(*) AS episodes, count_if(NOT fixed) AS open_episodes, count_if(coalesce(span < 0, true)) AS untimed_episodes,
       (SELECT min(span) / 86400000000 FROM s WHERE s.pillar = e.pillar AND s.waf_id = e.waf_id AND d > 0 AND survival <= 0.5 + 1e-9) AS median_days
FROM e GROUP BY pillar, waf_id
"""


def completion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each workspace's number of met controls changed from run to run."""
    return ep.completion_drivers(ep.control_states(read_triaged_with_run(spark, folder)))


COMPLETION_DRIVERS_SQL = f"""
WITH s AS ({STATES_SQL}),
r AS (SELECT workspace_id, run_id, lag(run_id) OVER (PARTITION BY workspace_id ORDER BY run_id) AS previous_run_id
      FROM (SELECT DISTINCT workspace_id, run_id FROM s)),
j AS (SELECT r.workspace_id, r.run_id, r.previous_run_id, s.pillar, s.waf_id,
             bool_or(s.run_id = r.run_id) AS here, coalesce(bool_or(s.run_id = r.previous_run_id), false) AS there,
             bool_or(s.run_id = r.run_id AND fails) AS fails, bool_or(s.run_id = r.run_id AND passes) AS met,
             coalesce(bool_or(s.run_id = r.previous_run_id AND fails), false) AS failed, coalesce(bool_or(s.run_id = r.previous_run_id AND passes), false) AS was_met
      FROM r JOIN s ON s.workspace_id = r.workspace_id AND s.run_id IN (r.run_id, r.previous_run_id) GROUP BY ALL)
SELECT workspace_id, run_id, pillar, previous_run_id, count_if(there) AS controls_before, count_if(here) AS controls_after,
       count_if(was_met) AS met_before, count_if(met) AS met_after, count_if(failed AND met) AS fixed, count_if(was_met AND fails) AS regressed,
       count_if(met AND NOT failed AND NOT was_met) AS newly_met, count_if(was_met AND NOT met AND NOT fails) AS no_longer_met
FROM j GROUP BY workspace_id, run_id, pillar, previous_run_id
"""
