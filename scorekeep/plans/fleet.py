"""Fleet jobs: latest runs, history and data quality across workspaces and runs.

Unlike the scorecard jobs, which take each table whole as one assessment,
these keep ``workspace_id`` and ``run_id`` and work across the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep import session as sess
from scorekeep.functions import clock, text
from scorekeep.operators import assessment as asm
from scorekeep.operators import history, quality, stats
from scorekeep.plans import sql
from scorekeep.sources import catalog, files

RUN = ("workspace_id", "run_id")
FLEET_NAMESPACE = ("spark_catalog", "scorekeep_fleet")


def raw_controls_by_pillar(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    return asm.controls_by_pillar(files.read_tables(spark, folder, catalog.CONTROL_TABLES))


def read_controls_with_run(spark: SparkSession, folder: str) -> DataFrame:
    return asm.conform_controls(raw_controls_by_pillar(spark, folder), RUN)


def read_triaged_with_run(spark: SparkSession, folder: str) -> DataFrame:
    return asm.triage_controls(read_controls_with_run(spark, folder))


# ---------------------------------------------------------------- latest runs


def fleet_latest_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by status, critical failures and completion per workspace and pillar, latest run only."""
    return history.fleet_latest_snapshot(raw_controls_by_pillar(spark, folder))


def fleet_latest_snapshot(spark: SparkSession, folder: str, namespace=FLEET_NAMESPACE,
                          table: str = "fleet_latest_snapshot") -> DataFrame:
    """Score every workspace's latest run and publish it as a table, replacing the previous one."""
    return spark.table(catalog.publish_table(spark, fleet_latest_frame(spark, folder), namespace, table))


def _fleet_sql() -> str:
    runs = " UNION ALL ".join(f"SELECT workspace_id, run_id FROM {t}" for t in catalog.CONTROL_TABLES)
    parts = []
    for t, label in asm.PILLAR_OF_TABLE.items():
        st_ = sql.normalized_status("threshold_met")
        sev = sql.severity("score_percentage", "threshold_percentage")
        parts.append(f"""
  SELECT r.workspace_id, '{label}' AS pillar, r.run_id, count(*) AS controls,
         count_if(({st_}) = 'Met') AS met, count_if(({st_}) = 'Not Met') AS not_met,
         count_if(({st_}) NOT IN ('Met', 'Not Met')) AS other,
         count_if(({st_}) = 'Not Met' AND ({sev}) = 'Critical') AS critical
  FROM (SELECT DISTINCT t.* FROM {t} t JOIN latest l ON t.workspace_id = l.workspace_id AND t.run_id = l.run_id) r
  GROUP BY r.workspace_id, r.run_id""")
    body = " UNION ALL ".join(parts)
    return f"""
WITH latest AS (SELECT workspace_id, max(run_id) AS run_id FROM ({runs}) GROUP BY workspace_id)
SELECT workspace_id, pillar, run_id, controls, met, not_met, other, critical,
       {sql.percent('met', 'controls')} AS completion_percent
FROM ({body})
"""


FLEET_LATEST_SNAPSHOT_SQL = _fleet_sql()


def latest_runs_per_workspace(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each workspace's most recent reload runs by run id."""
    return history.latest_runs_per_workspace(files.read_table(spark, folder, catalog.RUN_LOG), n)


LATEST_RUNS_PER_WORKSPACE_SQL = """
SELECT workspace_id, run_rank, run_id, triggered_at, finished_at, status, tables_succeeded, tables_failed FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY run_id DESC) AS INTEGER) AS run_rank
  FROM (SELECT DISTINCT workspace_id, run_id, triggered_at, finished_at, status, tables_succeeded, tables_failed
        FROM run_log)) WHERE run_rank <= 5
"""


def run_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reload health per workspace."""
    return history.run_health_summary(files.read_table(spark, folder, catalog.RUN_LOG))


RUN_HEALTH_SUMMARY_SQL = f"""
SELECT workspace_id, count(DISTINCT run_id) AS runs,
       count(DISTINCT CASE WHEN {sql.status_key('status')} = 'success' THEN run_id END) AS success_runs,
       count(DISTINCT CASE WHEN {sql.status_key('status')} = 'partial' THEN run_id END) AS partial_runs,
       count(DISTINCT CASE WHEN {sql.status_key('status')} = 'failed' THEN run_id END) AS failed_runs,
       count(DISTINCT CASE WHEN finished_at IS NULL THEN run_id END) AS unfinished_runs,
       CAST(coalesce(sum(coalesce(tables_failed, 0)), 0) AS BIGINT) AS tables_failed_total,
       avg((epoch_us(finished_at) - epoch_us(triggered_at)) / 60000000.0) AS mean_minutes
FROM (SELECT DISTINCT * FROM run_log) GROUP BY workspace_id
"""


def orphan_control_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Assessment runs with control rows but no reload-log entry."""
    runs = read_controls_with_run(spark, folder).select(*RUN)
    return history.orphan_control_runs(runs, files.read_table(spark, folder, catalog.RUN_LOG))


ORPHAN_CONTROL_RUNS_SQL = f"""
SELECT workspace_id, run_id, count(*) AS control_rows FROM ({sql.CONTROLS_WITH_RUN})
WHERE run_id NOT IN (SELECT run_id FROM run_log) GROUP BY workspace_id, run_id
"""


def completion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each workspace's overall completion for every run, from its pillar totals."""
    return history.completion_history(files.read_table(spark, folder, catalog.PILLAR_TOTALS))


COMPLETION_HISTORY_SQL = f"""
SELECT workspace_id, run_id, CAST(sum(coalesce(total_controls, 0)) AS BIGINT) AS total_controls,
       CAST(sum(coalesce(implemented_controls, 0)) AS BIGINT) AS implemented_controls,
       {sql.percent('sum(coalesce(implemented_controls, 0))', 'sum(coalesce(total_controls, 0))')}
         AS completion_percent
FROM (SELECT DISTINCT * FROM waf_total_percentage_across_pillars) GROUP BY workspace_id, run_id
"""


def completion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each workspace's completion from one run to the next."""
    return history.completion_trend(completion_history(spark, folder))


COMPLETION_TREND_SQL = f"""
SELECT workspace_id, run_id, completion_percent,
       lag(run_id) OVER (PARTITION BY workspace_id ORDER BY run_id) AS previous_run_id,
       completion_percent - lag(completion_percent) OVER (PARTITION BY workspace_id ORDER BY run_id) AS delta
FROM ({COMPLETION_HISTORY_SQL})
"""


def control_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Controls that passed in the previous run and fail in the latest."""
    return history.control_regressions(read_triaged_with_run(spark, folder))


CONTROL_REGRESSIONS_SQL = f"""
WITH t AS ({sql.TRIAGED_CONTROLS_WITH_RUN}),
ranked AS (SELECT workspace_id, run_id, row_number() OVER (PARTITION BY workspace_id ORDER BY run_id DESC) AS r
           FROM (SELECT DISTINCT workspace_id, run_id FROM t)),
pairs AS (SELECT workspace_id, max(CASE WHEN r = 1 THEN run_id END) AS latest_run_id,
                 max(CASE WHEN r = 2 THEN run_id END) AS previous_run_id
          FROM ranked WHERE r <= 2 GROUP BY workspace_id HAVING count(*) = 2)
SELECT p.workspace_id, t.pillar, t.waf_id, p.previous_run_id, p.latest_run_id
FROM t JOIN pairs p ON t.workspace_id = p.workspace_id
GROUP BY p.workspace_id, t.pillar, t.waf_id, p.previous_run_id, p.latest_run_id
HAVING bool_or(t.run_id = p.previous_run_id AND t.threshold_met = 'Met')
   AND bool_or(t.run_id = p.latest_run_id AND t.threshold_met = 'Not Met')
"""


def control_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the most recent runs in a row each control has failed."""
    return history.control_failure_streaks(read_triaged_with_run(spark, folder))


CONTROL_FAILURE_STREAKS_SQL = f"""
WITH per_run AS (SELECT workspace_id, pillar, waf_id, run_id, bool_or(threshold_met = 'Not Met') AS failed
                 FROM ({sql.TRIAGED_CONTROLS_WITH_RUN}) GROUP BY workspace_id, pillar, waf_id, run_id),
marked AS (SELECT *, max(CASE WHEN NOT failed THEN run_id END)
                     OVER (PARTITION BY workspace_id, pillar, waf_id) AS last_pass FROM per_run)
SELECT workspace_id, pillar, waf_id, count(*) AS streak, max(run_id) AS latest_run_id, min(run_id) AS first_run_id
FROM marked WHERE last_pass IS NULL OR run_id > last_pass GROUP BY workspace_id, pillar, waf_id
"""


def top_recommendations_per_workspace(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """For every workspace, the N most urgent recommendations of its latest run."""
    recs = asm.triage_recommendations(asm.conform_recommendations(
        files.read_table(spark, folder, catalog.RECOMMENDATIONS), RUN))
    return history.top_recommendations_per_workspace(recs, n)


def _top_per_ws_sql() -> str:
    from scorekeep.plans.scorecard import RECOMMENDATION_ORDER_SQL
    recs = sql.triaged_recommendations(
        "SELECT workspace_id, run_id, waf_id, pillar_name AS pillar, principle, best_practice, "
        "CAST(score_percentage AS DOUBLE) AS score_percentage, "
        "CAST(control_threshold_pct AS DOUBLE) AS threshold_percentage, "
        "recommendation_if_not_met AS recommendation FROM waf_recommendations_not_met", "workspace_id, run_id, ")
    return f"""
WITH t AS ({recs}),
latest AS (SELECT workspace_id, max(run_id) AS run_id FROM t GROUP BY workspace_id)
SELECT workspace_id, run_id, rec_rank, waf_id, pillar, principle, best_practice, score_percentage,
       threshold_percentage, recommendation, gap_to_threshold, severity, suggested_timeframe, suggested_owner FROM (
  SELECT t.*, CAST(row_number() OVER (PARTITION BY t.workspace_id ORDER BY {RECOMMENDATION_ORDER_SQL}) AS INTEGER)
         AS rec_rank
  FROM t JOIN latest l ON t.workspace_id = l.workspace_id AND t.run_id = l.run_id) WHERE rec_rank <= 15
"""


TOP_RECOMMENDATIONS_PER_WORKSPACE_SQL = _top_per_ws_sql()


def recommendation_source_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Failing controls against the curated recommendation list, per workspace and run."""
    triaged = read_triaged_with_run(spark, folder)
    failing = triaged.where(F.col("threshold_met") == "Not Met").select(*RUN, "pillar", "waf_id")
    recs = files.read_table(spark, folder, catalog.RECOMMENDATIONS)
    curated = recs.select(*RUN, F.col("pillar_name").alias("pillar"), "waf_id")
    runs = triaged.select(*RUN).unionByName(recs.select(*RUN))
    return history.recommendation_source_gap(failing, curated, runs)


RECOMMENDATION_SOURCE_GAP_SQL = f"""
WITH a AS (SELECT DISTINCT workspace_id, run_id, pillar, waf_id FROM ({sql.TRIAGED_CONTROLS_WITH_RUN})
           WHERE threshold_met = 'Not Met'),
b AS (SELECT DISTINCT workspace_id, run_id, pillar_name AS pillar, waf_id FROM waf_recommendations_not_met),
runs AS (SELECT workspace_id, run_id FROM ({sql.CONTROLS_WITH_RUN})
         UNION SELECT workspace_id, run_id FROM waf_recommendations_not_met),
j AS (SELECT coalesce(a.workspace_id, b.workspace_id) AS workspace_id, coalesce(a.run_id, b.run_id) AS run_id,
             a.waf_id IS NOT NULL AS in_a, b.waf_id IS NOT NULL AS in_b
      FROM a FULL OUTER JOIN b ON a.workspace_id = b.workspace_id AND a.run_id = b.run_id
                               AND a.pillar = b.pillar AND a.waf_id = b.waf_id),
c AS (SELECT workspace_id, run_id, count_if(in_a AND NOT in_b) AS x, count_if(in_b AND NOT in_a) AS y,
             count_if(in_a AND in_b) AS z FROM j GROUP BY workspace_id, run_id)
SELECT r.workspace_id, r.run_id, CAST(coalesce(c.x, 0) AS BIGINT) AS only_in_controls,
       CAST(coalesce(c.y, 0) AS BIGINT) AS only_in_recommendations, CAST(coalesce(c.z, 0) AS BIGINT) AS in_both
FROM runs r LEFT JOIN c ON r.workspace_id = c.workspace_id AND r.run_id = c.run_id
"""


def fleet_completion_by_pillar(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide completion per pillar over every workspace's latest run."""
    return history.fleet_completion_by_pillar(files.read_table(spark, folder, catalog.PILLAR_TOTALS), asm.PILLARS)


_LABELS = ", ".join(f"'{p}'" for p in asm.PILLARS)
FLEET_COMPLETION_BY_PILLAR_SQL = f"""
WITH latest AS (SELECT workspace_id, max(run_id) AS run_id FROM waf_total_percentage_across_pillars
                GROUP BY workspace_id),
rows AS (SELECT DISTINCT t.* FROM waf_total_percentage_across_pillars t
         JOIN latest l ON t.workspace_id = l.workspace_id AND t.run_id = l.run_id WHERE t.pillar IN ({_LABELS}))
SELECT pillar, count(DISTINCT workspace_id) AS workspaces,
       CAST(sum(coalesce(total_controls, 0)) AS BIGINT) AS total_controls,
       CAST(sum(coalesce(implemented_controls, 0)) AS BIGINT) AS implemented_controls,
       {sql.percent('sum(coalesce(implemented_controls, 0))', 'sum(coalesce(total_controls, 0))')}
         AS completion_percent
FROM rows GROUP BY pillar
"""


def failing_control_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Controls ranked by how many workspaces fail them in their latest run."""
    return history.failing_control_frequency(read_triaged_with_run(spark, folder))


FAILING_CONTROL_FREQUENCY_SQL = f"""
WITH t AS ({sql.TRIAGED_CONTROLS_WITH_RUN}),
latest AS (SELECT workspace_id, max(run_id) AS run_id FROM t GROUP BY workspace_id),
per_ws AS (SELECT t.pillar, t.waf_id, t.workspace_id, bool_or(t.threshold_met = 'Not Met') AS failing
           FROM t JOIN latest l ON t.workspace_id = l.workspace_id AND t.run_id = l.run_id
           GROUP BY t.pillar, t.waf_id, t.workspace_id)
SELECT pillar, waf_id, count(*) AS workspaces, count_if(failing) AS failing_workspaces,
       count_if(failing) / count(*) AS fail_share
FROM per_ws GROUP BY pillar, waf_id
"""

# ---------------------------------------------------------------- statistics


def score_quantiles_by_pillar(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score quartiles and 90th percentile per pillar."""
    return stats.score_quantiles(read_controls_with_run(spark, folder))


def approx_distinct_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct control codes and runs per workspace."""
    return stats.approx_distinct_controls(read_controls_with_run(spark, folder))


# ---------------------------------------------------------------- quality


def duplicate_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Controls seen more than once in one run of one workspace: copies or conflicts."""
    frames = []
    for label, df in raw_controls_by_pillar(spark, folder).items():
        if df is not None:
            frames.append(quality.duplicate_controls(df.withColumn("pillar", F.lit(label))))
    return asm.union_all(frames).select("workspace_id", "run_id", "pillar", "waf_id", "rows", "distinct_rows")


def _duplicates_sql() -> str:
    parts = []
    for t, label in asm.PILLAR_OF_TABLE.items():
        parts.append(f"""
  SELECT workspace_id, run_id, '{label}' AS pillar, waf_id, sum(c) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY workspace_id, run_id, waf_id HAVING sum(c) > 1""")
    return "SELECT workspace_id, run_id, pillar, waf_id, CAST(rows AS BIGINT) AS rows, distinct_rows FROM (" + \
        " UNION ALL ".join(parts) + ")"


DUPLICATE_CONTROLS_SQL = _duplicates_sql()


def status_score_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reported status against what score and threshold say, per pillar."""
    from scorekeep.plans.scorecard import read_triaged_controls
    return quality.status_score_agreement(read_triaged_controls(spark, folder))


STATUS_SCORE_AGREEMENT_SQL = f"""
SELECT pillar, threshold_met AS status,
       CASE WHEN score_percentage IS NULL OR threshold_percentage IS NULL
                 OR {sql.is_nan('score_percentage')} OR {sql.is_nan('threshold_percentage')} THEN 'unscored'
            WHEN score_percentage >= threshold_percentage THEN 'passing' ELSE 'failing' END AS verdict,
       count(*) AS rows
FROM ({sql.TRIAGED_CONTROLS}) GROUP BY ALL
"""


def pillar_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported pillar totals against the controls present for the same run and pillar."""
    totals = files.read_table(spark, folder, catalog.PILLAR_TOTALS)
    return quality.pillar_totals_reconciliation(totals, read_controls_with_run(spark, folder), asm.PILLARS)


PILLAR_TOTALS_RECONCILIATION_SQL = f"""
WITH rep AS (SELECT DISTINCT workspace_id, run_id, pillar, total_controls, implemented_controls, completion_percent
             FROM waf_total_percentage_across_pillars WHERE pillar IN ({_LABELS})),
cnt AS (SELECT workspace_id, run_id, pillar, count(DISTINCT waf_id) AS cc,
               count(DISTINCT CASE WHEN implemented = 'Yes' THEN waf_id END) AS ci
        FROM ({sql.CONTROLS_WITH_RUN}) GROUP BY workspace_id, run_id, pillar)
SELECT rep.workspace_id, rep.run_id, rep.pillar, rep.total_controls, rep.implemented_controls,
       rep.completion_percent, CAST(coalesce(cc, 0) AS BIGINT) AS counted_controls,
       CAST(coalesce(ci, 0) AS BIGINT) AS counted_implemented,
       coalesce(rep.total_controls = coalesce(cc, 0), false) AS totals_match
FROM rep LEFT JOIN cnt ON rep.workspace_id = cnt.workspace_id AND rep.run_id = cnt.run_id AND rep.pillar = cnt.pillar
"""


def quarantine_frame(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    clean, bad = quality.split_quarantine(read_controls_with_run(spark, folder))
    return clean, bad.select("workspace_id", "run_id", "pillar", "waf_id", "reason")


def control_quarantine(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write clean control rows onward and bad rows, with their reason, to a quarantine table."""
    out = output_dir or sess.output_dir(spark, "control_quarantine")
    clean, bad = quality.split_quarantine(read_controls_with_run(spark, folder))
    clean.write.mode("overwrite").parquet(f"{out}/clean_controls")
    bad.write.mode("overwrite").parquet(f"{out}/quarantined_controls")
    return spark.read.parquet(f"{out}/quarantined_controls").select(
        "workspace_id", "run_id", "pillar", "waf_id", "reason")


def _quarantine_sql() -> str:
    st_ = sql.normalized_status("threshold_met")

    def rng(c, name):
        return (f"WHEN {c} IS NULL THEN '{name}_missing' WHEN {sql.is_nan(c)} THEN '{name}_nan' "
                f"WHEN {c} < 0 OR {c} > 100 THEN '{name}_out_of_range' ")
    reason = (f"CASE {rng('score_percentage', 'score')}{rng('threshold_percentage', 'threshold')}"
              f"WHEN ({st_}) = 'Unknown' THEN 'status_missing' "
              f"WHEN ({st_}) NOT IN ('Met', 'Not Met') THEN 'status_unrecognised' END")
    return (f"SELECT * FROM (SELECT workspace_id, run_id, pillar, waf_id, {reason} AS reason "
            f"FROM ({sql.CONTROLS_WITH_RUN})) WHERE reason IS NOT NULL")


CONTROL_QUARANTINE_SQL = _quarantine_sql()

# ---------------------------------------------------------------- logs


def snapshot_clock_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run times as UTC text and elapsed durations."""
    runs = files.read_table(spark, folder, catalog.RUN_LOG)
    t, f = F.col("triggered_at"), F.col("finished_at")
    return runs.select(
        "run_id",
        clock.utc_text(t, clock.SNAPSHOT_ID_PATTERN).alias("started_text"),
        clock.utc_text(f, clock.SNAPSHOT_TS_PATTERN).alias("finished_text"),
        clock.elapsed_ms(t, f).alias("elapsed_ms"),
        clock.elapsed_seconds(t, f).alias("elapsed_seconds"),
    )


SNAPSHOT_CLOCK_TEXT_SQL = """
SELECT run_id, strftime(timezone('UTC', triggered_at), '%Y%m%dT%H%M%SZ') AS started_text,
       strftime(timezone('UTC', finished_at), '%Y-%m-%d %H:%M:%S') AS finished_text,
       CAST(trunc((epoch_us(finished_at) - epoch_us(triggered_at)) / 1000.0) AS BIGINT) AS elapsed_ms,
       CAST(printf('%.2f', (epoch_us(finished_at) - epoch_us(triggered_at)) / 1000000.0) AS DOUBLE) AS elapsed_seconds
FROM run_log
"""

ROW_TEXT_COLUMNS = ("run_id", "workspace_id", "status", "tables_succeeded", "tables_failed")


def row_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each run-log row as one line of name=value pairs."""
    runs = files.read_table(spark, folder, catalog.RUN_LOG).select(*ROW_TEXT_COLUMNS)
    return runs.select("run_id", text.row_text(ROW_TEXT_COLUMNS).alias("line"))


ROW_TEXT_SQL = "SELECT run_id, " + " || ' | ' || ".join(
    f"'{c}=' || coalesce(CAST({c} AS VARCHAR), 'null')" for c in ROW_TEXT_COLUMNS) + " AS line FROM run_log"

# ---------------------------------------------------------------- current state


def controls_upsert(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Merge every run's triaged controls into the persisted current-state table and return it."""
    from scorekeep.operators.state import PartitionedTable
    from scorekeep.operators.upsert import apply_runs
    from scorekeep.streaming.sources import stream_dir
    path = state_path or f"{stream_dir(spark, 'controls_upsert', folder)}/current_controls"
    return apply_runs(PartitionedTable(spark, path), read_triaged_with_run(spark, folder))


CONTROLS_UPSERT_SQL = f"""
SELECT workspace_id, run_id, pillar, waf_id, principle, best_practice, score_percentage, threshold_percentage,
       threshold_met, implemented, gap_to_threshold, severity, suggested_timeframe, suggested_owner FROM (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, pillar, waf_id ORDER BY run_id DESC,
    principle ASC NULLS FIRST, best_practice ASC NULLS FIRST, score_percentage ASC NULLS FIRST,
    threshold_percentage ASC NULLS FIRST, threshold_met ASC NULLS FIRST, implemented ASC NULLS FIRST,
    gap_to_threshold ASC NULLS FIRST, severity ASC NULLS FIRST, suggested_timeframe ASC NULLS FIRST,
    suggested_owner ASC NULLS FIRST) AS rn
  FROM ({sql.TRIAGED_CONTROLS_WITH_RUN})) WHERE rn = 1
"""

TRIAGED_CONTROLS_WITH_RUN_SQL = sql.TRIAGED_CONTROLS_WITH_RUN

LATEST_RUN_PER_WORKSPACE_SQL = """
SELECT l.workspace_id, l.run_id, l.status, l.finished_at, r.runs FROM (
  SELECT workspace_id, run_id, status, finished_at,
         row_number() OVER (PARTITION BY workspace_id ORDER BY run_id DESC) AS rn FROM run_log) l
JOIN (SELECT workspace_id, count(DISTINCT run_id) AS runs FROM run_log GROUP BY workspace_id) r
  ON l.workspace_id = r.workspace_id
WHERE l.rn = 1
"""

# ---------------------------------------------------------------- further checks


def stale_completion_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Pillar-total rows whose stored completion percentage is missing or disagrees with the counts.

    ``recomputed_percent`` is implemented * 100 / total (null when the total
    is null or 0). ``issue`` is 'no_total' when it cannot be computed,
    'missing' when the stored value is null, 'stale' when the two differ by
    more than 1e-9. Rows without an issue are absent.
    """
    totals = files.read_table(spark, folder, catalog.PILLAR_TOTALS)
    t, i, c = F.col("total_controls"), F.col("implemented_controls"), F.col("completion_percent")
    recomputed = F.when(t.isNotNull() & (t != 0) & i.isNotNull(), i.cast("double") * F.lit(100.0) / t)
    issue = (F.when(recomputed.isNull(), F.lit("no_total")).when(c.isNull(), F.lit("missing"))
             .when(F.isnan(c) | (F.abs(c - recomputed) > F.lit(1e-9)), F.lit("stale")))
    out = totals.select("workspace_id", "run_id", "pillar", "total_controls", "implemented_controls",
                        "completion_percent", recomputed.alias("recomputed_percent"), issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


STALE_COMPLETION_PERCENT_SQL = f"""
SELECT * FROM (
  SELECT workspace_id, run_id, pillar, total_controls, implemented_controls, completion_percent,
         CASE WHEN total_controls IS NOT NULL AND total_controls <> 0 AND implemented_controls IS NOT NULL
              THEN CAST(implemented_controls AS DOUBLE) * 100 / total_controls END AS recomputed_percent,
         CASE WHEN NOT (total_controls IS NOT NULL AND total_controls <> 0 AND implemented_controls IS NOT NULL)
                   THEN 'no_total'
              WHEN completion_percent IS NULL THEN 'missing'
              WHEN {sql.is_nan('completion_percent')}
                   OR abs(completion_percent - CAST(implemented_controls AS DOUBLE) * 100 / total_controls) > 1e-9
                   THEN 'stale' END AS issue
  FROM waf_total_percentage_across_pillars) WHERE issue IS NOT NULL
"""


def severity_mix_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per workspace, the failing controls of its latest run by severity."""
    triaged = read_triaged_with_run(spark, folder)
    latest = history.latest_run_per_workspace(triaged.select(*RUN))
    failing = history.rows_of_latest_run(triaged, latest).where(F.col("threshold_met") == "Not Met")
    counts = failing.groupBy(*RUN).agg(*[
        F.count_if(F.col("severity") == F.lit(s)).alias(s.lower()) for s in ("Critical", "High", "Medium", "Low")])
    return latest.join(counts, list(RUN), "left").select(
        *RUN, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("critical", "high", "medium", "low")])


SEVERITY_MIX_LATEST_SQL = f"""
WITH t AS ({sql.TRIAGED_CONTROLS_WITH_RUN}),
latest AS (SELECT workspace_id, max(run_id) AS run_id FROM t GROUP BY workspace_id),
c AS (SELECT t.workspace_id, t.run_id, count_if(severity = 'Critical') AS critical, count_if(severity = 'High') AS high,
             count_if(severity = 'Medium') AS medium, count_if(severity = 'Low') AS low
      FROM t JOIN latest l ON t.workspace_id = l.workspace_id AND t.run_id = l.run_id
      WHERE t.threshold_met = 'Not Met' GROUP BY t.workspace_id, t.run_id)
SELECT l.workspace_id, l.run_id, coalesce(critical, 0) AS critical, coalesce(high, 0) AS high,
       coalesce(medium, 0) AS medium, coalesce(low, 0) AS low
FROM latest l LEFT JOIN c ON l.workspace_id = c.workspace_id AND l.run_id = c.run_id
"""
