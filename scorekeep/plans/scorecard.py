"""Scorecard jobs: conform, triage, rank and summarise one assessment.

Each job reads the assessment tables of a folder, where the whole of each
table is taken as one assessment, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.functions import display, numbers, triage
from scorekeep.functions import status as st
from scorekeep.operators import assessment as asm
from scorekeep.operators import kpis, ranking
from scorekeep.plans import sql
from scorekeep.sources import catalog, files

# ---------------------------------------------------------------- inputs


def read_controls(spark: SparkSession, folder: str, carry=()) -> DataFrame:
    """The four control tables of a folder, conformed (absent tables skipped)."""
    tables = files.read_tables(spark, folder, catalog.CONTROL_TABLES)
    return asm.conform_controls(asm.controls_by_pillar(tables), carry)


def read_triaged_controls(spark: SparkSession, folder: str, carry=()) -> DataFrame:
    return asm.triage_controls(read_controls(spark, folder, carry))


def read_pillar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pillar scores from the summary table, or from per-pillar tables when it lacks the rollup columns."""
    return asm.pillar_scores_of(files.read_tables(spark, folder, (catalog.PILLAR_TOTALS, *catalog.PILLAR_PARTS)))


def read_recommendations(spark: SparkSession, folder: str, advice: str = asm.DEFAULT_ADVICE) -> DataFrame:
    """Curated recommendations when the table exists, else those derived from controls."""
    curated = files.read_optional(spark, folder, catalog.RECOMMENDATIONS)
    if curated is not None:
        return asm.conform_recommendations(curated)
    return asm.recommendations_from_controls(read_triaged_controls(spark, folder), advice)


def read_triaged_recommendations(spark: SparkSession, folder: str, advice: str = asm.DEFAULT_ADVICE) -> DataFrame:
    return asm.triage_recommendations(read_recommendations(spark, folder, advice))


def read_plan(spark: SparkSession, folder: str) -> DataFrame:
    return asm.action_plan(read_triaged_recommendations(spark, folder))


# ---------------------------------------------------------------- catalog


def table_status(spark: SparkSession, folder: str, names=catalog.EXPECTED_TABLES) -> DataFrame:
    """Whether each expected table exists, with the folder attached as a catalog namespace."""
    namespace = files.attach_tables(spark, folder)
    return catalog.table_status(spark, namespace, names)


def required_table_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required tables (none when all are present); raises naming all of them."""
    namespace = files.attach_tables(spark, folder)
    status = catalog.table_status(spark, namespace)
    return catalog.require_tables(status, namespace=".".join(namespace))


def quoted_table_scan(spark: SparkSession, folder: str, table: str = "run_log") -> DataFrame:
    """Every row of a table named by literal catalog, schema and table parts."""
    namespace = files.attach_tables(spark, folder)
    return catalog.scan(spark, namespace, table)


QUOTED_TABLE_SCAN_SQL = "SELECT * FROM run_log"


def scalar_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The largest run id by scalar lookup, and the lookup of a query with no rows."""
    run_log = files.read_table(spark, folder, catalog.RUN_LOG)
    latest = catalog.scalar(run_log.agg(F.max("run_id").alias("latest_run_id"), F.count(F.lit(1))))
    empty = catalog.scalar(run_log.where(F.lit(False)).select("run_id"))
    return spark.range(1).select(latest.alias("latest_run_id"), empty.alias("empty_lookup"))


SCALAR_LOOKUP_SQL = "SELECT (SELECT max(run_id) FROM run_log) AS latest_run_id, CAST(NULL AS BIGINT) AS empty_lookup"

# ---------------------------------------------------------------- conform


def pillar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pillar scores in whichever layout the folder has them."""
    return read_pillar_scores(spark, folder)


PILLAR_SCORES_SQL = sql.PILLAR_SCORES


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The four control tables stacked by column name, in g, c, p, r order."""
    tables = files.read_tables(spark, folder, catalog.CONTROL_TABLES)
    return asm.union_all([df for df in tables.values() if df is not None])


UNION_BY_NAME_SQL = """
SELECT workspace_id, run_id, waf_id, principle, description, score_percentage, threshold_percentage,
       threshold_met, implemented, CAST(NULL AS VARCHAR) AS best_practice FROM waf_controls_g
UNION ALL SELECT workspace_id, run_id, waf_id, principle, NULL, score_percentage, threshold_percentage,
       threshold_met, implemented, best_practice FROM waf_controls_c
UNION ALL SELECT workspace_id, run_id, waf_id, principle, NULL, score_percentage, threshold_percentage,
       threshold_met, implemented, best_practice FROM waf_controls_p
UNION ALL SELECT workspace_id, run_id, waf_id, principle, NULL, score_percentage, threshold_percentage,
       threshold_met, implemented, best_practice FROM waf_controls_r
"""


def stamp_outputs(spark: SparkSession, folder: str, instant=None) -> DataFrame:
    """Pillar scores stamped with the snapshot id and timestamp of one instant (default: now)."""
    from scorekeep.plans.snapshot import snapshot_instant
    return asm.stamp(read_pillar_scores(spark, folder), snapshot_instant(instant))


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reported status with its normalised value and row count."""
    controls = read_controls(spark, folder)
    counts = controls.groupBy(F.col("threshold_met").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_status", st.normalize_status(F.col("raw_status")).alias("status"), "rows")


NORMALIZE_STATUS_SQL = f"""
SELECT threshold_met AS raw_status, {sql.normalized_status('threshold_met')} AS status, count(*) AS rows
FROM ({sql.CONTROLS}) GROUP BY threshold_met
"""


def conform_controls(spark: SparkSession, folder: str) -> DataFrame:
    """The four control tables in one eight-column layout."""
    return read_controls(spark, folder)


CONFORM_CONTROLS_SQL = sql.CONTROLS


def triage_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Every control with normalised status, gap, severity, timeframe and owner."""
    return read_triaged_controls(spark, folder)


TRIAGE_CONTROLS_SQL = sql.TRIAGED_CONTROLS


def suggested_owner(spark: SparkSession, folder: str) -> DataFrame:
    """The owning team of each distinct pillar label in pillar totals and recommendations."""
    totals = files.read_table(spark, folder, catalog.PILLAR_TOTALS).select(F.col("pillar").cast("string"))
    recs = files.read_table(spark, folder, catalog.RECOMMENDATIONS).select(
        F.col("pillar_name").cast("string").alias("pillar"))
    labels = totals.unionByName(recs).distinct()
    return labels.withColumn("suggested_owner", triage.owner(F.col("pillar")))


SUGGESTED_OWNER_SQL = f"""
SELECT pillar, {sql.owner('pillar')} AS suggested_owner FROM (
  SELECT pillar FROM waf_total_percentage_across_pillars
  UNION SELECT pillar_name FROM waf_recommendations_not_met)
"""


def conform_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The curated failing-control list in the recommendation layout."""
    return asm.conform_recommendations(files.read_table(spark, folder, catalog.RECOMMENDATIONS))


CONFORM_RECOMMENDATIONS_SQL = sql.RECOMMENDATIONS


def recommendations_from_controls(spark: SparkSession, folder: str, advice: str = asm.DEFAULT_ADVICE) -> DataFrame:
    """Recommendations derived from controls reported as failing, with a fixed advice text."""
    return asm.recommendations_from_controls(read_triaged_controls(spark, folder), advice)


RECOMMENDATIONS_FROM_CONTROLS_SQL = f"""
SELECT waf_id, pillar, principle, best_practice, score_percentage, threshold_percentage,
       '{asm.DEFAULT_ADVICE.replace("'", "''")}' AS recommendation
FROM ({sql.TRIAGED_CONTROLS}) WHERE threshold_met = 'Not Met'
"""


def triage_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Curated recommendations with gap, severity, timeframe and owner."""
    return asm.triage_recommendations(conform_recommendations(spark, folder))


TRIAGE_RECOMMENDATIONS_SQL = sql.TRIAGED_RECOMMENDATIONS

# ---------------------------------------------------------------- rank


def action_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The remediation plan with ``plan_rank`` 1..n in plan order."""
    return ranking.ranked_plan(read_plan(spark, folder))


ACTION_PLAN_SQL = sql.RANKED_PLAN


def rank_controls(spark: SparkSession, folder: str) -> DataFrame:
    """All triaged controls ranked by gap to threshold, largest first."""
    return ranking.rank_controls(read_triaged_controls(spark, folder))


RANK_CONTROLS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY gap_to_threshold DESC, pillar ASC NULLS FIRST, waf_id ASC NULLS FIRST,
  principle ASC NULLS FIRST, best_practice ASC NULLS FIRST, score_percentage ASC NULLS FIRST,
  threshold_percentage ASC NULLS FIRST, threshold_met ASC NULLS FIRST, implemented ASC NULLS FIRST,
  severity ASC NULLS FIRST, suggested_timeframe ASC NULLS FIRST, suggested_owner ASC NULLS FIRST) AS control_rank
FROM ({sql.TRIAGED_CONTROLS})
"""


def top_recommendations(spark: SparkSession, folder: str, n=ranking.DEFAULT_TOP_N) -> DataFrame:
    """The N most urgent recommendations: worst severity first, then the largest gap."""
    return ranking.top_recommendations(read_triaged_recommendations(spark, folder), n)


RECOMMENDATION_ORDER_SQL = (
    f"{sql.severity_rank('severity')}, gap_to_threshold DESC, pillar ASC NULLS FIRST, waf_id ASC NULLS FIRST, "
    "principle ASC NULLS FIRST, best_practice ASC NULLS FIRST, score_percentage ASC NULLS FIRST, "
    "threshold_percentage ASC NULLS FIRST, recommendation ASC NULLS FIRST, severity ASC NULLS FIRST, "
    "suggested_timeframe ASC NULLS FIRST, suggested_owner ASC NULLS FIRST")

TOP_RECOMMENDATIONS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {RECOMMENDATION_ORDER_SQL}) AS INTEGER) AS rec_rank
  FROM ({sql.TRIAGED_RECOMMENDATIONS})) WHERE rec_rank <= 15
"""


def top_actions_by_timeframe(spark: SparkSession, folder: str, k: int = ranking.DEFAULT_BUCKET_K) -> DataFrame:
    """The first k plan actions within each timeframe bucket."""
    return ranking.top_actions_by_timeframe(read_plan(spark, folder), k)


TOP_ACTIONS_BY_TIMEFRAME_SQL = f"""
SELECT bucket_rank, {sql.PLAN_COLUMNS} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY suggested_timeframe ORDER BY {sql.PLAN_ORDER}) AS INTEGER)
         AS bucket_rank FROM ({sql.PLAN})) WHERE bucket_rank <= 8
"""


def rank_pillars(spark: SparkSession, folder: str) -> DataFrame:
    """Pillar scores worst first, with ``pillar_rank``."""
    return ranking.rank_pillars(read_pillar_scores(spark, folder))


RANK_PILLARS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {sql.PILLAR_ORDER}) AS INTEGER) AS pillar_rank FROM ({sql.PILLAR_SCORES})
"""


def lowest_pillar(spark: SparkSession, folder: str) -> DataFrame:
    """The pillar with the lowest completion, as in the report headline."""
    return ranking.lowest_pillar(read_pillar_scores(spark, folder))


LOWEST_PILLAR_SQL = f"""
SELECT coalesce((SELECT coalesce(pillar, 'Unknown') FROM ({sql.PILLAR_SCORES}) ORDER BY {sql.PILLAR_ORDER} LIMIT 1),
                'n/a') AS pillar,
       coalesce((SELECT completion_percent FROM ({sql.PILLAR_SCORES}) ORDER BY {sql.PILLAR_ORDER} LIMIT 1),
                0.0) AS completion_percent
"""


def capped_listing(spark: SparkSession, folder: str, n: int = ranking.DEFAULT_LISTING_N) -> DataFrame:
    """The first N plan rows with the plan's total and a caption when cut."""
    return ranking.capped_listing(read_plan(spark, folder), ranking.plan_order(), "plan_rank", n)


CAPPED_LISTING_SQL = f"""
SELECT *, (SELECT count(*) FROM waf_recommendations_not_met) AS total_rows,
       CASE WHEN (SELECT count(*) FROM waf_recommendations_not_met) > 60
            THEN 'Showing 60 of ' || (SELECT count(*) FROM waf_recommendations_not_met) || ' rows.' END AS caption
FROM ({sql.RANKED_PLAN}) WHERE plan_rank <= 60
"""

# ---------------------------------------------------------------- KPIs


def overall_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Implemented over total controls across all pillar rows, to one decimal."""
    return kpis.overall_completion(read_pillar_scores(spark, folder))


OVERALL_COMPLETION_SQL = f"""
SELECT CAST(coalesce(sum(coalesce(total_controls, 0)), 0) AS BIGINT) AS total_controls,
       CAST(coalesce(sum(coalesce(implemented_controls, 0)), 0) AS BIGINT) AS implemented_controls,
       {sql.percent('coalesce(sum(coalesce(implemented_controls, 0)), 0)',
                    'coalesce(sum(coalesce(total_controls, 0)), 0)')} AS overall_completion_percent
FROM ({sql.PILLAR_SCORES})
"""


def not_met_count(spark: SparkSession, folder: str) -> DataFrame:
    """Controls whose normalised status is Not Met."""
    return kpis.not_met_count(read_triaged_controls(spark, folder))


NOT_MET_COUNT_SQL = f"SELECT count_if(threshold_met = 'Not Met') AS not_met_count FROM ({sql.TRIAGED_CONTROLS})"


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Critical and High actions in the plan."""
    return kpis.severity_counts(read_plan(spark, folder))


SEVERITY_COUNTS_SQL = f"""
SELECT count_if(severity = 'Critical') AS critical_count, count_if(severity = 'High') AS high_count FROM ({sql.PLAN})
"""


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Planned actions per pillar and severity."""
    return kpis.action_counts(read_plan(spark, folder))


ACTION_COUNTS_SQL = f"SELECT pillar, severity, count(*) AS action_count FROM ({sql.PLAN}) GROUP BY pillar, severity"


def owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, critical actions and total gap per owner and timeframe."""
    return kpis.owner_workload(read_plan(spark, folder))


OWNER_WORKLOAD_SQL = f"""
SELECT suggested_owner, suggested_timeframe, count(*) AS action_count,
       count_if(severity = 'Critical') AS critical_count,
       sum(CASE WHEN NOT {sql.is_nan('gap_to_threshold')} THEN gap_to_threshold END) AS total_gap
FROM ({sql.PLAN}) GROUP BY suggested_owner, suggested_timeframe
"""


def kpi_row(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures of a snapshot in one row."""
    return kpis.kpi_row(read_pillar_scores(spark, folder), read_triaged_controls(spark, folder),
                        read_plan(spark, folder))


KPI_ROW_SQL = f"""
SELECT o.total_controls, o.implemented_controls, o.overall_completion_percent,
       (SELECT not_met_count FROM ({NOT_MET_COUNT_SQL})) AS not_met_count,
       (SELECT critical_count FROM ({SEVERITY_COUNTS_SQL})) AS critical_count,
       (SELECT high_count FROM ({SEVERITY_COUNTS_SQL})) AS high_count,
       (SELECT pillar FROM ({LOWEST_PILLAR_SQL})) AS lowest_pillar,
       (SELECT completion_percent FROM ({LOWEST_PILLAR_SQL})) AS lowest_completion_percent
FROM ({OVERALL_COMPLETION_SQL}) o
"""

# ---------------------------------------------------------------- display


def display_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Score colour band, bar width and severity band of every control."""
    t = read_triaged_controls(spark, folder)
    width = display.clamp_pct(F.col("score_percentage"))
    return t.select(
        "waf_id", "pillar", "score_percentage", "severity",
        display.severity_label(F.col("severity")).alias("severity_label"),
        width.alias("bar_width"),
        display.score_band(width).alias("score_band"),
        display.severity_band(F.col("severity")).alias("severity_band"),
    )


_WIDTH = "greatest(0.0, least(100.0, coalesce(score_percentage, 0.0)))"
DISPLAY_BANDS_SQL = f"""
SELECT waf_id, pillar, score_percentage, severity,
       CASE WHEN severity IS NULL OR severity = '' THEN 'Unknown' ELSE severity END AS severity_label,
       {_WIDTH} AS bar_width,
       CASE WHEN {_WIDTH} >= 80 THEN 'good' WHEN {_WIDTH} >= 50 THEN 'warn' ELSE 'bad' END AS score_band,
       CASE WHEN severity IN ('Critical','High') THEN 'bad' WHEN severity = 'Medium' THEN 'warn'
            WHEN severity = 'Low' THEN 'good' ELSE 'neutral' END AS severity_band
FROM ({sql.TRIAGED_CONTROLS})
"""


def escape_html(spark: SparkSession, folder: str) -> DataFrame:
    """Best-practice text of every control made safe for report markup."""
    t = read_triaged_controls(spark, folder)
    return t.select("waf_id", "best_practice", display.escape_html(F.col("best_practice")).alias("best_practice_html"))


ESCAPE_HTML_SQL = f"""
SELECT waf_id, best_practice,
       replace(replace(replace(replace(replace(coalesce(best_practice, ''), '&', '&amp;'), '<', '&lt;'),
               '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS best_practice_html
FROM ({sql.TRIAGED_CONTROLS})
"""


def format_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Completion percentages as the report prints them, with one and with no decimals."""
    p = read_pillar_scores(spark, folder)
    v = F.coalesce(F.col("completion_percent"), F.lit(0.0))
    return p.select("pillar", "completion_percent", numbers.format_fixed(v, 1).alias("pct_1dp"),
                    numbers.format_fixed(v, 0).alias("pct_0dp"))


FORMAT_PCT_SQL = f"""
SELECT pillar, completion_percent, printf('%.1f', coalesce(completion_percent, 0.0)) AS pct_1dp,
       printf('%.0f', coalesce(completion_percent, 0.0)) AS pct_0dp
FROM ({sql.PILLAR_SCORES})
"""
