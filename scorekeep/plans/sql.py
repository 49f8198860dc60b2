"""SQL fragments shared by the reference queries of the jobs (DuckDB dialect)."""

from __future__ import annotations

# White space removed from both ends of a status: Unicode White_Space plus U+001C-U+001F.
WS_CLASS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def status_key(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'))"


def normalized_status(col: str) -> str:
    key = status_key(col)
    return (f"CASE WHEN {key} IN ('met','pass','passed','yes','true') THEN 'Met' "
            f"WHEN {key} IN ('not met','fail','failed','no','false') THEN 'Not Met' "
            f"WHEN {col} IS NULL OR {col} = '' THEN 'Unknown' ELSE {col} END")


def is_nan(expr: str) -> str:
    """NaN test that holds for NaN of either sign bit (DuckDB's isnan misses some stored ones)."""
    return f"coalesce(CAST({expr} AS VARCHAR) IN ('nan', '-nan'), false)"


def gap(score: str, threshold: str) -> str:
    return f"greatest(CAST({threshold} AS DOUBLE) - CAST({score} AS DOUBLE), 0.0)"


def severity(score: str, threshold: str) -> str:
    s = f"coalesce(CAST({score} AS DOUBLE), 0.0)"
    t = f"coalesce(CAST({threshold} AS DOUBLE), 0.0)"
    d = f"({t} - {s})"
    return (f"CASE WHEN NOT {is_nan(s)} AND {s} < 25 THEN 'Critical' "
            f"WHEN NOT {is_nan(d)} AND {d} >= 50 THEN 'Critical' "
            f"WHEN NOT {is_nan(d)} AND {d} >= 25 THEN 'High' "
            f"WHEN NOT {is_nan(d)} AND {d} > 0 THEN 'Medium' ELSE 'Low' END")


def timeframe(sev: str) -> str:
    return (f"CASE WHEN {sev} IN ('Critical','High') THEN '0-30 days' WHEN {sev} = 'Medium' THEN '30-60 days' "
            f"WHEN {sev} = 'Low' THEN '60-90 days' ELSE '30-60 days' END")


def owner(pillar: str) -> str:
    p = f"lower({pillar})"
    return (f"CASE WHEN contains({p}, 'governance') THEN 'Data governance / platform owner' "
            f"WHEN contains({p}, 'cost') THEN 'FinOps / platform owner' "
            f"WHEN contains({p}, 'performance') THEN 'Data engineering / platform owner' "
            f"WHEN contains({p}, 'reliability') THEN 'Platform operations / workload owner' "
            f"ELSE 'Platform owner' END")


def severity_rank(sev: str) -> str:
    return f"CASE {sev} WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 ELSE 4 END"


def timeframe_rank(tf: str) -> str:
    return f"CASE {tf} WHEN '0-30 days' THEN 1 WHEN '30-60 days' THEN 2 ELSE 3 END"


def round1(expr: str) -> str:
    """Half-to-even rounding on the binary value, as Python's round(x, 1)."""
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"


def percent(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} IS NOT NULL AND {whole} <> 0 "
            f"THEN {round1(f'CAST({part} AS DOUBLE) * 100 / CAST({whole} AS DOUBLE)')} ELSE 0.0 END")


def _controls(carry: str) -> str:
    parts = []
    for table, label, practice in (("waf_controls_g", "Data & AI Governance", "description"),
                                   ("waf_controls_c", "Cost Optimization", "best_practice"),
                                   ("waf_controls_p", "Performance Efficiency", "best_practice"),
                                   ("waf_controls_r", "Reliability", "best_practice")):
        parts.append(
            f"SELECT {carry}'{label}' AS pillar, waf_id, principle, {practice} AS best_practice, "
            f"CAST(score_percentage AS DOUBLE) AS score_percentage, "
            f"CAST(threshold_percentage AS DOUBLE) AS threshold_percentage, threshold_met, implemented "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


# The four control tables in one layout, with and without workspace and run.
CONTROLS = _controls("")
CONTROLS_WITH_RUN = _controls("workspace_id, run_id, ")


def triaged(source: str, carry: str = "") -> str:
    """Triaged controls over a conformed control relation."""
    sev = severity("score_percentage", "threshold_percentage")
    return (f"SELECT {carry}pillar, waf_id, principle, best_practice, score_percentage, threshold_percentage, "
            f"{normalized_status('threshold_met')} AS threshold_met, implemented, "
            f"{gap('score_percentage', 'threshold_percentage')} AS gap_to_threshold, "
            f"{sev} AS severity, {timeframe(sev)} AS suggested_timeframe, "
            f"{owner('pillar')} AS suggested_owner FROM ({source})")


TRIAGED_CONTROLS = triaged(CONTROLS)
TRIAGED_CONTROLS_WITH_RUN = triaged(CONTROLS_WITH_RUN, "workspace_id, run_id, ")

RECOMMENDATIONS = (
    "SELECT waf_id, pillar_name AS pillar, principle, best_practice, "
    "CAST(score_percentage AS DOUBLE) AS score_percentage, "
    "CAST(control_threshold_pct AS DOUBLE) AS threshold_percentage, "
    "recommendation_if_not_met AS recommendation FROM waf_recommendations_not_met")


def triaged_recommendations(source: str = RECOMMENDATIONS, carry: str = "") -> str:
    sev = severity("score_percentage", "threshold_percentage")
    return (f"SELECT {carry}waf_id, pillar, principle, best_practice, score_percentage, threshold_percentage, "
            f"recommendation, {gap('score_percentage', 'threshold_percentage')} AS gap_to_threshold, "
            f"{sev} AS severity, {timeframe(sev)} AS suggested_timeframe, "
            f"{owner('pillar')} AS suggested_owner FROM ({source})")


TRIAGED_RECOMMENDATIONS = triaged_recommendations()

PLAN_COLUMNS = ("suggested_timeframe, severity, suggested_owner, pillar, waf_id, principle, best_practice, "
                "score_percentage, threshold_percentage, gap_to_threshold, recommendation")

PLAN_ORDER = (f"{timeframe_rank('suggested_timeframe')}, {severity_rank('severity')}, "
              "gap_to_threshold DESC, pillar ASC NULLS FIRST, waf_id ASC NULLS FIRST, "
              "suggested_timeframe ASC NULLS FIRST, severity ASC NULLS FIRST, suggested_owner ASC NULLS FIRST, "
              "principle ASC NULLS FIRST, best_practice ASC NULLS FIRST, score_percentage ASC NULLS FIRST, "
              "threshold_percentage ASC NULLS FIRST, recommendation ASC NULLS FIRST")

PLAN = f"SELECT {PLAN_COLUMNS} FROM ({TRIAGED_RECOMMENDATIONS})"
RANKED_PLAN = f"SELECT *, row_number() OVER (ORDER BY {PLAN_ORDER}) AS plan_rank FROM ({PLAN})"

PILLAR_SCORES = ("SELECT CAST(pillar AS VARCHAR) AS pillar, CAST(total_controls AS INTEGER) AS total_controls, "
                 "CAST(implemented_controls AS INTEGER) AS implemented_controls, "
                 "CAST(completion_percent AS DOUBLE) AS completion_percent "
                 "FROM waf_total_percentage_across_pillars")

PILLAR_ORDER = ("completion_percent ASC NULLS FIRST, pillar ASC NULLS FIRST, total_controls ASC NULLS FIRST, "
                "implemented_controls ASC NULLS FIRST")
