"""The report of a snapshot: its content item by item, and a plain HTML rendering.

:func:`report_items` gives what the report says as rows of named cells, which
any front end can lay out. :func:`report_sections_frame` turns the leading
items into HTML: a heading per section and a description list per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep import session as sess
from scorekeep.functions import display, numbers
from scorekeep.functions import triage as tr
from scorekeep.operators import kpis, ranking
from scorekeep.operators.assessment import union_all
from scorekeep.sources import catalog, files

PILLAR_ITEMS = 20
ACTION_ITEMS = 60
# Sections in reading order, each with its heading.
SECTIONS = {
    "headline": "Where we stand", "pillar_cards": "Completion by pillar, lowest first", "findings": "What needs attention",
    "top_recommendations": "Do these first",
    **{f"actions_{tf.removesuffix(' days').replace('-', '_')}_days": f"Due in {tf}" for tf in tr.TIMEFRAMES},
    "action_table": "All actions by urgency",
}
COUNTS = ("implemented_controls", "total_controls")
ACTION_FIELDS = ("severity", "waf_id", "pillar", "score_percentage", "threshold_percentage", "gap_to_threshold", "suggested_owner")


def items(df: DataFrame, section: str, position: Column, fields, digits: int = 1, **cells: Column) -> DataFrame:
    """One item per row: its section, position and cells, a map from field to text."""
    def text(name: str) -> Column:
        value = cells.get(name, F.col(name) if name in df.columns else None)
        if name.endswith(("_percent", "_percentage")) or name == "gap_to_threshold":
            return numbers.format_fixed(F.coalesce(value.cast("double"), F.lit(0.0)), digits)
        return F.coalesce(value.cast("string"), F.lit("0" if name in COUNTS else ""))

    pairs = [part for name in fields for part in (F.lit(name), text(name))]
    return df.select(F.lit(section).alias("section"), position.cast("bigint").alias("item_pos"), F.create_map(*pairs).alias("cells"))


def report_items(snap, top_n=ranking.DEFAULT_TOP_N) -> dict[str, DataFrame]:
    """The leading items of each part of the report, as (section, item_pos, cells)."""
    run = {name: snap.metadata.select(name).scalar() for name in ("latest_run_status", "latest_run_finished_at")}
    pillars = snap.pillar_scores.select("pillar", "total_controls", "implemented_controls", "completion_percent")
    return {
        "headline": items(kpis.overall_completion(pillars), "headline", F.lit(1), ("overall_completion_percent", *COUNTS, *run), 0, **run),
        "pillar_cards": items(ranking.rank_pillars(pillars), "pillar_cards", F.col("pillar_rank"), ("pillar", "completion_percent", *COUNTS), 0,
                              pillar=F.coalesce("pillar", F.lit("Unknown"))),
        "findings": items(kpis.kpi_row(pillars, snap.controls, snap.action_plan), "findings", F.lit(1),
                          ("not_met_count", "critical_count", "high_count", "lowest_pillar", "lowest_completion_percent"), 0),
        "top_recommendations": items(ranking.top_recommendations(snap.recommendations, top_n), "top_recommendations", F.col("rec_rank"),
                                     (*ACTION_FIELDS, "recommendation")),
    }


def all_actions(snap) -> DataFrame:
    """Every action of the plan as an item, in plan order."""
    return items(ranking.ranked_plan(snap.action_plan), "actions", F.col("plan_rank"), ("suggested_timeframe", "best_practice", *ACTION_FIELDS))


def item_html(cells: Column) -> Column:
    """An item as a description list."""
    entry = lambda e: F.concat(F.lit("<dt>"), F.replace(e["key"], F.lit("_"), F.lit(" ")), F.lit("</dt><dd>"), display.escape_html(e["value"]), F.lit("</dd>"))
    return F.concat(F.lit("<dl>"), F.array_join(F.transform(F.map_entries(cells), entry), ""), F.lit("</dl>"))


def report_sections_frame(snap, top_n=ranking.DEFAULT_TOP_N) -> DataFrame:
    """HTML fragments (section, section_order, position, html, snapshot_id) in reading order.

    Position 0 of a section is its heading, which says how many items there
    are. All pillars are shown up to ``PILLAR_ITEMS``, the plan up to
    ``ACTION_ITEMS``, and each timeframe up to its first few actions.
    """
    parts, plan = report_items(snap, top_n), snap.action_plan
    fields = ("suggested_timeframe", "best_practice", *ACTION_FIELDS)
    due = ranking.top_actions_by_timeframe(plan.where(F.col("suggested_timeframe").isin(*tr.TIMEFRAMES)))
    names = dict(zip(tr.TIMEFRAMES, list(SECTIONS)[4:7], strict=True))
    section = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("cells")["suggested_timeframe"])
    first = ranking.number_top(plan, ranking.plan_order(), ACTION_ITEMS, "plan_rank")
    shown = union_all([
        parts["headline"], parts["pillar_cards"].where(F.col("item_pos") <= PILLAR_ITEMS), parts["findings"], parts["top_recommendations"],
        items(due, "", F.col("bucket_rank"), fields).withColumn("section", section),
        items(first, "action_table", F.col("plan_rank"), fields)])

    of_plan = lambda name, tf=None: F.struct(F.lit(name).alias("section"), F.count_if(F.lit(True) if tf is None else F.col("suggested_timeframe") == tf).alias("total"))
    totals = union_all([
        plan.select(F.array(*[of_plan(name, tf) for tf, name in names.items()], of_plan("action_table")).alias("t")).select(F.inline("t")),
        snap.pillar_scores.select(F.lit("pillar_cards").alias("section"), F.lit(1).alias("n")).groupBy("section").agg(F.count("n").alias("total"))])
    headings = snap.action_plan.sparkSession.range(0, 1, 1, 1).select(F.explode(F.create_map(*[F.lit(x) for pair in SECTIONS.items() for x in pair])).alias("section", "title"))
    counted = F.when(F.col("total").isNotNull(), F.format_string(" (%d)", "total")).otherwise("")
    heads = headings.join(totals, "section", "left").select("section", F.lit(0).cast("bigint").alias("position"),
                                                            F.concat(F.lit("<h2>"), "title", counted, F.lit("</h2>")).alias("html"))
    order = F.array_position(F.array(*map(F.lit, SECTIONS)), F.col("section")).cast("int")
    return (heads.unionByName(shown.select("section", F.col("item_pos").alias("position"), item_html(F.col("cells")).alias("html")))
            .select("section", order.alias("section_order"), "position", "html", F.lit(snap.snapshot_id).alias("snapshot_id")))


def write_report(sections: DataFrame, path: str) -> str:
    """Write the fragments in reading order as text files under ``path`` (replaced), to be joined in the order of their names."""
    sections.orderBy("section_order", "position").select("html").write.mode("overwrite").text(path)
    return path


def folder_snapshot(spark: SparkSession, folder: str, instant=None):
    """A snapshot over a folder's tables; nothing is published."""
    from scorekeep.plans.snapshot import build_snapshot, default_context, snapshot_instant
    tables = files.read_tables(spark, folder, catalog.SNAPSHOT_INPUTS)
    return build_snapshot(spark, tables, snapshot_instant(instant), default_context(spark, None))


def report_sections(spark: SparkSession, folder: str, instant=None, top_n=ranking.DEFAULT_TOP_N) -> DataFrame:
    """The report of a snapshot taken over a folder's tables, as HTML fragments."""
    return report_sections_frame(folder_snapshot(spark, folder, instant), top_n)


def report_content(spark: SparkSession, folder: str, instant=None, top_n=ranking.DEFAULT_TOP_N) -> DataFrame:
    """Everything the report says, item by item, written under the snapshot's id and read back."""
    snap = folder_snapshot(spark, folder, instant)
    path = f"{sess.output_dir(spark, 'report_content')}/snapshot_{snap.snapshot_id}_content"
    union_all([*report_items(snap, top_n).values(), all_actions(snap)]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
