"""Snapshot publishing: provenance, stamped tables, CSV export, report sections.

A snapshot is five tables sharing one ``snapshot_id``: pillar scores,
controls, recommendations, action plan and metadata. Each is replaced on
every run, and metadata is written last so that a reader can tell a complete
snapshot from a half-written one. Downstream outputs (CSV, report) are read
from the written tables, so the inputs are scanned once and a lost executor
never forces the whole triage to be recomputed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep import session as sess
from scorekeep.functions import clock
from scorekeep.operators import assessment as asm
from scorekeep.operators import kpis, ranking
from scorekeep.operators.ordering import number_in_place
from scorekeep.sources import catalog, files

SNAPSHOT_TABLES = ("pillar_scores", "controls", "recommendations", "action_plan", "metadata")
DEFAULT_NAMESPACE = ("spark_catalog", "scorekeep_snapshot")
TABLE_PREFIX = "snapshot_"

METADATA_FIELDS = ("snapshot_id", "snapshot_ts_utc", "customer_name", "assessment_label", "waf_catalog",
                   "waf_schema", "workspace_host", "workspace_id", "notebook_user", "latest_run_id",
                   "latest_run_status", "latest_run_finished_at")
METADATA_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in METADATA_FIELDS])

# CSV settings for spreadsheets: quotes doubled, padding kept, null as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On reading, an unquoted empty field must differ from a quoted empty string, so nulls are
# matched by a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "nullValue": "\u0000"}


class HalfWrittenSnapshotError(RuntimeError):
    """Raised when the published tables do not share one snapshot id."""


@dataclass
class SnapshotContext:
    """Labels and caller identity recorded in the snapshot metadata."""

    customer_name: str = "Customer"
    assessment_label: str = "Architecture assessment snapshot"
    catalog: str = ""
    schema: str = ""
    workspace_host: str = ""
    workspace_id: str = ""
    user: str = ""
    extra: dict = field(default_factory=dict)


def snapshot_instant(instant: dt.datetime | None = None) -> dt.datetime:
    """The snapshot clock: ``instant`` in UTC, or now."""
    return clock.as_utc(instant) if instant is not None else dt.datetime.now(dt.timezone.utc)


def physical_name(namespace, short: str, prefix: str = TABLE_PREFIX) -> str:
    return catalog.qualified_name(namespace, prefix + short)


# ---------------------------------------------------------------- metadata


def snapshot_metadata_frame(run_log: DataFrame | None, instant: dt.datetime, ctx: SnapshotContext,
                            spark: SparkSession | None = None) -> DataFrame:
    """One row of twelve strings: stamp, labels, caller and the latest reload run.

    The latest run is the run-log row with the largest ``run_id``, found by a
    one-pass ``max_by`` aggregate. A null run field is written ``None``; an
    empty or absent run log leaves all three run fields empty.
    """
    stamps = [F.lit(clock.snapshot_id(instant)), F.lit(clock.snapshot_ts(instant)),
              F.lit(ctx.customer_name), F.lit(ctx.assessment_label), F.lit(ctx.catalog), F.lit(ctx.schema),
              F.lit(ctx.workspace_host), F.lit(ctx.workspace_id), F.lit(ctx.user)]
    if run_log is None:
        spark = spark or SparkSession.getActiveSession()
        base = spark.range(1)
        run_fields = [F.lit(""), F.lit(""), F.lit("")]
    else:
        latest = F.max_by(F.struct(
            F.coalesce(F.col("run_id").cast("string"), F.lit("None")).alias("id"),
            F.coalesce(F.col("status").cast("string"), F.lit("None")).alias("status"),
            F.coalesce(clock.utc_text_with_fraction(F.col("finished_at")), F.lit("None")).alias("finished"),
        ), F.col("run_id"))
        base = run_log.agg(latest.alias("latest"))
        run_fields = [F.coalesce(F.col(f"latest.{f}"), F.lit("")) for f in ("id", "status", "finished")]
    return base.select(*[c.cast("string").alias(n) for c, n in zip(stamps + run_fields, METADATA_FIELDS)])


def default_context(spark: SparkSession, namespace) -> SnapshotContext:
    parts = catalog.namespace_parts(namespace)
    return SnapshotContext(catalog=parts[0] if len(parts) > 1 else "", schema=parts[-1] if parts else "",
                           user=spark.sparkContext.sparkUser())


def snapshot_metadata(spark: SparkSession, folder: str, instant=None, ctx: SnapshotContext | None = None) -> DataFrame:
    """The provenance row of a snapshot taken now (or at ``instant``) over a folder."""
    run_log = files.read_optional(spark, folder, catalog.RUN_LOG)
    return snapshot_metadata_frame(run_log, snapshot_instant(instant), ctx or SnapshotContext(), spark)


def latest_runs(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The n run-log rows with the largest run id, with ``run_rank``."""
    run_log = files.read_table(spark, folder, catalog.RUN_LOG)
    cols = ["run_id", "triggered_at", "finished_at", "status", "tables_succeeded", "tables_failed"]
    order = [F.col("run_id").desc(), *[ranking.asc(c) for c in cols[1:]]]
    return ranking.number_top(run_log.select(*cols), order, max(0, int(n)), "run_rank")


LATEST_RUNS_SQL = """
SELECT run_id, triggered_at, finished_at, status, tables_succeeded, tables_failed,
       CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS run_rank
FROM run_log ORDER BY run_id DESC LIMIT 1
"""

# ---------------------------------------------------------------- snapshot frames


@dataclass
class Snapshot:
    """The five stamped outputs of one snapshot, as lazy DataFrames."""

    instant: dt.datetime
    pillar_scores: DataFrame
    controls: DataFrame
    recommendations: DataFrame
    action_plan: DataFrame
    metadata: DataFrame

    @property
    def snapshot_id(self) -> str:
        return clock.snapshot_id(self.instant)

    def frames(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SNAPSHOT_TABLES}


def build_snapshot(spark: SparkSession, tables: dict[str, DataFrame | None], instant: dt.datetime,
                   ctx: SnapshotContext, advice: str = asm.DEFAULT_ADVICE) -> Snapshot:
    """Conform, triage and stamp the assessment tables into the five snapshot outputs."""
    pillars = asm.pillar_scores_of(tables)
    controls = asm.triage_controls(asm.conform_controls(asm.controls_by_pillar(tables)))
    curated = tables.get(catalog.RECOMMENDATIONS)
    recs = (asm.conform_recommendations(curated) if curated is not None
            else asm.recommendations_from_controls(controls, advice))
    triaged = asm.triage_recommendations(recs)
    plan = asm.action_plan(triaged)
    return Snapshot(
        instant=instant,
        pillar_scores=asm.stamp(pillars, instant),
        controls=asm.stamp(controls, instant),
        recommendations=asm.stamp(triaged, instant),
        action_plan=asm.stamp(plan, instant),
        metadata=snapshot_metadata_frame(tables.get(catalog.RUN_LOG), instant, ctx, spark),
    )


def write_snapshot(spark: SparkSession, snap: Snapshot, namespace=DEFAULT_NAMESPACE, fmt: str = "parquet",
                   prefix: str = TABLE_PREFIX) -> dict[str, str]:
    """Create the namespace if needed and replace each table's rows and schema, metadata last."""
    return {short: catalog.publish_table(spark, df, namespace, prefix + short, fmt) for short, df in snap.frames().items()}


def read_back_summary(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Per published table: its row count and the single snapshot id found in it, null if there are several."""
    frames = []
    for short in SNAPSHOT_TABLES:
        t = spark.table(names[short])
        frames.append(t.agg(F.lit(short).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.when(F.min("snapshot_id") == F.max("snapshot_id"), F.min("snapshot_id")).alias("snapshot_id")))
    return asm.union_all(frames)


def write_snapshot_tables(spark: SparkSession, folder: str, namespace=DEFAULT_NAMESPACE, instant=None,
                          write: bool = True) -> DataFrame:
    """Publish the five snapshot tables and report, per table, rows and snapshot id as read back."""
    schema = "table_name string, rows bigint, snapshot_id string"
    if not write:
        return spark.createDataFrame([], schema)
    tables = files.read_tables(spark, folder, catalog.SNAPSHOT_INPUTS)
    snap = build_snapshot(spark, tables, snapshot_instant(instant), default_context(spark, namespace))
    snap.action_plan = snap.action_plan.orderBy(*ranking.plan_order())
    return read_back_summary(spark, write_snapshot(spark, snap, namespace))


# ---------------------------------------------------------------- CSV


def csv_folder(output_dir: str, snapshot_id: str) -> str:
    return f"{output_dir.rstrip('/')}/snapshot_{snapshot_id}_action_plan_csv"


def in_plan_order(plan: DataFrame, single_file: bool = True) -> DataFrame:
    """The rows of a plan as they are to be written: sorted in parallel, then read range by range.

    A plan with ``plan_rank``, as ``ranked_plan`` returns it, lies in order already.
    """
    ordered = (plan if "plan_rank" in plan.columns else ranking.ranked_plan(plan)).drop("plan_rank")
    return ordered.coalesce(1) if single_file else ordered


def write_plan_csv(plan: DataFrame, path: str, single_file: bool = True) -> str:
    """Write the stamped plan as CSV with a header, in plan order, replacing ``path``.

    ``single_file`` gives one file for spreadsheets, whose writer passes on one
    sorted range after the other. Without it each range gets its own part file.
    """
    in_plan_order(plan, single_file).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


PLAN_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("score_percentage", "threshold_percentage", "gap_to_threshold")
                   else T.StringType(), True) for c in (*asm.PLAN_COLUMNS, *asm.STAMP_COLUMNS)])


def read_plan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported plan back with the plan's types, numbering lines in ``csv_row``.

    Values may hold line breaks, so Spark's CSV reader would take a file in one
    task. But all rows of an export end with the same stamp: split there, a
    file is read in parallel. Should a value hold that very text, or the stamps
    differ, then quotes or line breaks are left over, and the file is read in one go.
    """
    whole = spark.read.options(**CSV_READ_OPTIONS).schema(PLAN_CSV_SCHEMA).csv(path)
    stamp = whole.select(*asm.STAMP_COLUMNS).first()
    if stamp is None or None in stamp:
        return number_in_place(whole, "csv_row")
    end, header = f",{','.join(stamp)}", f"{','.join(PLAN_CSV_SCHEMA.names)}\n"
    text = F.col("value")
    rows = spark.read.text(path, lineSep=f"{end}\n").select(
        F.when(text.startswith(header), F.substr(text, F.lit(len(header) + 1))).otherwise(text).alias("value"))
    if not rows.where(F.regexp_replace(text, '"[^"]*"', "").rlike('["\n]')).isEmpty():
        return number_in_place(whole, "csv_row")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PLAN_CSV_SCHEMA)
    parsed = F.from_csv(F.concat(text, F.lit(end)), types, {**CSV_READ_OPTIONS, "header": "false", "lineSep": "\n"})
    return number_in_place(rows.select(parsed.alias("row")).select("row.*"), "csv_row")


def action_plan_csv(spark: SparkSession, folder: str, output_dir: str | None = None, instant=None) -> DataFrame:
    """Export the stamped action plan as one CSV file and read it back with line numbers."""
    instant = snapshot_instant(instant)
    plan = asm.stamp(asm.action_plan(asm.triage_recommendations(
        asm.conform_recommendations(files.read_table(spark, folder, catalog.RECOMMENDATIONS)))), instant)
    out = output_dir or sess.output_dir(spark, "action_plan_csv")
    path = write_plan_csv(plan, csv_folder(out, clock.snapshot_id(instant)))
    return read_plan_csv(spark, path)


# ---------------------------------------------------------------- read-back


def read_snapshot(spark: SparkSession, namespace=DEFAULT_NAMESPACE, prefix: str = TABLE_PREFIX) -> DataFrame:
    """The stored action plan with ``dash_rank``, refusing a half-written snapshot.

    Reads the snapshot ids of all five tables (one aggregate row each) and
    fails when the metadata table is absent or any id differs from it.
    """
    names = {s: physical_name(namespace, s, prefix) for s in SNAPSHOT_TABLES}
    if not spark.catalog.tableExists(names["metadata"]):
        raise HalfWrittenSnapshotError("the snapshot has no metadata table; it was never completed")
    ids = {}
    for short, name in names.items():
        if not spark.catalog.tableExists(name):
            raise HalfWrittenSnapshotError(f"the snapshot table {short} is missing")
        row = spark.table(name).agg(F.min("snapshot_id").alias("lo"), F.max("snapshot_id").alias("hi")).first()
        ids[short] = (row.lo, row.hi)
    meta_id = ids["metadata"][1]
    for short, (lo, hi) in ids.items():
        if (lo is not None and lo != meta_id) or (hi is not None and hi != meta_id):
            raise HalfWrittenSnapshotError(f"table {short} holds snapshot {lo}..{hi}, metadata holds {meta_id}")
    plan = spark.table(names["action_plan"])
    rest = [c for c in plan.columns if c not in ("suggested_timeframe", "severity", "gap_to_threshold", "pillar",
                                                 "waf_id")]
    order = [ranking.asc("suggested_timeframe"), ranking.asc("severity"), ranking.gap_desc(), ranking.asc("pillar"),
             ranking.asc("waf_id"), *[ranking.asc(c) for c in rest]]
    return ranking.rank_rows(plan, order, "dash_rank")


def snapshot_dashboard_readback(spark: SparkSession, folder: str, namespace=DEFAULT_NAMESPACE) -> DataFrame:
    """Publish a snapshot of the folder, then read it back as a dashboard would."""
    write_snapshot_tables(spark, folder, namespace)
    return read_snapshot(spark, namespace)


# ---------------------------------------------------------------- full job


@dataclass
class SnapshotResult:
    snapshot_id: str
    plan: DataFrame
    tables: dict[str, str]
    csv_path: str
    report_path: str
    status: DataFrame


def run_assessment_snapshot(spark: SparkSession, namespace=None, tables: dict[str, DataFrame | None] | None = None,
                            instant=None, ctx: SnapshotContext | None = None, top_n=ranking.DEFAULT_TOP_N,
                            output_dir: str | None = None, write: bool = True,
                            target_namespace=DEFAULT_NAMESPACE, advice: str = asm.DEFAULT_ADVICE) -> SnapshotResult:
    """The whole snapshot: gate, conform, triage, publish, export and report.

    Input tables come from ``namespace`` in the catalog (or ``tables``).
    The job stops before any work when a required table is missing.
    """
    from scorekeep.plans import report
    instant = snapshot_instant(instant)
    if tables is None:
        rows = catalog.table_status_rows(spark, namespace)
        catalog.check_required(rows, namespace=".".join(catalog.namespace_parts(namespace)))
        known = [*rows, *catalog.table_status_rows(spark, namespace, catalog.PILLAR_PARTS)]
        tables = {name: (catalog.scan(spark, namespace, name) if exists else None) for name, exists in known}
    else:
        rows = [(n, tables.get(n) is not None) for n in catalog.EXPECTED_TABLES]
        catalog.check_required(rows)
    status = spark.createDataFrame(rows, catalog.TABLE_STATUS_SCHEMA)
    ctx = ctx or default_context(spark, namespace)
    snap = build_snapshot(spark, tables, instant, ctx, advice)
    plan = ranking.ranked_plan(snap.action_plan)  # sorted once; all outputs follow this order
    snap.action_plan = plan.drop("plan_rank")
    names: dict[str, str] = {}
    if write:
        names = write_snapshot(spark, snap, target_namespace)
        snap = Snapshot(instant, **{short: spark.table(name) for short, name in names.items()})
    out = output_dir or sess.output_dir(spark, "assessment_snapshot")
    csv_path = write_plan_csv(plan, csv_folder(out, snap.snapshot_id))
    sections = report.report_sections_frame(snap, top_n=top_n)
    report_path = report.write_report(sections, f"{out.rstrip('/')}/snapshot_{snap.snapshot_id}_report")
    return SnapshotResult(snap.snapshot_id, plan, names, csv_path, report_path, status)


def assessment_snapshot(spark: SparkSession, folder: str, instant=None, write: bool = True,
                        top_n=ranking.DEFAULT_TOP_N, customer_name: str = "Customer",
                        assessment_label: str = "Architecture assessment snapshot", output_dir: str | None = None,
                        advice: str = asm.DEFAULT_ADVICE, target_namespace=DEFAULT_NAMESPACE) -> DataFrame:
    """Run the snapshot over a folder's tables and return the stamped, ranked action plan.

    The folder is attached as a catalog namespace first, so the same
    table-availability gate applies as for catalog inputs.
    """
    namespace = files.attach_tables(spark, folder)
    ctx = default_context(spark, namespace)
    ctx.customer_name, ctx.assessment_label = customer_name, assessment_label
    return run_assessment_snapshot(spark, namespace, instant=instant, ctx=ctx, top_n=top_n, output_dir=output_dir,
                                   write=write, target_namespace=target_namespace, advice=advice).plan


def published_pillar_scores(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """The pillar scores of a published snapshot, worst first, each with the overall completion."""
    scores = spark.table(names["pillar_scores"]).select(*asm.ROLLUP_COLUMNS)
    return ranking.rank_pillars(scores).withColumn(
        "overall_completion_percent", kpis.overall_completion(scores).select("overall_completion_percent").scalar())
