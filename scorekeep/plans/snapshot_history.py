"""Every published snapshot, kept in history tables for dashboards that show trends.

Each finished reload run publishes a snapshot of its workspace. The history
tables are kept by month, or by day for large fleets, and publishing rewrites
only the periods it touches, where it replaces the same snapshots alone.
Metadata is written last: rows of the other tables count only where it names
their run, so a snapshot that was half written when a job stopped doesn't show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.functions import clock, numbers, triage
from scorekeep.functions import status as st
from scorekeep.operators import assessment as asm
from scorekeep.operators.state import PartitionedTable
from scorekeep.plans import sql
from scorekeep.plans.snapshot import SNAPSHOT_TABLES
from scorekeep.sources import catalog, files
from scorekeep.streaming.sources import stream_dir

RUN = ("workspace_id", "run_id")
SNAPSHOT_KEY = ("workspace_id", "snapshot_id")


def snapshots_of(run_log: DataFrame) -> DataFrame:
    """One snapshot per workspace and finishing second, of the largest run that finished then."""
    return (run_log.where("finished_at is not null").groupBy("workspace_id", clock.utc_text(F.col("finished_at"), clock.SNAPSHOT_ID_PATTERN).alias("snapshot_id"))
            .agg(F.max(F.struct("run_id", clock.utc_text(F.col("finished_at"), clock.SNAPSHOT_TS_PATTERN).alias("snapshot_ts_utc"),
                                F.col("status").alias("run_status"))).alias("_run"))
            .select(*SNAPSHOT_KEY, "_run.*"))


def history_frames(tables: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """Pillar scores, controls, recommendations and action plan of all runs, with workspace and run."""
    controls = asm.triage_controls(asm.conform_controls(asm.controls_by_pillar(tables), RUN))
    curated = tables.get(catalog.RECOMMENDATIONS)
    recommendations = asm.triage_recommendations(
        asm.recommendations_from_controls(controls, carry=RUN) if curated is None else asm.conform_recommendations(curated, RUN))
    return {"pillar_scores": asm.pillar_scores_of(tables, RUN), "controls": controls, "recommendations": recommendations,
            "action_plan": recommendations.select(*RUN, *asm.PLAN_COLUMNS)}


class SnapshotHistory:
    """The history tables under a folder; the same folder needs the same ``by_day`` each time."""

    def __init__(self, spark: SparkSession, root: str, by_day: bool = False):
        self.period_chars = 8 if by_day else 6
        self.tables = {name: PartitionedTable(spark, f"{root}/{name}") for name in SNAPSHOT_TABLES}

    def publish(self, tables: dict[str, DataFrame | None], run_log: DataFrame) -> None:
        """Publish a snapshot for every finished run of ``run_log``, from the assessment tables' rows of that run."""
        snapshots, known = snapshots_of(run_log), self.tables["metadata"].current()
        if known is not None:  # an older run doesn't replace a newer one that finished in the same second
            newer = known.select(*SNAPSHOT_KEY, F.col("run_id").alias("_known"))
            snapshots = snapshots.join(newer, list(SNAPSHOT_KEY), "left").where("_known is null or _known <= run_id").drop("_known")

        def replace(old: DataFrame | None, new: DataFrame) -> DataFrame:
            rows = new.where("_filled").drop("_filled")
            return rows if old is None else old.join(new.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY), "left_anti").unionByName(rows, allowMissingColumns=True)

        period = F.substring("snapshot_id", 1, self.period_chars)
        for name, rows in history_frames(tables).items():
            # Snapshots without rows take part as well, to replace what they had before.
            stamped = snapshots.drop("run_status").join(rows.withColumn("_filled", F.lit(True)), list(RUN), "left")
            self.tables[name].merge(stamped, period, replace)
        self.tables["metadata"].merge(snapshots.withColumn("_filled", F.lit(True)), period, replace)

    def read(self, name: str) -> DataFrame:
        """The rows of one table that belong to complete snapshots."""
        complete = self.tables["metadata"].current()
        return complete if name == "metadata" else self.tables[name].current().join(complete.select(*SNAPSHOT_KEY, "run_id"), [*SNAPSHOT_KEY, "run_id"], "left_semi")

    def figures(self) -> DataFrame:
        """One row per snapshot with its headline figures; zeros and ``n/a`` where it has no data."""
        total = lambda name: F.sum(F.coalesce(F.col(name).cast("bigint"), F.lit(0))).alias(name)
        lowest = F.min(F.struct("completion_percent", "pillar", "total_controls", "implemented_controls"))
        pillars = self.read("pillar_scores").groupBy(*SNAPSHOT_KEY).agg(total("total_controls"), total("implemented_controls"), lowest.alias("_lowest"))
        controls = self.read("controls").groupBy(*SNAPSHOT_KEY).agg(F.count_if(F.col("threshold_met") == st.NOT_MET).alias("not_met_count"))
        plan = self.read("action_plan").groupBy(*SNAPSHOT_KEY).agg(
            F.count_if(F.col("severity") == triage.CRITICAL).alias("critical_count"), F.count_if(F.col("severity") == triage.HIGH).alias("high_count"))
        rows = self.read("metadata")
        for part in (pillars, controls, plan):
            rows = rows.join(part, list(SNAPSHOT_KEY), "left")
        number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
        return rows.select(
            "workspace_id", "snapshot_id", "snapshot_ts_utc", "run_id", number("total_controls"), number("implemented_controls"),
            numbers.percent(F.col("implemented_controls"), F.col("total_controls")).alias("overall_completion_percent"),
            number("not_met_count"), number("critical_count"), number("high_count"),
            F.when(F.col("_lowest").isNull(), "n/a").otherwise(F.coalesce("_lowest.pillar", F.lit(st.UNKNOWN))).alias("lowest_pillar"),
            F.coalesce("_lowest.completion_percent", F.lit(0.0)).alias("lowest_completion_percent"))


def snapshot_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish a snapshot of every finished run into the history, and return all snapshots' headline figures."""
    history = SnapshotHistory(spark, root or stream_dir(spark, "snapshot_history", folder))
    history.publish(files.read_tables(spark, folder, catalog.SNAPSHOT_INPUTS), files.read_table(spark, folder, catalog.RUN_LOG))
    return history.figures()


SNAPSHOT_HISTORY_SQL = f"""
WITH s AS (SELECT workspace_id, strftime(timezone('UTC', finished_at), '%Y%m%dT%H%M%SZ') AS snapshot_id,
                  min(strftime(timezone('UTC', finished_at), '%Y-%m-%d %H:%M:%S')) AS snapshot_ts_utc, max(run_id) AS run_id
           FROM run_log WHERE finished_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY workspace_id, run_id ORDER BY {sql.PILLAR_ORDER}) AS n FROM waf_total_percentage_across_pillars),
t AS (SELECT workspace_id, run_id, CAST(sum(coalesce(total_controls, 0)) AS BIGINT) AS total, CAST(sum(coalesce(implemented_controls, 0)) AS BIGINT) AS done,
             min(CASE WHEN n = 1 THEN coalesce(pillar, 'Unknown') END) AS pillar, min(CASE WHEN n = 1 THEN completion_percent END) AS completion
      FROM p GROUP BY workspace_id, run_id),
c AS (SELECT workspace_id, run_id, count_if(threshold_met = 'Not Met') AS failing FROM ({sql.TRIAGED_CONTROLS_WITH_RUN}) GROUP BY workspace_id, run_id),
a AS (SELECT workspace_id, run_id, count_if(severity = 'Critical') AS critical, count_if(severity = 'High') AS high
      FROM (SELECT workspace_id, run_id, {sql.severity('score_percentage', 'control_threshold_pct')} AS severity FROM waf_recommendations_not_met)
      GROUP BY workspace_id, run_id)
SELECT s.workspace_id, snapshot_id, snapshot_ts_utc, s.run_id, coalesce(total, 0) AS total_controls, coalesce(done, 0) AS implemented_controls,
       {sql.percent('done', 'total')} AS overall_completion_percent, coalesce(failing, 0) AS not_met_count, coalesce(critical, 0) AS critical_count,
       coalesce(high, 0) AS high_count, coalesce(pillar, 'n/a') AS lowest_pillar, coalesce(completion, 0.0) AS lowest_completion_percent
FROM s LEFT JOIN t USING (workspace_id, run_id) LEFT JOIN c USING (workspace_id, run_id) LEFT JOIN a USING (workspace_id, run_id)
"""
