"""How control scores are distributed over time, from summaries that are kept per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.functions import clock
from scorekeep.operators import stats
from scorekeep.operators.episodes import run_times
from scorekeep.operators.state import PartitionedTable, hash_part
from scorekeep.plans.fleet import read_controls_with_run
from scorekeep.sources import catalog, files
from scorekeep.streaming.sources import stream_dir


def take_in_runs(summaries: PartitionedTable, controls: DataFrame) -> DataFrame:
    """Summarise the scores of each run in ``controls``, replacing earlier summaries of these runs only."""
    def replace(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else old.join(new.select("run_id").distinct(), "run_id", "left_anti").unionByName(new)

    return summaries.merge(stats.score_summaries(controls), hash_part("run_id"), replace)


def score_distribution_by_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count, quartiles and 90th percentile of scores per pillar and month in which the run started.

    Only the stored summaries are read for the result; runs without a log entry have no month.
    """
    summaries = PartitionedTable(spark, path or stream_dir(spark, "score_summaries", folder))
    taken = take_in_runs(summaries, read_controls_with_run(spark, folder))
    started = run_times(files.read_table(spark, folder, catalog.RUN_LOG))
    return stats.merged_quantiles(taken.join(started, "run_id", "left").withColumn("month", clock.utc_text(F.col("at"), "yyyy-MM")), "pillar", "month")
