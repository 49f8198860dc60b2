"""The snapshot history: figures, publishing again, stops before the metadata."""

import pytest
from pyspark.sql import functions as F

from scorekeep.plans import snapshot_history as sh
from scorekeep.sources import catalog, files
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_whatever_is_published_again(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    log = files.read_table(spark, folder, catalog.RUN_LOG)
    tables = files.read_tables(spark, folder, catalog.SNAPSHOT_INPUTS)
    later = log.where("run_id % 2 = 0")
    sh.SnapshotHistory(spark, scratch_dir).publish(tables, later)
    sh.SnapshotHistory(spark, scratch_dir).publish(tables, log.where("run_id % 3 > 0"))
    assert_same(sh.snapshot_history(spark, folder, scratch_dir), folder, sh.SNAPSHOT_HISTORY_SQL)


def made_up_run(spark, tables, run_id):
    """The tables with all rows moved to one run of one workspace, made up for the test."""
    return {name: None if df is None else df.withColumns({"run_id": F.lit(run_id).cast("long"), "workspace_id": F.lit("w")}) for name, df in tables.items()}


def run(spark, run_id, second):
    return spark.sql(f"SELECT 'w' AS workspace_id, {run_id}L AS run_id, timestamp'2026-03-01 00:00:{second:02d}Z' AS finished_at, 'success' AS status")


def test_snapshots_are_replaced_alone_and_show_only_when_complete(spark, sf001, scratch_dir):
    tables = files.read_tables(spark, sf001, catalog.SNAPSHOT_INPUTS)
    history = sh.SnapshotHistory(spark, scratch_dir)
    history.publish(made_up_run(spark, tables, 5), run(spark, 5, 1).union(run(spark, 6, 2)))
    first, second = sorted(rows_of_spark(history.figures()))
    assert first[3] == 5 and first[4] > 0 and second[3:] == (6, 0, 0, 0.0, 0, 0, 0, "n/a", 0.0)

    smaller = {name: df if df is None else df.limit(3) for name, df in made_up_run(spark, tables, 7).items()}
    metadata = history.tables["metadata"]
    history.tables["metadata"] = type("Stopped", (), {"current": metadata.current, "merge": lambda *_: None})()
    history.publish(smaller, run(spark, 7, 2))  # as if the job had stopped before the metadata
    history.tables["metadata"] = metadata
    assert sorted(rows_of_spark(history.figures())) == [first, second]
    history.publish(smaller, run(spark, 7, 2))
    after = sorted(rows_of_spark(history.figures()))
    assert after[0] == first and after[1][3] == 7 and after[1][4] > 0
    history.publish(made_up_run(spark, tables, 4), run(spark, 4, 2))  # an older run that finished in the same second
    assert sorted(rows_of_spark(history.figures())) == after
