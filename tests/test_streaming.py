"""Streaming jobs: late, repeated and out-of-order landings, restarts, exactly-once results."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorekeep.operators.state import PartitionedTable
from scorekeep.plans import fleet
from scorekeep.streaming import controls_triage, latest_run
from tests.oracle import rows_of_spark


def land(folder, name, table, part):
    pq.write_table(table, os.path.join(folder, f"{name}-{part:03d}.parquet"))


def test_controls_triage_stream_equals_batch(spark, sf01, scratch_dir):
    root = os.path.join(scratch_dir, "triage")
    controls_triage.start(spark, sf01, f"{root}/out", f"{root}/ck").awaitTermination()
    controls_triage.start(spark, sf01, f"{root}/out", f"{root}/ck").awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    expected = fleet.read_triaged_with_run(spark, sf01)
    assert got.columns == expected.columns
    assert sorted(map(repr, rows_of_spark(got))) == sorted(map(repr, rows_of_spark(expected)))


def test_latest_run_late_larger_id_wins(spark, sf01, scratch_dir):
    landing = os.path.join(scratch_dir, "runs")
    os.makedirs(landing)
    runs = pq.read_table(os.path.join(sf01, "run_log.parquet")).sort_by([("run_id", "descending")])
    land(landing, "run_log", runs.slice(5), 1)
    table = PartitionedTable(spark, os.path.join(scratch_dir, "latest"))
    ck = os.path.join(scratch_dir, "ck")
    latest_run.start(spark, landing, table, ck).awaitTermination()
    land(landing, "run_log", runs.slice(0, 8), 2)
    latest_run.start(spark, landing, table, ck).awaitTermination()
    got = {r.workspace_id: r for r in table.current().collect()}
    all_runs = spark.read.parquet(os.path.join(sf01, "run_log.parquet"))
    expected = all_runs.groupBy("workspace_id").agg(F.max("run_id").alias("run_id"),
                                                   F.count_distinct("run_id").alias("runs")).collect()
    assert {r.workspace_id: (r.run_id, r.runs) for r in expected} == {w: (r.run_id, r.runs) for w, r in got.items()}


def test_streaming_upsert_equals_batch_merge(spark, sf01, scratch_dir):
    from scorekeep.operators.upsert import merge_runs
    from scorekeep.streaming import controls_upsert
    landing = os.path.join(scratch_dir, "controls")
    os.makedirs(landing)
    for name in ("waf_controls_g", "waf_controls_c", "waf_controls_p", "waf_controls_r"):
        t = pq.read_table(os.path.join(sf01, f"{name}.parquet")).sort_by([("run_id", "descending")])
        land(landing, name, t.slice(0, t.num_rows // 2), 1)
    table = PartitionedTable(spark, os.path.join(scratch_dir, "state"))
    ck = os.path.join(scratch_dir, "ck")
    controls_upsert.start(spark, landing, table, ck).awaitTermination()
    for name in ("waf_controls_g", "waf_controls_c", "waf_controls_p", "waf_controls_r"):
        t = pq.read_table(os.path.join(sf01, f"{name}.parquet")).sort_by([("run_id", "descending")])
        land(landing, name, t.slice(t.num_rows // 2), 2)
        land(landing, name, t.slice(0, 50), 3)
    controls_upsert.start(spark, landing, table, ck).awaitTermination()
    expected = merge_runs(None, fleet.read_triaged_with_run(spark, sf01))
    assert sorted(map(repr, rows_of_spark(table.current()))) == sorted(map(repr, rows_of_spark(expected)))
