"""Query-list audits: failures are isolated, counts are full, samples are capped, tables stay unchanged."""

import pytest

from scorekeep.operators import audit as au
from scorekeep.plans import audit as plans
from scorekeep.sources import files


@pytest.fixture()
def views(spark, sf001):
    return files.register_views(spark, sf001)


def run(spark, queries, mode="count", sample_rows=20, timeout_s=60):
    return {r.query_index: r for r in au.audit(spark, au.read_only_sql(spark), queries, mode, sample_rows,
                                                 timeout_s).collect()}


def test_count_mode_isolates_failures(spark, views):
    queries = ["SELECT * FROM run_log", "", "SELECT no_such_column FROM run_log",
               "SELECT CAST(workspace_id AS INT) AS bad FROM run_log", "SELECT * FROM run_log; DROP TABLE run_log",
               "DROP VIEW run_log", "SELECT 1 AS probe;", "SELECT * FROM nowhere"]
    out = run(spark, queries)
    n = views["run_log"].count()
    assert out[1].status == "SUCCESS" and out[1].row_count == n and out[1].error_message is None
    for i in (2, 3, 4, 5, 6, 8):
        assert out[i].status == "FAILED" and out[i].row_count is None and out[i].error_message
        assert out[i].error_message.split(":")[0].endswith(("Exception", "Error"))
    assert out[7].status == "SUCCESS" and out[7].row_count == 1
    assert spark.catalog.tableExists("run_log") and spark.table("run_log").count() == n
    assert all(o.elapsed_ms >= 0 and o.started_at_utc <= o.finished_at_utc for o in out.values())
    assert [e.depth for e in out[3].errors] == list(range(len(out[3].errors)))


def test_sample_mode_counts_rows_fetched(spark, views):
    out = run(spark, ["SELECT * FROM waf_controls_g", "SELECT 1 AS probe", "SELECT x FROM run_log"], "sample", 5)
    assert out[1].row_count == 5 and out[2].row_count == 1 and out[3].row_count == -1
    everything = run(spark, ["SELECT * FROM waf_controls_g"], "sample", 0)
    assert everything[1].row_count == views["waf_controls_g"].count()


def test_empty_list_and_unknown_mode_rejected(spark, views):
    with pytest.raises(au.EmptyQueryListError):
        au.audit(spark, au.read_only_sql(spark), [])
    with pytest.raises(ValueError):
        au.audit(spark, au.read_only_sql(spark), ["SELECT 1"], mode="odbc")


def test_timeout_cancels_the_query(spark):
    out = run(spark, ["SELECT count(*) FROM range(0, 20000000000000, 1, 4) a"], timeout_s=2)
    assert out[1].status == "FAILED" and "QueryTimeoutError" in out[1].error_message


def test_batch_audit_modes(spark, sf001, scratch_dir):
    out = plans.query_batch_audit(spark, sf001, scratch_dir).collect()
    lists = files.read_table(spark, sf001, "audit_queries").dropDuplicates(["batch_id", "query_index"]).collect()
    modes = {r.batch_id: r.mode.strip().lower() for r in lists}
    accepted = {b for b, m in modes.items() if m in ("spark", "jdbc")}
    assert {r.batch_id for r in out} == accepted
    assert len(out) == sum(1 for r in lists if r.batch_id in accepted)
    for r in out:
        assert r.mode == modes[r.batch_id]
        assert (r.error_message is not None) == (r.status == "FAILED")
        if r.status == "FAILED":
            assert r.row_count == (None if r.mode == "spark" else -1)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_batches").collect()
    assert {r.batch_id for r in rejected} == set(modes) - accepted
