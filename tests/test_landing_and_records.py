"""Landed query results, current service records and score summaries; bodies and queries are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from scorekeep.operators import stats
from scorekeep.operators.audit import EmptyQueryListError
from scorekeep.operators.state import PartitionedTable
from scorekeep.plans import fleet, landing, score_trends, service_records
from tests.oracle import rows_of_spark


PAGE = "page_id long, account_id string, request_id string, query_text string, page_offset int, http_status int, body string, fetched_at timestamp"


def page(spark, page_id, items, status=200, day=1, offset=0, query="SELECT * FROM Customer WHERE x"):
    body = json.dumps({"items": items}) if status == 200 else "busy"
    return spark.createDataFrame([(page_id, "acc", "r", query, offset, status, body)], PAGE.rsplit(",", 1)[0]).withColumn(
        "fetched_at", F.lit(f"2026-01-{day:02d}T00:00:00Z").cast("timestamp"))


def test_an_earlier_landing_replaces_a_later_one(spark, scratch_dir):
    records = service_records.ServiceRecords(spark, scratch_dir)
    newest = lambda: {r.id: (r.record["n"], r.versions) for r in records.current().collect()}
    records.take_in(page(spark, 5, [{"id": "1", "n": "a"}, {"id": "2", "n": "b"}]).union(page(spark, 6, [{"id": "1", "n": "c"}], day=2, offset=100)))
    assert newest() == {"1": ("c", 2), "2": ("b", 1)}
    records.take_in(page(spark, 7, [{"id": "9", "n": "z"}]))  # the page is known from an earlier landing
    assert newest() == {"1": ("c", 2), "2": ("b", 1)}
    records.take_in(page(spark, 4, [{"id": "2", "n": "d"}, {"id": "", "n": "e"}, {"n": "f"}]))
    assert newest() == {"1": ("c", 1), "2": ("d", 1)}
    records.take_in(page(spark, 3, [], status=503))  # the first landing had failed: none of the later ones counts
    assert newest() == {"1": ("c", 1)} and [tuple(r) for r in records.quarantine().collect()] == [(3, 503, "busy")]


def test_reading_the_newest_records_moves_none(spark, scratch_dir):
    records = service_records.ServiceRecords(spark, scratch_dir)
    records.take_in(page(spark, 1, [{"id": "1", "n": "a"}, {"id": "1", "n": "b"}, {"id": "2", "n": None}]))
    assert sorted((r.id, r.record["n"], r.versions) for r in records.current().collect()) == [("1", "b", 2), ("2", None, 1)]
    assert "Exchange" not in records.current()._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("query", "entity"), [
    ("SELECT id FROM Customer", "customer"), ("select a\nfrom\n\tItem x", "item"), ("SELECT fromage FROM (SELECT 1)", "(select"), ("SELECT 1", None),
    ("SELECT 1 FROM", None), ("FROM t", "t")])
def test_entity_is_the_word_after_from(spark, query, entity):
    assert spark.range(1).select(service_records.entity_of(F.lit(query))).first()[0] == entity


def queries(spark, folder, rows):
    spark.createDataFrame([(1, i, mode, 20, text) for i, (mode, text) in enumerate(rows, 1)],
                          "batch_id long, query_index int, mode string, sample_rows int, query_text string").write.parquet(f"{folder}/audit_queries.parquet")
    spark.createDataFrame([(1, "w", None), (2, None, float("nan"))], "run_id long, workspace_id string, score double").write.parquet(f"{folder}/run_log.parquet")


def test_any_result_lands_with_its_columns_described(spark, scratch_dir):
    queries(spark, scratch_dir, [
        ("spark", "SELECT run_id, workspace_id, score FROM run_log"), (" Spark ", "SELECT 1 AS a, 2 AS A, NULL AS `x y`, '' AS b"),
        ("spark", "SELECT run_id FROM run_log WHERE run_id > 5"), ("spark", "SELECT nothing FROM run_log"), ("jdbc", "SELECT 1"),
        ("spark", "SELECT cast(workspace_id AS int) FROM run_log")])
    for _ in range(2):
        rows = [tuple(r)[1:] for r in landing.connector_query_landing(spark, scratch_dir, root=f"{scratch_dir}/out").orderBy("query_index", "column_pos").collect()]
        assert rows == [(1, 1, "run_id", "bigint", 2, 0), (1, 2, "workspace_id", "string", 2, 1), (1, 3, "score", "double", 2, 1),
                        (2, 1, "a", "int", 1, 0), (2, 2, "A", "int", 1, 0), (2, 3, "x y", "void", 1, 1), (2, 4, "b", "string", 1, 0),
                        (3, 1, "run_id", "bigint", 0, 0)]
    place = landing.QueryLanding(spark, f"{scratch_dir}/out")
    assert [tuple(r) for r in place.result(1, 2).current().collect()] == [(1, 2, None, "")]
    outcomes = {r.query_index: r for r in PartitionedTable(spark, f"{scratch_dir}/out/outcomes").current().collect()}
    assert {i: r.status for i, r in outcomes.items()} == {1: "SUCCESS", 2: "SUCCESS", 3: "SUCCESS", 4: "FAILED", 6: "FAILED"}
    assert not place.result(1, 4).places() and not place.result(1, 6).places()


def test_connectors_get_the_query_and_keep_their_secrets(spark, scratch_dir):
    queries(spark, scratch_dir, [("spark", f"{scratch_dir}/run_log.parquet"), ("spark", f"{scratch_dir}/hidden-word/x")])
    rows = landing.connector_query_landing(spark, scratch_dir, "parquet", {"token": "hidden-word", "mergeSchema": True}, "path", f"{scratch_dir}/out").collect()
    assert [r.column_name for r in rows] == ["run_id", "workspace_id", "score"]
    failed = PartitionedTable(spark, f"{scratch_dir}/out/outcomes").current().where("status = 'FAILED'").select("error_message", "errors").first()
    assert "***" in failed.error_message and "hidden-word" not in str(failed)


def test_no_queries_are_refused(spark, scratch_dir):
    queries(spark, scratch_dir, [("jdbc", "SELECT 1")])
    with pytest.raises(EmptyQueryListError):
        landing.connector_query_landing(spark, scratch_dir, root=f"{scratch_dir}/out")


def within_rank_error(values, found, share):
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == found]
    return bool(ranks) and min(abs(r - share * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_merged_summaries_stay_within_the_stated_error(spark):
    pick = random.Random(8)
    rows = [(n % 300, "p", round(pick.gauss(50, 20), 3)) for n in range(60_000)]
    summaries = stats.score_summaries(spark.createDataFrame(rows, "run_id long, pillar string, score_percentage double"))
    for low, high in ((0, 300), (10, 40)):
        values = [v for run, _, v in rows if low <= run < high]
        r = stats.merged_quantiles(summaries.where(f"run_id >= {low} and run_id < {high}"), "pillar").first()
        assert r.scores == len(values)
        assert all(within_rank_error(values, r[f"p{int(q * 100)}"], q) for q in stats.QUANTILES)


def test_months_add_up_and_runs_are_replaced(spark, sf001, scratch_dir):
    first = score_trends.score_distribution_by_month(spark, sf001, scratch_dir)
    assert sorted(map(repr, rows_of_spark(score_trends.score_distribution_by_month(spark, sf001, scratch_dir)))) == sorted(map(repr, rows_of_spark(first)))
    totals = {r.pillar: r.scores for r in first.groupBy("pillar").agg(F.sum("scores").alias("scores")).collect()}
    assert totals == {r.pillar: r.scores for r in fleet.score_quantiles_by_pillar(spark, sf001).collect()}


def test_small_counts_of_distinct_controls_are_exact(spark):
    rows = spark.range(200_000).selectExpr("cast(id % 20000 as string) as workspace_id", "id as run_id", "'p' as pillar", "cast(id as string) as waf_id")
    assert stats.approx_distinct_controls(rows).where("controls_approx <> 10 or runs_approx <> 10").count() == 0
