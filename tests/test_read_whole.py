"""Readers and audits take whole results: no cut chains, no skipped pages, no stale tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scorekeep.functions import clock
from scorekeep.operators import audit
from scorekeep.plans import scorecard
from scorekeep.sources import files, rest


class ShortPages:
    """A made-up service with 120 rows that never sends more than 50 at once; one offset may fail."""

    def __init__(self, options):
        self.total, self.broken = options.get("tell_total") == "yes", int(options.get("broken", -1))

    def fetch(self, query, offset, limit):
        if offset == self.broken:
            return 500, "down"
        rows = range(offset, min(120, offset + min(limit, 50)))
        body = {"items": [{"id": str(i)} for i in rows], "hasMore": rows.stop < 120} | ({"totalResults": 120} if self.total else {})
        return 200, json.dumps(body)


@pytest.mark.parametrize("total", ["yes", "no"])
@pytest.mark.parametrize("parts", [1, 3])
def test_pages_shorter_than_asked_lose_no_rows(monkeypatch, total, parts):
    monkeypatch.setattr(rest, "make_transport", ShortPages)
    reader = rest.QueryServiceReader({"query": "q", "page_size": "100", "tell_total": total, "max_partitions": str(parts)})
    pages = [page for part in reader.partitions() for page in reader.read(part)]
    assert sorted(int(r["id"]) for p in pages for r in json.loads(p[2])["items"]) == list(range(120))


def test_a_failed_middle_page_is_reported(monkeypatch):
    monkeypatch.setattr(rest, "make_transport", ShortPages)
    reader = rest.QueryServiceReader({"query": "q", "page_size": "50", "tell_total": "yes", "broken": "50"})
    pages = [page for part in reader.partitions() for page in reader.read(part)]
    assert [(p[0], p[1]) for p in sorted(pages)] == [(0, 200), (50, 500), (100, 200)]


def test_error_chains_have_no_limit():
    error = None
    for i in range(40):
        link = ValueError(f"link {i}")
        link.__cause__ = error
        error = link
    assert [e["message"] for e in audit.error_chain(error)][-1].endswith("link 0") and len(audit.error_chain(error)) == 40


def test_text_that_is_no_query_by_itself_fails(spark):
    with pytest.raises(Exception, match="(?i)syntax|parse"):
        audit.read_only_sql(spark)("SELECT 1) AS a, (SELECT 2")


def test_utc_text_in_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 6, 30), dt.datetime(1969, 12, 31, 23, 59, 59)]
        seconds = [(int(t.replace(tzinfo=dt.UTC).timestamp()),) for t in times]
        rows = spark.createDataFrame(seconds, "s long").select(clock.utc_text(F.timestamp_seconds("s"), clock.SNAPSHOT_TS_PATTERN)).collect()
        assert [r[0] for r in rows] == [str(t) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_attached_folders_show_new_columns_and_missing_tables(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/one/run_log.parquet")
    catalog, database = files.attach_tables(spark, f"{scratch_dir}/one", names=["run_log"])
    spark.range(3).withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(f"{scratch_dir}/one/run_log.parquet")
    files.attach_tables(spark, f"{scratch_dir}/one", names=["run_log"])
    assert spark.table(f"{catalog}.{database}.run_log").columns == ["id", "extra"]
    files.attach_tables(spark, f"{scratch_dir}/two", database, names=["run_log"])
    assert not spark.catalog.tableExists(f"{catalog}.{database}.run_log")


def test_headline_figures_from_per_pillar_totals(spark, scratch_dir):
    spark.createDataFrame([("x",)], "pillar string").write.parquet(f"{scratch_dir}/waf_total_percentage_across_pillars.parquet")
    for suffix, done in zip("gcpr", (1, 2, 3, 4), strict=True):
        spark.createDataFrame([(10, done, 10.0 * done)], "total_controls int, implemented_controls int, completion_percent double") \
            .write.parquet(f"{scratch_dir}/waf_total_percentage_{suffix}.parquet")
    assert scorecard.overall_completion(spark, scratch_dir).first()["overall_completion_percent"] == 25.0
    assert [r["completion_percent"] for r in scorecard.rank_pillars(spark, scratch_dir).orderBy("pillar_rank").collect()] == [10, 20, 30, 40]
