"""Catalog names, table gate, snapshot publishing, CSV round trip and dashboard read-back."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from scorekeep.plans import snapshot as snap
from scorekeep.sources import catalog, files

INSTANT = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=dt.timezone.utc)


def test_quote_identifier():
    assert catalog.quote_identifier("a.b") == "`a.b`"
    assert catalog.quote_identifier("we`ird") == "`we``ird`"
    assert catalog.qualified_name(("spark_catalog", "my db"), "t-1") == "`spark_catalog`.`my db`.`t-1`"


def test_scan_takes_name_parts_literally(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS odd_db")
    path = files.table_path(sf001, "run_log")
    spark.sql(f"CREATE TABLE IF NOT EXISTS odd_db.run_log USING parquet LOCATION '{path}'")
    df = catalog.scan(spark, ("spark_catalog", "odd_db"), "run_log")
    stored = files.read_table(spark, sf001, "run_log")
    assert df.count() == stored.count() and df.columns == stored.columns
    assert catalog.scan(spark, ("spark_catalog", "odd_db"), "RUN_LOG").count() == stored.count()
    for namespace, table in ((("spark_catalog", "odd_db"), "odd_db.run_log"), (("spark_catalog", "odd_db"), "run`log"),
                             (("spark_catalog", "odd_db"), "run_log "), (("spark_catalog", "odd db"), "run_log")):
        with pytest.raises(Exception) as err:
            catalog.scan(spark, namespace, table).collect()
        assert "NOT_FOUND" in str(err.value) or "not found" in str(err.value).lower()


def test_table_status_and_gate(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS partial_inputs")
    for name in ("run_log", "waf_controls_g", "waf_recommendations_not_met"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS partial_inputs.{name} USING parquet "
                  f"LOCATION '{files.table_path(sf001, name)}'")
    status = catalog.table_status(spark, ("spark_catalog", "partial_inputs"))
    got = [(r.table_name, r.exists) for r in status.collect()]
    assert [n for n, _ in got] == list(catalog.EXPECTED_TABLES)
    assert dict(got)["run_log"] and not dict(got)["waf_controls_c"]
    with pytest.raises(catalog.MissingTablesError) as err:
        catalog.require_tables(status)
    assert err.value.missing == ["waf_total_percentage_across_pillars", "waf_controls_c", "waf_controls_p",
                                 "waf_controls_r"]
    with pytest.raises(catalog.MissingTablesError):
        snap.run_assessment_snapshot(spark, ("spark_catalog", "partial_inputs"), instant=INSTANT)


def test_scalar_lookup_types(spark, sf001):
    run_log = files.read_table(spark, sf001, "run_log")
    latest = catalog.scalar(run_log.select("run_id", "status").orderBy(F.desc("run_id")))
    empty = catalog.scalar(run_log.where("run_id < 0").select("run_id"))
    row = spark.range(1).select(latest.alias("a"), empty.alias("b"))
    assert dict(row.dtypes) == {"a": "bigint", "b": "bigint"}
    r = row.first()
    assert r.a == run_log.agg(F.max("run_id")).first()[0] and r.b is None


def test_metadata_fields(spark, sf001):
    ctx = snap.SnapshotContext(customer_name="Acme", assessment_label="Q1", catalog="c", schema="s",
                               workspace_host="h", workspace_id="w", user="u")
    meta = snap.snapshot_metadata_frame(files.read_table(spark, sf001, "run_log"), INSTANT, ctx).first()
    assert meta.snapshot_id == "20240131T120000Z" and meta.snapshot_ts_utc == "2024-01-31 12:00:00"
    assert (meta.customer_name, meta.notebook_user) == ("Acme", "u")
    latest = files.read_table(spark, sf001, "run_log").orderBy(F.desc("run_id")).first()
    assert meta.latest_run_id == str(latest.run_id)
    assert meta.latest_run_status == (latest.status if latest.status is not None else "None")
    empty = snap.snapshot_metadata_frame(files.read_table(spark, sf001, "run_log").where("false"), INSTANT, ctx).first()
    assert (empty.latest_run_id, empty.latest_run_status, empty.latest_run_finished_at) == ("", "", "")


def test_publish_rerun_and_readback(spark, sf001, scratch_dir):
    ns = ("spark_catalog", "snapshot_test")
    first = {r.table_name: r for r in snap.write_snapshot_tables(spark, sf001, ns, INSTANT).collect()}
    assert list(first) == list(snap.SNAPSHOT_TABLES)
    assert {r.snapshot_id for r in first.values()} == {"20240131T120000Z"}
    recs = files.read_table(spark, sf001, "waf_recommendations_not_met").count()
    assert first["action_plan"].rows == recs and first["recommendations"].rows == recs
    later = INSTANT + dt.timedelta(hours=1)
    second = {r.table_name: r for r in snap.write_snapshot_tables(spark, sf001, ns, later).collect()}
    assert {r.snapshot_id for r in second.values()} == {"20240131T130000Z"}
    assert second["controls"].rows == first["controls"].rows
    plan = snap.read_snapshot(spark, ns)
    ranks = [r.dash_rank for r in plan.collect()]
    assert sorted(ranks) == list(range(1, recs + 1))
    stale = spark.table(snap.physical_name(ns, "metadata")).withColumn("snapshot_id", F.lit("20000101T000000Z"))
    catalog.publish_table(spark, stale, ns, "snapshot_metadata_stale")
    catalog.publish_table(spark, spark.table(snap.physical_name(ns, "metadata_stale")), ns, "snapshot_metadata")
    with pytest.raises(snap.HalfWrittenSnapshotError):
        snap.read_snapshot(spark, ns)


def test_write_flag_off(spark, sf001):
    assert snap.write_snapshot_tables(spark, sf001, ("spark_catalog", "never_written"), INSTANT, write=False).count() == 0
    assert not spark.catalog.tableExists("spark_catalog.never_written.snapshot_metadata")


def test_report_sections_agree_with_kpis(spark, sf001):
    from scorekeep.plans import report, scorecard
    rows = report.report_sections(spark, sf001, instant=INSTANT).orderBy("section_order", "position").collect()
    shown = {name: [r.html for r in rows if r.section == name] for name in report.SECTIONS}
    assert [r.section for r in rows if r.position == 0] == list(report.SECTIONS)
    kpi = scorecard.kpi_row(spark, sf001).first()
    assert f"<dd>{kpi.overall_completion_percent:.0f}</dd>" in shown["headline"][1]
    assert f"<dd>{kpi.total_controls}</dd>" in shown["headline"][1]
    assert f"<dd>{kpi.critical_count}</dd>" in shown["findings"][1]
    assert len(shown["pillar_cards"]) == 1 + min(20, scorecard.pillar_scores(spark, sf001).count())
    assert len(shown["top_recommendations"]) == 16 and len(shown["action_table"]) == 61
    assert f"({scorecard.action_plan(spark, sf001).count()})" in shown["action_table"][0]
    for section in ("actions_0_30_days", "actions_30_60_days", "actions_60_90_days"):
        assert len(shown[section]) == 1 + min(8, int(shown[section][0].split("(")[1].split(")")[0]))


def test_report_content_holds_every_item(spark, sf001):
    from scorekeep.plans import report, scorecard
    content = report.report_content(spark, sf001, instant=INSTANT)
    actions = content.where("section = 'actions'").orderBy("item_pos").collect()
    plan = scorecard.action_plan(spark, sf001).orderBy("plan_rank").collect()
    assert [(a.item_pos, a.cells["waf_id"], a.cells["severity"]) for a in actions] == [(p.plan_rank, p.waf_id or "", p.severity or "") for p in plan]
    head = content.where("section = 'headline'").first().cells
    assert set(head) == {"overall_completion_percent", "implemented_controls", "total_controls", "latest_run_status", "latest_run_finished_at"}


def plain(rows):
    return [str(tuple(r)) for r in rows]
