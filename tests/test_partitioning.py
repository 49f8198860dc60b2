"""Results do not depend on how inputs are partitioned or in what order runs are merged."""

from pyspark.sql import functions as F
from scorekeep.operators import history, quality
from scorekeep.plans import fleet
from scorekeep.sources import catalog
from tests.oracle import rows_of_spark


def same(a, b):
    return sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def test_fleet_and_duplicates_ignore_partitioning(spark, odd):
    raw = fleet.raw_controls_by_pillar(spark, odd)
    one = {k: v.coalesce(1) for k, v in raw.items()}
    many = {k: v.repartition(7, "waf_id") for k, v in raw.items()}
    assert same(history.fleet_latest_snapshot(one), history.fleet_latest_snapshot(many))
    g_one = one["Data & AI Governance"].withColumn("pillar", F.lit("g"))
    g_many = many["Data & AI Governance"].withColumn("pillar", F.lit("g"))
    assert same(quality.duplicate_controls(g_one), quality.duplicate_controls(g_many))
