"""Merges into partitioned tables: untouched parts, emptied parts, stops on the way."""

import os

import pytest
from pyspark.sql import functions as F

from scorekeep.operators.state import PartitionedTable


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def replace_all(old, new):
    return new


def files_under(path):
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns for base, _, names in os.walk(path) for f in names}


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    table = PartitionedTable(spark, scratch_dir)
    assert table.current() is None
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "part string, n int")
    union = lambda old, new: new if old is None else old.unionByName(new)
    assert table_rows(table.merge(rows, F.col("part"), union)) == [("a", 1), ("b", 2), ("c", 3)]
    before = {f: t for f, t in files_under(f"{scratch_dir}/parts").items() if "_part=b" not in f}
    assert table_rows(table.merge(spark.createDataFrame([("b", 9)], rows.schema), F.col("part"), union)) == [("a", 1), ("b", 2), ("b", 9), ("c", 3)]
    after = files_under(f"{scratch_dir}/parts")
    assert {f for f, t in before.items() if "part-" in f and after.get(f) != t} == set()


def test_parts_may_lose_all_rows_and_get_new_columns(spark, scratch_dir):
    table = PartitionedTable(spark, scratch_dir)
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], "part string, n int"), F.col("part"), replace_all)
    for _ in range(3):  # both places of the part, and the first one again
        left = table.merge(spark.createDataFrame([("a", 1)], "part string, n int"), F.col("part"), lambda old, new: new.where("false"))
        assert table_rows(left) == [("b", 2)]
    wide = table.merge(spark.createDataFrame([("a", 3, "x")], "part string, n int, more string"), F.col("part"), replace_all)
    assert table_rows(wide.select("part", "n", "more").fillna("-")) == [("a", 3, "x"), ("b", 2, "-")]


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, scratch_dir):
    table = PartitionedTable(spark, scratch_dir)
    schema = "part string, n int"
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], schema), F.col("part"), replace_all)
    fails = lambda old, new: new.withColumn("n", F.when(F.col("n") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("n")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        table.merge(spark.createDataFrame([("a", 7), ("b", 8)], schema), F.col("part"), fails)
    assert table_rows(table.current()) == [("a", 1), ("b", 2)]
    assert table_rows(table.merge(spark.createDataFrame([("a", 7)], schema), F.col("part"), replace_all)) == [("a", 7), ("b", 2)]


def test_no_changes_change_nothing(spark, scratch_dir):
    table = PartitionedTable(spark, scratch_dir)
    none = spark.createDataFrame([], "part string, n int")
    assert table.merge(none, F.col("part"), replace_all).count() == 0 and table.current() is None
