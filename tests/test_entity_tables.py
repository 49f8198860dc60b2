"""Typed tables per business entity; the records are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorekeep.plans import entity_tables as et
from tests.oracle import assert_same


def test_columns_match_sql(spark, odd, scratch_dir):
    assert_same(et.service_entity_tables(spark, odd, scratch_dir), odd, et.SERVICE_ENTITY_TABLES_SQL)


@pytest.mark.parametrize(("values", "data_type"), [
    (["1", "-9223372036854775808", None], "bigint"), (["9223372036854775808"], "decimal(38,6)"), (["1", "-0.5"], "decimal(38,6)"),
    (["-0"], "decimal(38,6)"), (["9" * 32 + ".123456"], "decimal(38,6)"), (["9" * 33], "string"), (["1.1234567"], "string"), (["007"], "string"),
    (["1."], "string"), ([" 1"], "string"), (["+1"], "string"), (["1\n"], "string"), (["1e3"], "string"), (["T", "F"], "boolean"), (["t"], "string"),
    (["T", "1"], "string"), (["2/29/2024", "12/31/0999"], "date"), (["2/29/2023"], "string"), (["02/1/2024"], "string"), (["2/1/24"], "string"),
    (["2/1/2024\n"], "string"), (["1", ""], "string"), ([None], "string"), (["١"], "string")])
def test_type_is_the_first_that_all_values_fit(spark, values, data_type):
    rows = spark.createDataFrame([("e", {"k": v}) for v in values], "entity string, record map<string,string>")
    assert [tuple(r) for r in et.profile_keys(rows).collect()] == [("e", "k", data_type, len(values), sum(v is not None for v in values))]


def test_only_texts_that_look_like_numbers_are_cast():
    assert "WHEN rlike(v" in str(et.typed_forms(F.col("v"))["bigint"])


RECORDS = "account_id string, entity string, record map<string,string>"


def test_tables_follow_new_keys_types_and_vanished_entities(spark, scratch_dir):
    tables = et.EntityTables(spark, scratch_dir)
    first = [("a", "item/x", {"id": "1", "sold": "1/2/2026", "Id": "x", "account_id": "T", "": "p q"}), ("b", "item/x", {"id": "2", "cost": "2.50"}), ("a", "gone", {"id": "3"})]
    tables.publish(spark.createDataFrame(first, RECORDS))
    table = tables.table("item/x").current()
    assert dict(table.dtypes) == {"account_id": "string", "id": "bigint", "Id_": "string", "account_id_": "boolean", "_": "string", "sold": "date", "cost": "decimal(38,6)"}
    rows = {r.id: r.asDict() for r in table.collect()}
    assert rows[1] == {"account_id": "a", "id": 1, "Id_": "x", "account_id_": True, "_": "p q", "sold": dt.date(2026, 1, 2), "cost": None}
    assert rows[2]["cost"] == Decimal("2.50") and rows[2]["sold"] is None

    described = tables.publish(spark.createDataFrame([("a", "item/x", {"id": "one", "new": "F"})], RECORDS))
    assert sorted(map(tuple, described.collect())) == [("item/x", "id", "string", 1, 1), ("item/x", "new", "boolean", 1, 1)]
    assert [tuple(r) for r in tables.table("item/x").current().select("account_id", "id", "new").collect()] == [("a", "one", False)]
    assert tables.table("gone").current().count() == 0
    assert tables.publish(spark.createDataFrame([], RECORDS)).count() == 0
    assert tables.table("item/x").current().count() == 0


def test_typing_keeps_every_value(spark, sf001, scratch_dir):
    result = et.service_entity_tables(spark, sf001, scratch_dir)
    assert_same(result, sf001, et.SERVICE_ENTITY_TABLES_SQL)
    described = result.collect()
    tables = et.EntityTables(spark, scratch_dir)
    for entity in {r.entity for r in described}:
        columns = [r for r in described if r.entity == entity]
        names = et.column_names(r.column_name for r in columns)
        found = tables.table(entity).current().agg(F.count("*"), *[F.count(F.col(f"`{names[r.column_name]}`")) for r in columns]).first()
        assert list(found) == [columns[0].records, *[r.filled for r in columns]]
