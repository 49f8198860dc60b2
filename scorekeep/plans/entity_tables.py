"""One wide, typed table per business entity, made from the current service records."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.operators.state import PartitionedTable
from scorekeep.plans.service_records import SERVICE_RECORDS_CURRENT_SQL, service_records_current
from scorekeep.streaming.sources import stream_dir

WHOLE = r"\A-?[0-9]{1,19}\z"
DECIMAL = r"\A-?(0|[1-9][0-9]{0,31})(\.[0-9]{1,6})?\z"
DATE = r"\A[1-9][0-9]?/[1-9][0-9]?/(?!0000)[0-9]{4}\z"
PROFILE_SCHEMA = "entity string, column_name string, data_type string, records bigint, filled bigint"
# Columns of the entity tables that aren't keys of records, the last three while being written.
OWN_COLUMNS = ("account_id", "_live", "_part", "_place")


def as_date(value: Column) -> Column:
    """The date that a text like 2/28/2026 names, or null."""
    return F.when(value.rlike(DATE), F.try_to_date(value, "M/d/yyyy"))


def typed_forms(value: Column) -> dict[str, Column]:
    """A text as each type that a column may take, narrowest first; null where it isn't wholly of that type.

    Only texts that look like numbers are cast, since each failed cast raises an error inside.
    """
    whole = F.when(value.rlike(WHOLE), value.try_cast("bigint"))
    return {
        "bigint": F.when(whole.cast("string") == value, whole),
        "decimal(38,6)": F.when(value.rlike(DECIMAL), value.try_cast("decimal(38,6)")),
        "boolean": F.when(value == "T", True).when(value == "F", False),
        "date": as_date(value),
    }


def part_of(entity: str) -> str:
    """The folder name and part of an entity, whatever characters its name has."""
    return "entity-" + hashlib.md5(entity.encode("utf-8")).hexdigest()


def profile_keys(records: DataFrame) -> DataFrame:
    """Per entity and key of its records: the narrowest type that all values fit, the entity's records, and the values."""
    fits = typed_forms(F.col("value"))
    values = (records.select("entity", F.explode("record").alias("column_name", "value")).groupBy("entity", "column_name")
              .agg(F.count("value").alias("filled"), *[F.count(form).alias(name) for name, form in fits.items()]))
    data_type = F.lit("string")
    for name in reversed(fits):
        data_type = F.when((F.col("filled") > 0) & (F.col(f"`{name}`") == F.col("filled")), name).otherwise(data_type)
    sizes = records.groupBy("entity").agg(F.count("*").alias("records"))
    return values.join(sizes, "entity").select("entity", "column_name", data_type.alias("data_type"), "records", "filled")


def column_names(keys: Iterable[str]) -> dict[str, str]:
    """A column name per key, unique whatever the case: of clashing keys, the lower-case one keeps its name."""
    names, taken = {}, set(OWN_COLUMNS)
    for key in sorted(keys, key=lambda k: (k != k.lower(), k)):
        name = key or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[key] = name
    return names


class EntityTables:
    """The entity tables under a folder, the records they are made from, and the description of their columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.staged = PartitionedTable(spark, f"{root}/records")
        self.columns = PartitionedTable(spark, f"{root}/columns")

    def table(self, entity: str) -> PartitionedTable:
        """An entity's table: account_id and a typed column per key."""
        return PartitionedTable(self.spark, f"{self.root}/tables/{part_of(entity)}")

    def publish(self, records: DataFrame) -> DataFrame:
        """Replace all tables by those of ``records`` (account_id, entity, record); returns the description of their columns.

        The driver holds the description alone, a row per column. The records
        are written once in a part per entity, so that each table reads only
        its own. A table whose entity has no records any more is emptied.
        """
        live = {part_of(r.entity): r.entity for r in records.select("entity").distinct().collect()}
        gone = set(self.staged.places()) - set(live)
        staged = self.staged.merge(records.select("account_id", "entity", "record"), F.concat(F.lit("entity-"), F.md5("entity")),
                                   lambda _, new: new, sorted(gone | set(live)))
        described = profile_keys(staged).collect()
        places = self.staged.places()
        for part, entity in live.items():
            own = self.staged.read(places, [part])
            types = {r.column_name: r.data_type for r in described if r.entity == entity}
            value = {key: F.col("record")[F.lit(key)] for key in types}
            self.table(entity).replace(own.select("account_id", *[
                typed_forms(value[key]).get(types[key], value[key]).alias(name) for key, name in column_names(types).items()]))
        for part in gone:
            table = PartitionedTable(self.spark, f"{self.root}/tables/{part}")
            rows = table.current()
            if rows is not None:
                table.replace(rows.limit(0))
        return self.columns.replace(self.spark.createDataFrame(described, PROFILE_SCHEMA))


def service_entity_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the current service records as one typed table per entity and describe every column.

    A column has the first of bigint, decimal(38,6), boolean and date that all
    its values fit as they are written, else string, so typing loses no value.
    A rerun takes in new records, keys and types.
    """
    return EntityTables(spark, root or stream_dir(spark, "service_entity_tables", folder)).publish(service_records_current(spark, folder))


SERVICE_ENTITY_TABLES_SQL = f"""
WITH records AS ({SERVICE_RECORDS_CURRENT_SQL}),
sizes AS (SELECT entity, count(*) AS records FROM records GROUP BY ALL),
pairs AS (SELECT entity, unnest(map_entries(record)) AS pair FROM records),
found AS (SELECT entity, pair.key AS column_name, pair.value AS v FROM pairs),
fits AS (
  SELECT entity, column_name, count(v) AS filled,
         count(*) FILTER (CAST(try_cast(v AS BIGINT) AS VARCHAR) = v) AS whole,
         count(*) FILTER (regexp_full_match(v, '-?(0|[1-9][0-9]{{0,31}})(\\.[0-9]{{1,6}})?')) AS fractional,
         count(*) FILTER (v IN ('T', 'F')) AS flags,
         count(*) FILTER (regexp_full_match(v, '[1-9][0-9]?/[1-9][0-9]?/[0-9]{{4}}') AND try_strptime(v, '%-m/%-d/%Y') IS NOT NULL) AS dates
  FROM found GROUP BY ALL)
SELECT entity, column_name,
       CASE WHEN filled = 0 THEN 'string' WHEN whole = filled THEN 'bigint' WHEN fractional = filled THEN 'decimal(38,6)'
            WHEN flags = filled THEN 'boolean' WHEN dates = filled THEN 'date' ELSE 'string' END AS data_type,
       records, filled
FROM fits JOIN sizes USING (entity)
"""
