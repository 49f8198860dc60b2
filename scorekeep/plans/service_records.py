"""Current business records of the query service, merged from landed pages as they arrive.

Two tables keep the state. The ledger has one row per result page: its first
landing, by landing id, with the keys of its records or, for a page that could
not be used, its status and body. The versions have every record of these
landings, in hash parts of the record's key, numbered by age, so that reading
the newest ones needs no grouping. A landing that turns out to precede one
taken in before replaces just that one's records, so pages may come in any
order and again, and a merge rewrites only the parts that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekeep.operators import pages as pg
from scorekeep.operators.assessment import union_all
from scorekeep.operators.state import HASH_PARTS, PartitionedTable, hash_part
from scorekeep.plans.remote import FIRST_LANDINGS_SQL, JSON_BODY_SQL, PARSED_SQL, RECORD_SQL, read_pages
from scorekeep.session import ensure_checkpoint_dir
from scorekeep.streaming.sources import stream_dir

PAGE_KEY = ["request_id", "page_offset"]
RECORD_KEY = ["account_id", "entity", "id"]
SLICES = 16  # per part of the versions; each is sorted in one task


def entity_of(query: Column) -> Column:
    """The word after the first FROM of a query, lower-cased, or null."""
    word = F.regexp_extract(query, r"(?i)(?:^|\s)from\s+(\S+)", 1)
    return F.when(word != "", F.lower(word))


def number_versions(records: DataFrame) -> DataFrame:
    """Number the versions of each record from the oldest on, and mark the newest.

    Rows are shuffled once, by slices of the table's parts, so that the
    numbering and the write that follows share that shuffle.
    """
    sliced = records.withColumn("_slice", hash_part(*RECORD_KEY, parts=HASH_PARTS * SLICES)).repartition("_slice")
    by_age = Window.partitionBy("_slice", *RECORD_KEY).orderBy("fetched_at", "page_id", "item_pos")
    return sliced.withColumns({"version": F.row_number().over(by_age).cast("bigint"),
                               "newest": F.lead(F.lit(True)).over(by_age).isNull()}).drop("_slice")


class ServiceRecords:
    """The record tables under a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = PartitionedTable(spark, f"{root}/ledger")
        self.versions = PartitionedTable(spark, f"{root}/versions")

    def take_in(self, pages: DataFrame) -> None:
        """Merge landed pages into the tables."""
        ensure_checkpoint_dir(pages.sparkSession)
        landed = pg.with_envelope(pg.first_landings(pages)).withColumn("entity", entity_of(F.col("query_text")))
        known = self.ledger.current()
        if known is None:
            landed = landed.withColumn("_old_keys", F.lit(None).cast("array<struct<account_id:string,entity:string,id:string>>"))
        else:
            before = known.select(*PAGE_KEY, F.col("page_id").alias("_known"), F.col("keys").alias("_old_keys"))
            landed = landed.join(before, PAGE_KEY, "left").where("_known is null or page_id < _known")
        new = landed.select(*PAGE_KEY, "page_id", "account_id", "fetched_at", "http_status", "parsed", F.when(~F.col("parsed"), F.col("body")).alias("body"),
                            "entity", "_old_keys", F.when(F.col("parsed") & F.col("entity").isNotNull(), F.transform("_env.items", pg.record_of)).alias("_records")).checkpoint()

        records = (new.select("account_id", "entity", *PAGE_KEY, "page_id", "fetched_at", F.posexplode("_records").alias("item_pos", "record"))
                   .withColumn("id", F.col("record")["id"]).where("id <> ''"))
        ids = F.array_distinct(F.filter(F.transform("_records", lambda record: record["id"]), lambda id_: id_ != ""))
        taken = new.withColumn("keys", F.transform(ids, lambda id_: F.struct("account_id", "entity", id_.alias("id")))).drop("_records", "entity")
        changed = union_all([taken.select(F.inline("keys")), taken.select(F.inline("_old_keys"))])
        touched = [r[0] for r in changed.select(hash_part(*RECORD_KEY).cast("string")).distinct().collect()]

        def replace(old: DataFrame | None, rows: DataFrame) -> DataFrame:
            return number_versions(rows if old is None else old.drop("version", "newest").join(new.select(*PAGE_KEY), PAGE_KEY, "left_anti").unionByName(rows))

        self.versions.merge(records, hash_part(*RECORD_KEY), replace, touched, arranged=True)
        # The ledger comes last: pages that it lacks are taken in again after a stop.
        self.ledger.merge(taken.drop("_old_keys"), hash_part(*PAGE_KEY), lambda old, rows: rows if old is None else
                          old.join(rows.select(*PAGE_KEY), PAGE_KEY, "left_anti").unionByName(rows))

    def quarantine(self) -> DataFrame:
        """Pages that could not be used, with their status and body."""
        return self.ledger.current().where("not parsed").select("page_id", "http_status", "body")

    def current(self) -> DataFrame:
        """The newest version of every record, and how many versions there are."""
        return self.versions.current().where("newest").select(*RECORD_KEY, "record", "fetched_at", F.col("version").alias("versions"))


def service_records_current(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all landed pages into the record tables and return the newest version of every record."""
    records = ServiceRecords(spark, root or stream_dir(spark, "service_records", folder))
    records.take_in(read_pages(spark, folder))
    return records.current()


SERVICE_RECORDS_CURRENT_SQL = f"""
WITH p AS (SELECT account_id, page_id, fetched_at, nullif(lower(regexp_extract(query_text, '(?i)(?:^|\\s)from\\s+(\\S+)', 1)), '') AS entity,
                  json_extract({JSON_BODY_SQL}, '$.items[*]') AS items FROM {FIRST_LANDINGS_SQL} WHERE {PARSED_SQL}),
x AS (SELECT *, unnest(range(len(items))) AS pos FROM p WHERE entity IS NOT NULL),
r AS (SELECT account_id, entity, page_id, fetched_at, pos, {RECORD_SQL} AS record FROM x),
n AS (SELECT *, row_number() OVER (PARTITION BY account_id, entity, record['id'] ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS newest,
             count(*) OVER (PARTITION BY account_id, entity, record['id']) AS versions
      FROM r WHERE record['id'] <> '')
SELECT account_id, entity, record['id'] AS id, record, fetched_at, versions FROM n WHERE newest = 1
"""
