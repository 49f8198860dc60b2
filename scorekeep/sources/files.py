"""Folders of Parquet tables, one ``<table>.parquet`` per table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scorekeep.sources.catalog import SNAPSHOT_INPUTS, quote_identifier

# The tables of one assessment cache plus the remote-query landing tables.
ASSESSMENT_TABLES = SNAPSHOT_INPUTS
REMOTE_TABLES = ("rest_pages", "audit_queries")
ALL_TABLES = (*ASSESSMENT_TABLES, *REMOTE_TABLES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read one table of a folder, or None when the folder has no such table."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return None
        raise


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame | None]:
    """Tables of a folder by name; absent ones map to None."""
    return {name: read_optional(spark, folder, name) for name in names}


def register_views(spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """Register each present table of a folder as a temporary view of its own name."""
    views = {}
    for name, df in read_tables(spark, folder, names).items():
        if df is not None:
            df.createOrReplaceTempView(name)
            views[name] = df
    return views


def folder_database(folder: str, prefix: str = "scorekeep_in") -> str:
    """A stable database name for a folder, so several folders can be attached at once."""
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_{digest}"


def attach_tables(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    names: Iterable[str] = ALL_TABLES,
    catalog: str = "spark_catalog",
) -> tuple[str, str]:
    """Register a folder's tables as external catalog tables; returns (catalog, database).

    Only metadata is written: each table points at its Parquet file in place.
    Entries are made anew on each call, so removed tables and changed columns show.
    """
    database = database or folder_database(folder)
    ns = f"{quote_identifier(catalog)}.{quote_identifier(database)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {ns}.{quote_identifier(name)}")
        location = table_path(folder, name).replace("'", "\\'")
        try:
            spark.sql(f"CREATE TABLE {ns}.{quote_identifier(name)} USING parquet LOCATION '{location}'")
        except AnalysisException as err:
            if not (err.getCondition() or "").startswith(("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")):
                raise
    return catalog, database


def write_bucketed_pages(spark: SparkSession, pages: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Store landed pages as a catalog table bucketed and sorted by request.

    Deduplicating landings and checking request completeness group by
    request, so on a table bucketed by ``request_id`` those steps read each
    bucket in place instead of shuffling response bodies.
    """
    (pages.write.mode("overwrite").format("parquet").bucketBy(buckets, "request_id")
     .sortBy("request_id", "page_offset", "page_id").saveAsTable(table))
    return spark.table(table)
