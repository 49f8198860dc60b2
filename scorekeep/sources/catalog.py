"""Catalog scans with literal name parts, table availability and scalar lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven tables an assessment snapshot expects, in report order. Only the
# curated recommendations table is optional: without it recommendations are
# derived from the controls.
RUN_LOG = "run_log"
PILLAR_TOTALS = "waf_total_percentage_across_pillars"
CONTROL_TABLES = ("waf_controls_g", "waf_controls_c", "waf_controls_p", "waf_controls_r")
RECOMMENDATIONS = "waf_recommendations_not_met"
EXPECTED_TABLES = (RUN_LOG, PILLAR_TOTALS, *CONTROL_TABLES, RECOMMENDATIONS)
OPTIONAL_TABLES = (RECOMMENDATIONS,)
# Older caches have a totals table per pillar instead of a summary with all columns.
PILLAR_PARTS = tuple(f"waf_total_percentage_{suffix}" for suffix in "gcpr")
SNAPSHOT_INPUTS = (*EXPECTED_TABLES, *PILLAR_PARTS)

TABLE_STATUS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("exists", T.BooleanType(), False)]
)


class MissingTablesError(RuntimeError):
    """Raised once, naming every required table that is missing."""

    def __init__(self, missing: Sequence[str], namespace: str = ""):
        self.missing = list(missing)
        where = f" in {namespace}" if namespace else ""
        super().__init__(
            f"{len(self.missing)} of the tables that a snapshot reads could not be found{where}: {', '.join(self.missing)}"
        )


def quote_identifier(name: str) -> str:
    """Backtick-quote one name part, doubling inner backticks, so it is read literally."""
    return "`" + str(name).replace("`", "``") + "`"


def namespace_parts(namespace: str | Sequence[str] | None) -> list[str]:
    """Name parts of a namespace given as one part, a sequence of parts, or None."""
    if namespace is None:
        return []
    if isinstance(namespace, str):
        return [namespace]
    return [p for p in namespace if p is not None]


def qualified_name(namespace: str | Sequence[str] | None, table: str) -> str:
    """A multi-part table name with every part quoted literally."""
    return ".".join(quote_identifier(p) for p in [*namespace_parts(namespace), table])


def scan(spark: SparkSession, namespace: str | Sequence[str] | None, table: str) -> DataFrame:
    """Read a catalog table or view; dots, spaces and backticks in a part never split it."""
    return spark.table(qualified_name(namespace, table))


def table_exists(spark: SparkSession, namespace: str | Sequence[str] | None, table: str) -> bool:
    """True when a table or view of that exact name is visible in the namespace.

    Only a not-found answer counts as absent; other catalog errors propagate.
    """
    return bool(spark.catalog.tableExists(qualified_name(namespace, table)))


def table_status_rows(spark: SparkSession, namespace, names: Iterable[str] = EXPECTED_TABLES) -> list[tuple]:
    """``(table_name, exists)`` for each expected name, in the order given (catalog lookups only)."""
    return [(name, table_exists(spark, namespace, name)) for name in names]


def table_status(
    spark: SparkSession,
    namespace: str | Sequence[str] | None,
    names: Iterable[str] = EXPECTED_TABLES,
) -> DataFrame:
    """One ``(table_name, exists)`` row per expected name, in the order given."""
    return spark.createDataFrame(table_status_rows(spark, namespace, names), TABLE_STATUS_SCHEMA)


def check_required(rows: Iterable[tuple], optional: Iterable[str] = OPTIONAL_TABLES, namespace: str = "") -> None:
    """Raise one :class:`MissingTablesError` for the absent required names among status rows."""
    optional = set(optional)
    missing = [name for name, exists in rows if not exists and name not in optional]
    if missing:
        raise MissingTablesError(missing, namespace)


def missing_required(status: DataFrame, optional: Iterable[str] = OPTIONAL_TABLES) -> DataFrame:
    """Rows of ``status`` for required tables that are absent."""
    return status.where(~F.col("exists") & ~F.col("table_name").isin(*list(optional))).select("table_name")


def require_tables(status: DataFrame, optional: Iterable[str] = OPTIONAL_TABLES, namespace: str = "") -> DataFrame:
    """Raise one :class:`MissingTablesError` naming every missing required table.

    ``status`` holds one row per expected table, so collecting the missing
    names is bounded by the length of the expected list.
    """
    missing = missing_required(status, optional)
    names = [r.table_name for r in missing.collect()]
    if names:
        raise MissingTablesError(names, namespace)
    return missing


def scalar(df: DataFrame) -> Column:
    """First column of the first row of ``df`` as a scalar subquery; null when empty."""
    return df.select(df.columns[0]).limit(1).scalar()


def table_location(spark: SparkSession, namespace, table: str) -> str:
    """The storage folder of a table published by this package, under the shared root."""
    from scorekeep.session import shared_root
    parts = [*namespace_parts(namespace), table]
    return f"{shared_root(spark)}/scorekeep/tables/" + "/".join(parts)


def publish_table(spark: SparkSession, df: DataFrame, namespace, table: str, fmt: str = "parquet",
                  location: str | None = None) -> str:
    """Replace a catalog table's rows and schema with ``df``; returns the quoted table name.

    The table is written at an explicit location (by default under the
    shared root), so a rerun in a new session replaces it even when the
    catalog has forgotten the table but its files remain.
    """
    parts = namespace_parts(namespace)
    if parts:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(quote_identifier(p) for p in parts)}")
    target = qualified_name(namespace, table)
    (df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
     .option("path", location or table_location(spark, namespace, table)).saveAsTable(target))
    return target
