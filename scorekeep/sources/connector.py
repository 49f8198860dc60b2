"""Read a query's result through any Spark data source that takes the query as an option."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def stringify_options(options: Mapping | None) -> dict[str, str]:
    """Reader options as text; None values are dropped, booleans written lower-case."""
    out = {}
    for key, value in (options or {}).items():
        if value is None:
            continue
        out[str(key)] = str(value).lower() if isinstance(value, bool) else str(value)
    return out


def read_query(spark: SparkSession, fmt: str, query: str, options: Mapping | None = None,
               query_key: str = "query") -> DataFrame:
    """``spark.read.format(fmt)`` with ``options`` as text and the query under ``query_key``."""
    return spark.read.format(fmt).options(**stringify_options(options)).option(query_key, query).load()
