"""Read a query's result from a SQL database over JDBC, optionally in parallel ranges.

Without partitioning the query is sent as Spark's ``query`` option and read
by one task. With a numeric, date or timestamp partition column, the query
is wrapped as a derived table and read in ``num_partitions`` ranges, one task
each, so large results load in parallel.

Spark itself wraps a ``query`` as a subquery, so a statement the database
accepts on its own may be rejected once wrapped. Sources that need a fresh
credential per connection (for example token-based passwords) need a
``JdbcConnectionProvider`` on the classpath, because Spark reuses one set of
options for the schema lookup and for every partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorekeep.sources.connector import stringify_options

DEFAULT_REQUIRED = ("url", "user", "password")


class MissingConnectionSettingsError(ValueError):
    """Raised once, naming every missing connection setting."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"Missing connection settings: {', '.join(self.missing)}")


@dataclass(frozen=True)
class RangePartitioning:
    """Parallel read of ``column`` between ``lower`` and ``upper`` in ``num_partitions`` ranges."""

    column: str
    lower: int | str
    upper: int | str
    num_partitions: int


def check_settings(options: Mapping, required: Sequence[str] = DEFAULT_REQUIRED) -> None:
    """Raise one error listing every required setting that is absent or blank."""
    missing = [k for k in required if not str(options.get(k) or "").strip()]
    if missing:
        raise MissingConnectionSettingsError(missing)


def jdbc_options(query: str, options: Mapping, partitioning: RangePartitioning | None = None,
                 fetch_size: int | None = 1000, timeout_s: int | None = None) -> dict[str, str]:
    """Reader options for one query; secrets stay in the returned dict only."""
    opts = stringify_options(options)
    if fetch_size:
        opts.setdefault("fetchsize", str(fetch_size))
    if timeout_s:
        opts.setdefault("queryTimeout", str(timeout_s))
    if partitioning is None:
        opts["query"] = query
    else:
        opts["dbtable"] = f"({query}) scorekeep_query"
        opts.update({
            "partitionColumn": partitioning.column,
            "lowerBound": str(partitioning.lower),
            "upperBound": str(partitioning.upper),
            "numPartitions": str(partitioning.num_partitions),
        })
    return opts


def read_jdbc(spark: SparkSession, query: str, options: Mapping, partitioning: RangePartitioning | None = None,
              required: Sequence[str] = DEFAULT_REQUIRED, fetch_size: int | None = 1000,
              timeout_s: int | None = None) -> DataFrame:
    """A JDBC query result as a DataFrame; all missing settings are reported at once."""
    check_settings(options, required)
    return spark.read.format("jdbc").options(**jdbc_options(query, options, partitioning, fetch_size,
                                                            timeout_s)).load()
