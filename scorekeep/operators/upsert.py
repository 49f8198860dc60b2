"""Current-state control table: per key, the row of the largest run holding it.

Choosing "the row of the largest run, ties broken by the smallest remaining
columns" is a max over a total order, so merging is associative, commutative
and idempotent: applying runs one by one in run order, all at once, twice or
after a restart all give the same state. The pick is a ``min`` of a struct
aggregate, combined on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.operators.state import PartitionedTable, hash_part

STATE_KEY = ("workspace_id", "pillar", "waf_id")


def latest_per_key(rows: DataFrame, key=STATE_KEY, version: str = "run_id") -> DataFrame:
    """One row per key: largest ``version``, then the smallest remaining columns, nulls first."""
    rest = [c for c in rows.columns if c not in (*key, version)]
    best = F.min(F.struct((-F.col(version)).alias("_neg_version"), *[F.col(c) for c in rest]))
    picked = rows.groupBy(*key).agg(best.alias("_best"))
    out_cols = {c: F.col(c) for c in key}
    out_cols[version] = -F.col("_best._neg_version")
    out_cols.update({c: F.col(f"_best.{c}") for c in rest})
    return picked.select(*[out_cols[c].alias(c) for c in rows.columns])


def merge_runs(state: DataFrame | None, incoming: DataFrame, key=STATE_KEY) -> DataFrame:
    """The state after applying ``incoming`` rows: inserts new keys, replaces older rows."""
    rows = incoming if state is None else state.unionByName(incoming)
    return latest_per_key(rows, key)


def apply_runs(table: PartitionedTable, incoming: DataFrame, key=STATE_KEY) -> DataFrame:
    """Merge ``incoming`` into the persisted state, which is kept in hash parts of the key; returns the state."""
    return table.merge(incoming, hash_part(*key), lambda state, rows: merge_runs(state, rows, key))
