"""Nearest neighbours by cosine: int8 product tiles with error bounds, survivors recomputed exactly."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.session import ship_package


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows as int8 with one scale each: every component is within half a scale of its code."""
    scale = np.abs(unit).max(1) / 127
    return np.rint(unit / scale[:, None]).astype(np.int8), scale


def tile_bounds(a: np.ndarray, a_scale: np.ndarray, b: np.ndarray, b_scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated dot products of all pairs of rows, and how far each can be off.

    Codes are at most 127, so products of up to 1,000 dimensions are exact in
    float32 and larger ones within its rounding, which the bound includes.
    """
    dims = a.shape[1]
    scale = a_scale[:, None] * b_scale[None, :]
    off = np.abs(a.astype(np.int32)).sum(1)[:, None] / 2 + np.abs(b.astype(np.int32)).sum(1)[None, :] / 2 + dims / 4
    product = a.astype(np.float32) @ b.astype(np.float32).T
    return product * scale, (off + dims * 127**2 * dims * 6e-8 * (dims > 1000)) * scale + 1e-12


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of a with the same row of b, in double precision."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def search_tile(query_ids, queries, ids, vectors, k: int, heaps: dict[int, list[tuple[float, int]]]) -> None:
    """Push each query's best rows of one tile onto its heap of ``k`` (score, -id).

    A row survives if its upper bound reaches the k-th best lower bound of
    the tile and the heap's worst score.
    """
    unit_q, unit_v = (x / np.sqrt((x * x).sum(1))[:, None] for x in (queries, vectors))
    about, off = tile_bounds(*quantise(unit_q), *quantise(unit_v))
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, about - off)
    floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(queries), -np.inf)
    held = np.array([heaps[q][0][0] if len(heaps.get(q, ())) == k else -np.inf for q in query_ids.tolist()])
    rows, at = np.nonzero((about + off >= np.maximum(floor, held - 1e-12)[:, None]) & ~own)
    for begin in range(0, len(rows), 1 << 16):
        r, c = rows[begin : begin + (1 << 16)], at[begin : begin + (1 << 16)]
        for q, score, i in zip(query_ids[r].tolist(), cosines(queries[r], vectors[c]).tolist(), ids[c].tolist(), strict=True):
            heap = heaps.setdefault(q, [])
            if len(heap) < k:
                heapq.heappush(heap, (score, -i))
            elif (score, -i) > heap[0]:
                heapq.heapreplace(heap, (score, -i))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as array<double>) of rows whose vector has only finite components and isn't zero."""
    return (vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"))
            .where(F.col("_id").isNotNull() & (F.size("_vector") > 0)
                   & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
                   & F.exists("_vector", lambda x: x != 0)))


def find_nearest(vectors: DataFrame, query_filter, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 query_block: int = 1024, row_block: int = 8192) -> DataFrame:
    """Each query's ``k`` nearest other rows by cosine: query_id, rank (from 1), the id column, score.

    ``query_filter`` turns the id column into the condition that a row is a
    query. Queries and rows are dealt into blocks; every block of rows meets
    every block of queries once, as a pair of matrices. Ties go to the smaller
    id. Null, zero and non-finite vectors take no part, and vectors only meet
    others of their length. Repeated ids are separate rows, except that a
    query never finds its own id and asks once, with its smallest vector. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col)
    queries = rows.where(query_filter(F.col("_id"))).groupBy("_id").agg(F.min("_vector").alias("_vector"))
    n_queries, n_rows = queries.count(), rows.count()
    query_blocks, row_blocks = max(1, -(-n_queries // query_block)), max(1, -(-n_rows // row_block))
    size = F.size("_vector").alias("_dims")
    deal = lambda n: F.pmod(F.xxhash64("_id", F.lit(n)), F.lit(n)).cast("int")
    # Queries go to every block of rows and rows to every block of queries: both sides travel as plain rows.
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = queries.select("_id", "_vector", size, deal(query_blocks).alias("_q"), every(row_blocks, "_r"))
    right = rows.select("_id", "_vector", size, deal(row_blocks).alias("_r"), every(query_blocks, "_q"))
    keys = ["_dims", "_q", "_r"]

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        heaps: dict[int, list[tuple[float, int]]] = {}
        if len(a) and len(b):
            all_rows, ids = np.stack(b["_vector"]), b["_id"].to_numpy()
            for begin in range(0, len(b), 2048):
                search_tile(a["_id"].to_numpy(), np.stack(a["_vector"]), ids[begin : begin + 2048], all_rows[begin : begin + 2048], k, heaps)
        found = [(q, -i, score) for q, heap in heaps.items() for score, i in heap]
        return pd.DataFrame(found, columns=["query_id", "_near", "score"])

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, "query_id long, _near long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "_near")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("_near").alias(id_col), "score"))
