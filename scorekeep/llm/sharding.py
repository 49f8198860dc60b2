"""A reproducible global shuffle: every row gets a shard and a slot by a keyed permutation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.llm.common import with_results

ROUNDS = 6


def permute(number: Column, n: int, seed: int) -> Column:
    """A keyed permutation of 0..n-1, computable for any single number.

    A Feistel network works on the pairs (left, right) of an a x b grid that
    holds at least n and fewer than n + a cells. Numbers that land beyond n-1
    are sent through it again until they come back; such a walk visits only
    cells beyond n-1, so the grid's surplus bounds its length.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def mix(state: Column, step: Column) -> Column:
        left = F.pmod(state["l"] + F.pmod(F.xxhash64(F.lit(seed), step, state["r"]), F.lit(a)), F.lit(a))
        return F.transform(F.array(left), lambda x: F.struct(
            x.alias("l"),
            F.pmod(state["r"] + F.pmod(F.xxhash64(F.lit(seed), -step, x), F.lit(b)), F.lit(b)).alias("r")))[0]

    def once(x: Column) -> Column:
        start = F.struct(F.pmod(x, F.lit(a)).cast("long").alias("l"), F.floor(x / F.lit(a)).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, mix, lambda s: s["r"] * F.lit(a) + s["l"])

    surplus = a * b - n
    if not surplus:
        return once(number)
    walk = lambda first: F.when(first < n, first).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(surplus)), first, lambda x, _: F.when(x < n, x).otherwise(once(x))))
    return F.transform(F.array(once(number)), walk)[0]


def number_rows(rows: DataFrame, keys: list[str], n: int, name: str, bucket_rows: int = 50_000) -> DataFrame:
    """Give every row a number from 0 to n-1 that depends only on the rows' ``keys``.

    Rows are dealt over hash buckets of about ``bucket_rows`` each, numbered
    within their bucket, and shifted by the sizes of the buckets before it.
    Rows equal in all keys are interchangeable.
    """
    buckets = max(1, -(-n // bucket_rows))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = (dealt.groupBy("_bucket").agg(F.count("*").alias("_n"))
              .select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    return (dealt.withColumn(name, within).join(before, "_bucket")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_bucket", "_before"))


def measure_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, size (UTF-8 bytes of the text plus 16) and text_crc32 of every document; a null text has no bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(id_col, (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def shard_rows(rows: DataFrame, shards: int, keys: list[str], seed: int = 2718) -> DataFrame:
    """Shuffle all rows over ``shards`` shards whose row counts differ by one at most.

    Adds shard and slot to the input's columns and replaces columns of these
    names. ``keys`` tell rows apart and alone decide where a row goes. Row
    number i moves to place p = permute(i): shard p mod ``shards``, slot p div
    ``shards``, so slots run from 0 without gaps and any place can be
    computed without looking at other rows. Keys may be null, repeated rows
    each get a place of their own, and an empty table gives no rows.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    packed = rows.select(F.struct("*").alias("_row"), *[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)])
    n = rows.count()
    placed = number_rows(packed, names, n, "_number").withColumn("_place", permute(F.col("_number").cast("long"), n, seed))
    return with_results("_row", placed, {
        "shard": F.pmod("_place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")})
