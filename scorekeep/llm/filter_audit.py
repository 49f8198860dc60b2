"""How filters interact: what each would remove in every order, from sorted lists of failing documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.llm.common import bind, cut, words
from scorekeep.session import ship_package


def flag_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Which of five filters each document fails, with columns id, part and number.

    A: under 200 words. B: fewer than half of the words are distinct. C: over
    3% of the characters are capital letters A-Z. D: holds one of ``#$%&*|``.
    E: the same text stands under a smaller id. Null texts are empty ones, and
    null parts are the empty part. Rows without an id count as originals and
    never make others copies; rows that share an id aren't each other's copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = cut(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("_text"),
        bind(words(F.col(text_col)), lambda w: F.struct(
            (F.size(w) < 200).alias("A"), (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).alias("B"))).alias("_w"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D")))
    numbered = measured.select("id", "part", "_text", "_w.A", "_w.B", "C", "D", F.monotonically_increasing_id().alias("number"))
    # Joined on the id as well, so that a text with many copies doesn't meet in one task.
    first = measured.where("id is not null").groupBy("_text").agg(F.min("id").alias("id")).withColumn("_first", F.lit(True))
    return numbered.join(first, ["id", "_text"], "left").select(
        "id", "part", "number", "A", "B", "C", "D", (F.col("_first").isNull() & F.col("id").isNotNull()).alias("E"))


def posting_lists(flagged: DataFrame, lists: list[str], range_rows: int = 1 << 16) -> DataFrame:
    """Per part and range of row numbers: the number of documents, and a sorted list of numbers for each column of ``lists``."""
    ids = [F.array_sort(F.collect_list(F.when(F.col(name), F.col("number")))).alias(name) for name in lists]
    return flagged.groupBy("part", F.floor(F.col("number") / range_rows).alias("range")).agg(F.count("*").alias("documents"), *ids)


def found_in(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted ``other`` holds; the shorter list leaps through the longer one."""
    held = np.zeros(len(ids), bool)
    if len(other) < len(ids):
        place = np.searchsorted(ids, other)
        inside = place < len(ids)
        place, other = place[inside], other[inside]
        held[place[ids[place] == other]] = True
    else:
        place = np.searchsorted(other, ids)
        inside = place < len(other)
        held[inside] = other[place[inside]] == ids[inside]
    return held


def merge(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists."""
    new = other[~found_in(other, ids)]
    return np.insert(ids, np.searchsorted(ids, new), new)


def removals(failing: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """For each filter and set of earlier filters: how many it removes, in all and out of each marked list.

    Sets of filters are given as bits. A set's union is merged from the union
    of one filter less, so every list is merged into each union once.
    """
    union = {0: np.empty(0, np.int64)}
    for earlier in range(1, 1 << len(failing)):
        last = earlier.bit_length() - 1
        union[earlier] = merge(union[earlier ^ (1 << last)], failing[last])
    for f, ids in enumerate(failing):
        for earlier, gone in union.items():
            if not earlier >> f & 1:
                removed = ids[~found_in(ids, gone)]
                yield f, earlier, len(removed), *[int(found_in(removed, m).sum()) for m in marked]


def count_removals(postings: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Removals per part, filter and set of earlier filters, summed over the ranges."""
    counts = ["filter", "earlier", "removed", *[f"{m}_removed" for m in marks]]

    @F.pandas_udf(f"array<struct<{', '.join(f'{c}: long' for c in counts)}>>")
    def run(lists: pd.DataFrame) -> pd.Series:
        rows = ([np.asarray(ids, np.int64) for ids in row] for row in lists[filters + marks].itertuples(index=False))
        return pd.Series([[dict(zip(counts, c, strict=True)) for c in removals(r[: len(filters)], r[len(filters) :])] for r in rows])

    return (postings.select("part", "documents", F.explode(run(F.struct(*filters, *marks))).alias("_is")).select("part", "documents", "_is.*")
            .groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in ["documents", *counts[2:]]]))


def audit_orders(flagged: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """What every filter removes at its place in every order of the filters, per part.

    ``flagged`` has part, a unique number, and a boolean column for each of
    ``filters`` (true: fails) and ``marks``. One row per part, filter_order and step (from
    1): kept, documents left after the step; removed by it; redundant, those
    that fail the filter but were gone before; unique_fails, those that fail
    no other filter; NAME_removed for every mark; and shapley, the filter's
    removed summed over all orders. All orders are listed, so this is for a
    handful of filters. A null flag counts as false. No rows give no rows.
    """
    ship_package(flagged.sparkSession)
    counted = count_removals(posting_lists(flagged, filters + marks), filters, marks)
    steps = [("".join(filters[f] for f in order), step + 1, f, sum(1 << e for e in order[:step]))
             for order in permutations(range(len(filters))) for step, f in enumerate(order)]
    orders = flagged.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, earlier long")
    own = Window.partitionBy("part", "filter")
    others = F.lit((1 << len(filters)) - 1) - F.expr("shiftleft(1, cast(filter as int))")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (counted.withColumn("redundant", F.max(F.when(F.col("earlier") == 0, F.col("removed"))).over(own) - F.col("removed"))
            .withColumn("unique_fails", F.max(F.when(F.col("earlier") == others, F.col("removed"))).over(own))
            .join(F.broadcast(orders), ["filter", "earlier"])
            .select("part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                    "redundant", "unique_fails", *[f"{m}_removed" for m in marks], F.sum("removed").over(own).alias("shapley")))


def mark_documents(flagged: DataFrame, labels: DataFrame, marks: dict[str, Column], id_col: str = "doc_id") -> DataFrame:
    """Add a boolean column for each of ``marks``, conditions on ``labels``; true if any label row of the id meets it."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        *[F.coalesce(F.bool_or(condition), F.lit(False)).alias(name) for name, condition in marks.items()])
    return flagged.join(known, "id", "left")
