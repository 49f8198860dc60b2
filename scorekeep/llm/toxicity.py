"""Toxicity: a factorization machine over hashed terms, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorekeep.llm.common import cut, with_results
from scorekeep.session import ship_package

BUCKETS = 1 << 18


def terms(text: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of a text's distinct words and of their first four and five letters."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return F.concat(F.transform(found, lambda w: bucket(w)),
                    *[F.transform(found, lambda w, n=n: bucket(F.substring(w, 1, n), F.lit(n))) for n in (4, 5)])


class Machine(NamedTuple):
    """A factorization machine over chosen buckets: bias, one weight and one factor row per bucket."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of n rows given (row, term) pairs, and the rows' factor sums."""
        sums = np.stack([np.bincount(rows, f[terms], n) for f in self.factors.T], 1)
        squares = np.bincount(rows, (self.factors[terms] ** 2).sum(1), n)
        return self.bias + np.bincount(rows, self.weights[terms], n) + ((sums**2).sum(1) - squares) / 2, sums


def flatten(lists, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position in ``chosen``) for every distinct chosen bucket in a row's list."""
    sizes = [0 if x is None else len(x) for x in lists]
    flat = np.concatenate([np.asarray(x, np.int64) for x in lists if x is not None and len(x)] or [np.empty(0, np.int64)])
    rows, at = np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(chosen, flat)
    at[at == len(chosen)] = 0
    hit = chosen[at] == flat if len(chosen) else np.zeros(len(flat), bool)
    pairs = np.unique(rows[hit] * max(len(chosen), 1) + at[hit])
    return pairs // max(len(chosen), 1), pairs % max(len(chosen), 1)


def choose_terms(hits: np.ndarray, totals: np.ndarray, most: int) -> np.ndarray:
    """The buckets whose presence tells most about the label, by the G statistic.

    ``hits[y, b]`` counts the texts of label y that hold bucket b, ``totals[y]`` all of them.
    """
    gain, everywhere = np.zeros(hits.shape[1]), hits.sum(0) / max(1, totals.sum())
    for found, total in zip(hits, totals, strict=True):
        for seen, share in ((found, everywhere), (total - found, 1 - everywhere)):
            gain += 2 * seen * np.log(np.where(seen > 0, seen / np.maximum(total * share, 1e-12), 1.0))
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(best[gain[best] > 15])


def fit_machine(lists, label: np.ndarray, weight: np.ndarray, chosen: np.ndarray, factors: int = 4,
                steps: int = 300, rate: float = 0.05, shrink: float = 1e-5, seed: int = 5) -> Machine:
    """Fit factors for the ``chosen`` buckets by Adam on the weighted log loss of all rows."""
    base = float(np.clip((label * weight).sum() / max(weight.sum(), 1e-9), 1e-4, 1 - 1e-4))
    machine = Machine(np.log(base / (1 - base)), chosen, np.zeros(len(chosen)),
                      np.random.default_rng(seed).normal(0, 0.01, (len(chosen), factors)))
    if not len(chosen) or len(np.unique(label)) < 2:
        return machine._replace(buckets=chosen[:0], weights=machine.weights[:0], factors=machine.factors[:0])
    rows, at = flatten(lists, chosen)
    n, weight = len(label), weight / weight.sum()
    state = [np.array([machine.bias]), machine.weights, machine.factors]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1):
        machine = Machine(float(state[0][0]), chosen, state[1], state[2])
        margin, sums = machine.margins(rows, at, n)
        slope = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
        pull = slope[rows][:, None] * (sums[rows] - state[2][at])
        gradients = [np.array([slope.sum()]), np.bincount(at, slope[rows], len(chosen)) + shrink * state[1],
                     np.stack([np.bincount(at, p, len(chosen)) for p in pull.T], 1) + shrink * state[2]]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            state[i] = state[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Machine(float(state[0][0]), chosen, state[1], state[2])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows_per_label: int = 8_000, most_terms: int = 2048) -> Machine:
    """Fit on labelled documents, at most ``rows_per_label`` of each label, picked by hash.

    That bound keeps the list of ids small enough to broadcast. Spark counts
    in how many of these texts each bucket appears; only the ``most_terms``
    telling buckets come to the driver. Rows weigh as much as all labelled
    rows of their label do, so that scores stay probabilities.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")) \
        .where("_id is not null and _label in (0, 1)")
    order = [F.xxhash64("_id"), F.col("_id")]
    picked = known.where("_label = 0").orderBy(*order).limit(rows_per_label).unionByName(
        known.where("_label = 1").orderBy(*order).limit(rows_per_label))
    rows = cut(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id")
               .select("_id", "_label", F.array_distinct(terms(F.col("_text"))).alias("_terms")))
    found = rows.select("_label", F.explode("_terms").alias("_term")).groupBy("_label", "_term").count().toPandas()
    hits = np.zeros((2, BUCKETS))
    hits[found["_label"], found["_term"]] = found["count"]
    label = np.array([r["_label"] for r in rows.select("_label", "_id").orderBy("_id", "_label").collect()], np.int64)
    chosen = choose_terms(hits, np.bincount(label, minlength=2), most_terms)
    telling = rows.select("_id", "_label", F.array_intersect("_terms", bucket_list(chosen)).alias("_terms")).orderBy("_id", "_label").toPandas()
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    weight = np.array([counts[y] / (label == y).sum() for y in (0, 1) if (label == y).any()])
    return fit_machine(list(telling["_terms"]), label, weight[np.searchsorted(np.unique(label), label)] if len(label) else label, chosen)


def bucket_list(buckets: np.ndarray) -> Column:
    """Buckets as a constant array column."""
    return F.split(F.lit(",".join(map(str, buckets.tolist()))), ",").cast("array<int>") if len(buckets) else F.array().cast("array<int>")


def score_toxicity(docs: DataFrame, machine: Machine, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score every whole text: adds score (0 to 1) and predicted (1 from ``threshold`` on).

    Replaces columns of these names. A null or empty text has no terms and
    gets the score of the bias alone. Only terms that the machine knows leave
    the JVM.
    """
    ship_package(docs.sparkSession)
    known = bucket_list(machine.buckets)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            rows, at = flatten(lists, machine.buckets)
            yield pd.Series(1 / (1 + np.exp(-np.clip(machine.margins(rows, at, len(lists))[0], -30, 30))))

    rows = docs.select(F.struct("*").alias("_row"), score(F.array_intersect(terms(F.col(text_col)), known)).alias("_score"))
    return with_results("_row", rows, {"score": F.col("_score"), "predicted": (F.col("_score") >= threshold).cast("int")})
