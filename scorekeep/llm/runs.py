"""Periodic runs: stretches of words that repeat with a fixed period, found as maximal pairs of equal passages."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.common import with_results
from scorekeep.llm.near_dedup import in_groups, scramble
from scorekeep.session import ship_package

Node = tuple[list[int], dict[int, list[int]]]  # the places below a tree node, all of them and by the word before


def repeated_places(words: np.ndarray, document: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words, and no word of another document, occur again in the document."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    passage = scramble(document[:n].astype(np.uint64))
    for k in range(width):
        passage = scramble(passage + words[k : n + k].astype(np.uint64))
    inside = np.flatnonzero(document[:n] == document[width - 1 :])
    return inside[pd.Series(passage[inside]).duplicated(keep=False).to_numpy()]


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``symbols`` in order, and how many symbols each shares with the one before it.

    Prefix doubling: suffixes are sorted by their first 1, 2, 4, ... symbols,
    only those still tied each time. The ranks of all rounds then give the
    shared lengths. The last symbol must occur once only.
    """
    ties = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    following, levels = symbols, []
    while len(ties):
        order = np.lexsort((following, rank[ties]))
        ties, following = ties[order], following[order]
        old = rank[ties]
        group = np.r_[True, old[1:] != old[:-1]]
        part = group | np.r_[True, following[1:] != following[:-1]]
        place = np.arange(len(ties))
        first = np.maximum.accumulate(np.where(part, place, 0))
        rank = rank.copy()
        rank[ties] = old + first - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        alone = part & np.r_[part[1:], True]
        ties = ties[~alone]
        following = rank[ties + (1 << (len(levels) - 1))] if len(ties) else following
    suffixes = np.argsort(rank)
    shared = np.zeros(len(suffixes), np.int64)
    before, after = suffixes[:-1], suffixes[1:]
    for k in reversed(range(len(levels))):
        shared[1:] += (levels[k][before + shared[1:]] == levels[k][after + shared[1:]]) << k
    return suffixes, shared


def join_nodes(one: Node, other: Node, shared: int, least: int, before: list[int], found: dict[tuple[int, int], int]) -> Node:
    """Merge two nodes whose places have ``shared`` words in common; add the runs that this shows to ``found``.

    Places x < y with different words before them are a maximal pair. If
    y - x <= shared, the passages touch or overlap, and all from x to y + shared
    is a run with period y - x. Multiples of a period show the same stretch,
    so the smallest one stays.
    """
    if len(one[0]) < len(other[0]):
        one, other = other, one
    places, classes = one
    for word, members in other[1].items():
        for x in members:
            low, high = bisect_left(places, x - shared), bisect_right(places, x + shared)
            if high - low <= len(classes):
                near = [y for y in places[low:high] if before[y] != word]
            else:
                near = [y for w, ys in classes.items() if w != word for y in ys[bisect_left(ys, x - shared) : bisect_right(ys, x + shared)]]
            for y in near:
                period, stretch = abs(x - y), (min(x, y), max(x, y) + shared)
                if period + shared >= least and period < found.get(stretch, period + 1):
                    found[stretch] = period
    for word, members in other[1].items():
        own = classes.setdefault(word, [])
        for x in members:
            insort(places, x)
            insort(own, x)
    return one


def find_runs(words: np.ndarray, document: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Sorted (start, end, period) of all runs of ``least`` words or more and at least two periods.

    ``words`` are the numbered words of several documents, one after the
    other. A run shares at least half of ``least`` words with itself one period
    on, so only passages of that length which occur again are looked at. The
    suffixes there form a tree by the words that they share; it is built from
    the leaves up, and every node is joined once to its neighbour.
    """
    half = -(-least // 2)
    start = repeated_places(words, document, half)
    if not len(start):
        return []
    used = np.zeros(len(words) + 1, bool)
    for k in range(half + 1):  # one more word, to see where passages part
        used[start + k] = True
    at = np.flatnonzero(used[:-1])
    ends = np.r_[(np.diff(at) > 1) | (np.diff(document[at]) > 0), True]
    place = np.arange(len(at)) + np.cumsum(ends) - ends
    kinds, kind = np.unique((document[at] << 32) | words[at], return_inverse=True)
    symbols = np.arange(len(at) + ends.sum()) + len(kinds)  # a symbol of its own ends every stretch
    origin = np.zeros(len(symbols), np.int64)
    symbols[place], origin[place] = kind, at

    suffixes, shared = sort_suffixes(symbols)
    shared[shared < half] = 0
    inner = (shared > 0) | np.r_[shared[1:] > 0, False]
    before = np.where(np.r_[True, document[1:] != document[:-1]], -1, np.r_[-1, words[:-1]]).tolist()
    found: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, Node]] = []
    for x, link in zip([*origin[suffixes[inner]].tolist(), 0], [*shared[inner].tolist(), 0], strict=True):
        while stack and stack[-1][0] > link:
            common, node = stack.pop()
            below, neighbour = stack.pop()
            stack.append((below, join_nodes(neighbour, node, common, least, before, found)))
        if not link:
            stack.clear()
        stack.append((link, ([x], {before[x]: [x]})))
    return sorted((a, b, period) for (a, b), period in found.items())


def collapse(texts: list[str], least: int) -> pd.DataFrame:
    """Runs of each text, and its words without those that only repeat a run's first period."""
    split = [t.encode().split() for t in texts]  # bytes part at the six ASCII white-space characters only
    flat = np.array([w for words in split for w in words], object)
    counts = np.array([len(words) for words in split], np.int64)
    offsets = np.cumsum(counts) - counts
    document = np.repeat(np.arange(len(texts)), counts)
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    change = np.zeros(len(flat) + 1, np.int64)
    for start, end, period in find_runs(pd.factorize(flat)[0], document, least) if len(flat) else []:
        at = document[start]
        runs[at].append({"start": start - int(offsets[at]), "length": end - start, "period": period})
        change[start + period] += 1
        change[end] -= 1
    kept = np.cumsum(change[:-1]) == 0
    left = [b" ".join(np.array(words, object)[kept[o : o + len(words)]] if found else words).decode()
            for words, o, found in zip(split, offsets.tolist(), runs, strict=True)]
    return pd.DataFrame({"runs": runs, "collapsed": left})


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Find every periodic run of each text and the text without the repetitions.

    A run is a stretch of ``min_words`` words or more that repeats its first
    ``period`` words, at least twice in all, and can't be extended; its period
    is the smallest possible. Adds runs (start, length and period in words, by
    start and then period) and collapsed (the words left when each run keeps
    its first period, joined by single spaces) to the input's columns and
    replaces columns of these names.

    Texts are taken whole, each on its own: rows may repeat, and ids aren't
    used. Null and empty texts have no runs and collapse to an empty text. An
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from in_groups(batches, lambda texts: collapse(texts, min_words))

    rows = docs.select(F.struct("*").alias("_row"), run(F.col(text_col)).alias("_is"))
    return with_results("_row", rows, {"runs": F.col("_is.runs"), "collapsed": F.col("_is.collapsed")})
