"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.common import cut, with_results
from scorekeep.session import ship_package

BANDS, ROWS = 25, 5  # a pair at similarity 0.8 shares no band with probability 5e-5
STARS = 2  # rounds in which bands are compared with one member only, before all pairs
STEP = 25  # signature positions compared between two looks at the posterior
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RANDOM = np.random.default_rng(20240229)
LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
SPREAD = _RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFT = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, A-Z lower-cased, and the number of words of each text."""
    parts = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    white = WHITE[data]
    first = np.flatnonzero(~white & np.r_[True, white[:-1]])
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.r_[first, len(data)]))
    powers = np.multiply.accumulate(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    values = np.where(white[first[0]:], np.uint64(0), LETTER[data[first[0]:]] * powers[place])
    ends = np.cumsum([len(p) + 1 for p in parts])
    return scramble(np.add.reduceat(values, first - first[0])), np.diff(np.r_[0, np.searchsorted(first, ends)])


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 52-bit hashes of each text's word shingles, one text after the other, and their numbers.

    A text with fewer than ``width`` words has its whole sequence as its only
    shingle; one without words has none. Takes up to 4,096 texts.
    """
    words, counts = hash_words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    shingle = np.zeros(len(words), np.uint64)
    for k in range(width):
        there = np.flatnonzero(left > k)
        shingle[there] = scramble(shingle[there] * np.uint64(3) + words[there + k])
    whole = (left >= width) | (place == 0)
    keys = np.unique((text[whole].astype(np.uint64) << np.uint64(52)) | (shingle[whole] >> np.uint64(12)), sorted=True)
    return keys & np.uint64(2**52 - 1), np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(texts))


def sketch(texts: list[str], width: int) -> pd.DataFrame:
    """Per text: n_shingles, a key equal for equal sets, the MinHash signature and its band keys."""
    hashes, counts = shingle_sets(texts, width)
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    signature = np.zeros((len(texts), BANDS * ROWS), np.uint32)
    keys = np.zeros((len(texts), 2), np.uint64)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    if len(some):
        low = scramble(hashes).astype(np.uint32)
        for k, (a, b) in enumerate(zip(SPREAD, SHIFT, strict=True)):
            signature[some, k] = np.minimum.reduceat(low * a + b, starts)
        for k in range(2):
            keys[some, k] = np.add.reduceat(scramble(hashes + np.uint64(k + 1)), starts)
        for k in range(ROWS):
            bands = scramble(bands * np.uint64(3) + signature[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(k == 0) * np.uint64(2**40))
    flat = bands.view(np.int64)
    return pd.DataFrame({"n_shingles": counts, "set_key": [k.tobytes() for k in keys], "signature": [s.tobytes() for s in signature.astype(np.uint16)],
                         "bands": [b if n else flat[0, :0] for b, n in zip(flat, counts.tolist(), strict=True)]})


def in_groups(batches: Iterator[pd.Series], work, chars: int = 2_000_000, most: int = 4096) -> Iterator[pd.DataFrame]:
    """Apply ``work`` to lists of at most ``most`` texts of limited total length, one result per batch.

    Each text counts as at least its share of ``chars``, rounded up so that no list gets longer.
    """
    for batch in batches:
        texts = batch.fillna("").tolist()
        group = np.cumsum([max(len(t), -(-chars // most)) for t in texts]) // chars
        cuts = np.flatnonzero(np.diff(group)) + 1
        bounds = [0, *cuts.tolist(), len(texts)]
        yield pd.concat([work(texts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], ignore_index=True)


def sketch_documents(text: Column, width: int) -> Column:
    @F.pandas_udf("n_shingles long, set_key binary, signature binary, bands array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from in_groups(batches, lambda texts: sketch(texts, width))

    return run(text)


def least_matches(seen: int, similarity: float, miss: float) -> int:
    """Fewest equal positions out of ``seen`` at which similarity or more still has posterior ``miss`` under a flat prior.

    That posterior, given m matches, is the probability of at most m successes in seen + 1 trials.
    """
    below, m = 0.0, -1
    while below < miss:
        m += 1
        below += comb(seen + 1, m) * similarity**m * (1 - similarity) ** (seen + 1 - m)
    return m


def looks(similarity: float, miss: float) -> list[tuple[int, int]]:
    """After how many signature positions to look, and the fewest matches to go on with."""
    return [(n, least_matches(n, similarity, miss)) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), -1)


def promising(left: np.ndarray, right: np.ndarray, plan: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two signature matrices are still likely enough to be similar after every look."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, least in plan:
        matches[alive] += (left[alive, n - STEP : n] == right[alive, n - STEP : n]).sum(1)
        alive = alive[matches[alive] >= least]
    return alive


def tiles_of(rows: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bounds of each tile (key, low, high) in ``rows``, sorted by it, and the places of its two chunks."""
    tile, chunk = rows[["key", "low", "high"]].to_numpy(), rows["chunk"].to_numpy()
    bounds = np.r_[0, np.flatnonzero((tile[1:] != tile[:-1]).any(1)) + 1, len(rows)].tolist()
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield a, b, np.flatnonzero(chunk[a:b] == tile[a, 1]), np.flatnonzero(chunk[a:b] == tile[a, 2])


def join_labels(label: np.ndarray, ours: np.ndarray, theirs: np.ndarray, close) -> Iterator[tuple[int, int]]:
    """Links between ``ours`` and ``theirs`` that connect all labels with a close pair.

    ``close(one, others)`` gives the others near one. A pair whose labels are
    already connected is not compared, so there are fewer links than rows.
    """
    label = label.copy()
    for one in ours.tolist():
        others = theirs[label[theirs] != label[one]]
        near = close(one, others) if len(others) else others
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            yield from ((one, other) for other in near[first].tolist())
            label[np.isin(label, joined)] = label[one]


def likely_links(rows: pd.DataFrame, plan: list[tuple[int, int]]) -> pd.DataFrame:
    """Links that connect the groups of each tile with pairs promising on their signatures."""
    rows = rows.sort_values(["key", "low", "high", "node"])
    node, group, signature = rows["node"].to_numpy(), rows["group"].to_numpy(), signatures(rows["signature"])
    found = []
    for a, b, ours, theirs in tiles_of(rows):
        at = signature[a:b]
        close = lambda one, others, at=at: others[promising(np.broadcast_to(at[one], (len(others), at.shape[1])), at[others], plan)]
        found += [(node[a + x], node[a + y]) for x, y in join_labels(group[a:b], ours, theirs, close)]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def similar_links(rows: pd.DataFrame, plan: list[tuple[int, int]], width: int, percent: int) -> pd.DataFrame:
    """Links that connect the documents of each tile with pairs similar on their full sets.

    A pair has 100 * intersection >= percent * union; pairs that are not
    promising on their signatures are not looked at.
    """
    rows = rows.sort_values(["key", "low", "high", "node"])
    node, signature, text = rows["node"].to_numpy(), signatures(rows["signature"]), rows["text"].tolist()
    found = []
    for a, b, ours, theirs in tiles_of(rows):
        parts = [shingle_sets(text[k : min(k + 4096, b)], width) for k in range(a, b, 4096)]
        size = np.concatenate([counts for _, counts in parts])
        values, code = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
        start, mine, at = np.cumsum(size) - size, np.zeros(len(values), bool), signature[a:b]

        def close(one: int, others: np.ndarray) -> np.ndarray:
            others = others[(size[others] > 0) & (100 * np.minimum(size[others], size[one]) >= percent * np.maximum(size[others], size[one]))]
            others = others[promising(np.broadcast_to(at[one], (len(others), at.shape[1])), at[others], plan)]
            if not len(others):
                return others
            own = code[start[one] : start[one] + size[one]]
            mine[own] = True
            ends = np.cumsum(size[others])
            places = np.arange(ends[-1]) + np.repeat(start[others] - ends + size[others], size[others])
            shared = np.add.reduceat(mine[code[places]].astype(np.int64), ends - size[others])
            mine[own] = False
            return others[100 * shared >= percent * (size[one] + size[others] - shared)]

        label = np.unique(node[a:b], return_inverse=True)[1]
        found += [(node[a + x], node[a + y]) for x, y in join_labels(label, ours, theirs, close)]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def side(table: DataFrame, column: str, node: str) -> DataFrame:
    return table.select(F.col("node").alias(node), F.col(column).alias(f"_{node}"))


def prune_pairs(pairs: DataFrame, sketches: DataFrame, plan: list[tuple[int, int]]) -> DataFrame:
    """The pairs (a, b) that stay promising on their signatures."""
    @F.pandas_udf("boolean")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        out[promising(signatures(a), signatures(b), plan)] = True
        return pd.Series(out)

    return (pairs.join(side(sketches, "signature", "b"), "b").join(side(sketches, "signature", "a"), "a")
            .where(run("_a", "_b")).select("a", "b"))


def in_tiles(members: DataFrame, weight: Column, chunk_rows: int = 1024, chunk_weight: int = 2_000_000) -> DataFrame:
    """Cut the rows of each ``key`` into chunks of bounded number and weight, and pair the chunks.

    Each pair of chunks is a tile (key, low, high) of its own, so no key has to
    fit one task. ``task`` gathers small tiles.
    """
    parts = F.greatest(F.ceil(F.count("*") / chunk_rows), F.ceil(F.sum(weight) / chunk_weight)).cast("int")
    large = members.groupBy("key").agg(parts.alias("_chunks")).where("_chunks > 1")
    total = members.agg(F.count("*") / (8 * chunk_rows), F.sum(weight) / chunk_weight).first()
    tasks = 1 + int(max(total[0] or 0, total[1] or 0))
    chunks = F.coalesce("_chunks", F.lit(1))
    return (members.join(large, "key", "left").withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumns({"low": F.least("chunk", "_other"), "high": F.greatest("chunk", "_other")})
            .withColumn("task", F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks))).drop("_chunks", "_other"))


def components(edges: DataFrame, task_links: int = 50_000) -> DataFrame:
    """(node, component) for every node of the edges (a, b), component being the smallest node reachable.

    Each round links every node's neighbours to the smallest of them, first
    the larger ones, then the others, until only stars are left. Links are few
    beside documents, so each round gathers them into tasks of about
    ``task_links``: a shuffle between hundreds of nearly empty tasks would
    write more file headers than links.
    """
    def star(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        toward = both if larger else both.where("b < a")
        least = toward.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        near = toward.where("b > a") if larger else toward
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = moved if larger else moved.unionByName(least.select("a", F.col("m").alias("b")))
        return own.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)

    measure = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, measure(links)
    while before != now:
        tasks = max(8, now[0] // task_links)
        links = cut(star(star(links.coalesce(tasks), True, tasks), False, tasks))
        before, now = now, measure(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def link_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    miss: float = 1e-6,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Adds n_shingles, component_id (smallest id in the document's group) and
    kept (this document has that id) to the input's columns and replaces
    columns of these names.

    Documents with equal sets count as one node. Nodes that share a band of
    their MinHash signatures are compared on the signatures, a batch of
    positions at a time, and a pair is dropped when the posterior of its
    similarity falls under ``miss``. At first each node meets one other node
    of a band, which is enough where the whole band hangs together; bands that
    don't are then compared in full, in tiles of bounded size. The clusters of
    likely pairs that this gives are checked on full sets, again in tiles.

    Null and empty texts have no shingles, link to nothing and are kept, as
    are rows without an id, whose component_id is null. Rows that share an id
    count as one document. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketched = cut(text.select("_id", sketch_documents(F.col("_text"), width).alias("_s")).select("_id", "_s.*"))
    linkable = sketched.where("n_shingles > 0 and _id is not null")
    nodes = linkable.groupBy("set_key").agg(F.min("_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                                              F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    names = linkable.groupBy("set_key").agg(F.min("_id").alias("node"))
    crowded = (nodes.select("node", F.explode("bands").alias("band")).groupBy("band")
               .agg(F.min("node").alias("_first"), F.max("node").alias("_last")).where("_first < _last").select("band"))
    shared = cut(nodes.select("node", F.explode("bands").alias("band")).join(crowded, "band"))
    sketches = cut(nodes.select("node", "n_shingles", "signature").join(shared.select("node").distinct(), "node", "left_semi"))

    plan = looks(percent / 100, miss)
    likely = docs.sparkSession.createDataFrame([], "node long, component long")
    for turn in range(STARS + 1):
        grouped = shared.join(likely, "node", "left").select("band", "node", F.coalesce("component", "node").alias("group"))
        mixed = (grouped.groupBy("band").agg(F.min("group").alias("_low"), F.max("group").alias("_high"),
                                             F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "group")).alias("_hub"))
                 .where("_low < _high").select("band", F.col("_hub.node").alias("_hub"), F.col("_hub.group").alias("_hub_group")))
        shared = cut(grouped.join(mixed, "band"))
        if turn < STARS:
            # One hub a node and turn: what that misses is left to later turns and, in the end, to all pairs.
            hub = F.min(F.struct(F.xxhash64("_hub", F.lit(turn)), "_hub"))["_hub"]
            stars = shared.where("group <> _hub_group").groupBy(F.col("node").alias("b")).agg(hub.alias("a"))
            found = prune_pairs(stars, sketches, plan)
        else:
            tiles = in_tiles(shared.select(F.col("band").alias("key"), "node", "group"), F.lit(0))
            found = (tiles.join(sketches.select("node", "signature"), "node").groupBy("task")
                     .applyInPandas(lambda rows: likely_links(rows, plan), "a long, b long"))
        likely = components(likely.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
        shared = shared.select("band", "node")

    clusters = likely.unionByName(likely.select(F.col("component").alias("node"), "component").distinct())
    members = cut(clusters.withColumnRenamed("component", "key").join(sketches, "node"))
    confirmed = (in_tiles(members, F.col("n_shingles"), 4096).join(text.select(F.col("_id").alias("node"), F.coalesce("_text", F.lit("")).alias("text")), "node")
                 .groupBy("task").applyInPandas(lambda rows: similar_links(rows, plan, width, percent), "a long, b long"))
    # Copies have one node, so only ids that stand for several texts add links. All others look up their set's group at the end.
    several = linkable.groupBy("_id").agg(F.min("set_key").alias("_low"), F.max("set_key").alias("_high")).where("_low < _high")
    texts = linkable.join(several, "_id", "left_semi").join(names, "set_key").select("_id", "node")
    same_id = texts.join(texts.groupBy("_id").agg(F.min("node").alias("b")), "_id").select(F.col("node").alias("a"), "b")
    groups = names.join(components(same_id.unionByName(confirmed)), "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))

    found = linkable.select("_id", "set_key", "n_shingles").join(groups, "set_key").groupBy("_id").agg(
        F.max("n_shingles").alias("_n"), F.min("component").alias("component"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).cast("long").alias("_id"))
    component = F.coalesce("component", "_id")
    return with_results("_row", rows.join(found, "_id", "left"), {
        "n_shingles": F.coalesce("_n", F.lit(0)), "component_id": component, "kept": component.eqNullSafe(F.col("_id"))})
