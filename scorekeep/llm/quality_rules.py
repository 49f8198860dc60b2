"""Quality rules: text statistics, and a log-likelihood ratio between trusted and raw text."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.llm.common import GAP, WORD, bind, cut, with_results, words

WINDOW = 5


def pair_hashes(tokens: Column) -> Column:
    """A hash for each word and the next one; the last word stands alone."""
    return F.transform(tokens, lambda h, i: F.xxhash64(h, F.get(tokens, i + 1)))


def repeated_window_words(tokens: Column, pairs: Column, n: int = WINDOW) -> Column:
    """How many words lie in windows of ``n`` words that the text holds twice or more, first ones included.

    ``tokens`` are 64-bit hashes of the words and ``pairs`` those of
    neighbours, of which a window's hash is made. Windows are compared by hash;
    where any repeats, sorting (hash, position) finds the repeated positions,
    and each adds the words that the next one doesn't cover.
    """
    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        covered = bind(repeated, lambda r: F.aggregate(
            F.transform(r, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(r, i + 1) - p, F.lit(n)))),
            F.lit(0), lambda total, x: total + x))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)

    def window(first: Column, i: Column) -> Column:
        return F.xxhash64(first, *[F.get(pairs, i + k) for k in range(2, n - 1, 2)], *([F.get(tokens, i + (n - 1))] if n % 2 else []))

    windows = F.transform(F.slice(pairs, F.lit(1), F.size(tokens) - (n - 1)), window)
    return F.when(F.size(tokens) <= n, F.lit(0)).otherwise(bind(windows, count)).cast("long")


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              buckets: int = 1 << 16, trusted_docs: int = 20_000, prior: float = 50.0) -> DataFrame:
    """Log ratio of trusted to raw frequency for each n-gram bucket: one row with the array ratios.

    Raw counts cover every document; trusted counts cover the documents whose
    ids ``trusted`` lists, ``trusted_docs`` of them at most (by hash), which
    keeps the list small enough to broadcast. ``prior`` expected counts pull
    the ratio of rare buckets towards 0. Without trusted text all are 0.
    """
    ids = (trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(trusted_docs).withColumn("_trusted", F.lit(1)))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(ids), "_id", "left")
    grams = rows.select("_trusted", F.explode(bind(word_hashes(F.col("_text")), lambda t: F.concat(t, pair_hashes(t)))).alias("_gram"))
    counts = grams.groupBy(F.pmod("_gram", F.lit(buckets)).cast("int").alias("_bucket")).agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted")).collect()
    raw_all, trusted_all = sum(r["raw"] for r in counts), sum(r["trusted"] for r in counts)
    ratios = [0.0] * buckets
    if trusted_all:
        for r in counts:
            expected = r["raw"] * trusted_all / raw_all
            ratios[r["_bucket"]] = log((r["trusted"] + prior) / (expected + prior))
    return ratio_table(docs.sparkSession, ratios)


def ratio_table(spark: SparkSession, ratios: list[float]) -> DataFrame:
    """Ratios as one row, written out so that query plans name them instead of spelling them out."""
    return cut(spark.createDataFrame([(ratios,)], "ratios array<float>").coalesce(1))


def score_quality(
    docs: DataFrame,
    ratios: DataFrame,
    text_col: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    threshold: float = -0.05,
) -> DataFrame:
    """Judge every document by fixed rules and by its mean log ratio of trusted to raw text.

    Adds to the input's columns, replacing any of the same name: n_words;
    word_chars, the code points in words; n_symbols, characters out of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in five-word windows found twice or more; ratio, the
    mean log ratio over the text's words and word pairs (0 without words);
    base_failed, fewer than ``min_words`` words or over ``max_repeat_percent``
    percent repeated; and kept, when the rules pass and ratio reaches
    ``threshold``. Null and empty texts have no words and fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    packed = docs.select(F.struct("*").alias("_row"), text.alias("_text"), ratios.scalar().alias("_ratios"))
    text, weights = F.col("_text"), F.col("_ratios")
    add_ratio = lambda total, gram: total + F.get(weights, F.pmod(gram, F.size(weights)).cast("int"))
    measures = F.struct(
        F.length(F.regexp_replace(text, GAP, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        bind(word_hashes(text), lambda tokens: bind(pair_hashes(tokens), lambda pairs: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            repeated_window_words(tokens, pairs).alias("n_repeat_words"),
            F.aggregate(F.concat(tokens, pairs), F.lit(0.0), add_ratio).alias("total")))).alias("w"))

    def judge(m: Column) -> Column:
        """All results in one struct, so that a filter on one of them measures the text only once."""
        n_words, repeated = m["w"]["n_words"], m["w"]["n_repeat_words"]
        ratio = F.coalesce(F.try_divide(m["w"]["total"], 2 * n_words), F.lit(0.0))
        failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
        return F.struct(n_words.alias("n_words"), *[m[name].cast("long").alias(name) for name in ("word_chars", "n_symbols", "n_dup_lines")],
                        repeated.alias("n_repeat_words"), ratio.alias("ratio"), failed.alias("base_failed"), (~failed & (ratio >= threshold)).alias("kept"))

    judged = packed.select("_row", bind(measures, judge).alias("_is"))
    return with_results("_row", judged, {name: F.col("_is")[name] for name in judged.schema["_is"].dataType.names})
