"""License scans: license phrases and notices in texts, found by votes of word pairs on diagonals."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.llm.common import bind, with_results

# Labels of short phrases that count wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Labels of usual notices, and of the names that licenses go by in one line.
NOTICES = {
    "licensed under the apache license version": "apache",
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
}
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what parts words, once A-Z are lower-cased
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # a word before that


def plain_words(text: Column) -> Column:
    """Runs of letters and digits, A-Z lower-cased; other letters stay whole, so none of them turns into an ASCII word."""
    # The Kelvin sign is the one letter outside ASCII whose lower case is an ASCII letter alone.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, GAP), "")


def pairs_of(tokens: Column) -> Column:
    """Each word with its successor, as one text."""
    return F.transform(tokens, lambda w, i: F.concat_ws(" ", w, F.get(tokens, i + 1)))


def template_pairs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple[str, int, int, str, bool, int]]:
    """(pair, place, template, label, exact, pairs) for every word pair of the templates."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        tokens = re.findall(WORD, text.lower())
        if not 2 <= len(tokens) <= 64:
            raise ValueError(f"A template needs 2 to 64 words: {text!r}")
        rows += [(" ".join(tokens[i : i + 2]), i, number, label, number < len(phrases), len(tokens) - 1) for i in range(len(tokens) - 1)]
    return rows


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_share: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """Find license phrases and notices in every text.

    All word pairs are joined by hash to their places in the templates. Pairs
    of one text that stand in the same order as in a template lie on one
    diagonal, the difference of the two places; each diagonal gathers which
    pairs of the template it holds. A phrase stands where one diagonal holds
    all of its pairs. For a notice, diagonals up to ``slack`` apart count
    together, since words put in or left out shift what follows; it is found
    when they hold ``min_share`` of its pairs.

    Adds n_words, n_base (places of phrases), first_word and last_word (the
    first and last of these places, in words from 0, or null), base_labels (of
    phrases) and labels (of notices too; both sorted and joined by commas), and
    score (the largest share found of any label's template; 0 without labels)
    to the input's columns and replaces columns of these names. Templates map
    texts of 2 to 64 words to labels and are PHRASES and NOTICES by default.

    Null and empty texts have no words. Rows alike in id and text get equal
    results. An empty table gives no rows.
    """
    templates = F.broadcast(docs.sparkSession.createDataFrame(
        template_pairs(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices),
        "_known string, _at int, template int, label string, exact boolean, pairs int").withColumn("_hash", F.xxhash64("_known")))
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    pairs = docs.select(key.alias("_key"), F.posexplode(bind(plain_words(text), pairs_of)).alias("_place", "_pair"))
    found = pairs.withColumn("_hash", F.xxhash64("_pair")).join(templates, "_hash").where("_pair = _known")
    votes = (found.groupBy("_key", "template", "label", "exact", "pairs", (F.col("_place") - F.col("_at")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, _at)")).alias("held")))
    near = Window.partitionBy("_key", "template").orderBy("diagonal").rangeBetween(-slack, slack)
    held = F.when(F.col("exact"), F.col("held")).otherwise(F.bit_or("held").over(near))
    share = votes.withColumn("share", F.bit_count(held) / F.col("pairs"))
    base = F.col("exact")
    results = (share.where(F.when(base, F.col("share") == 1).otherwise(F.col("share") >= min_share)).groupBy("_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("share").alias("score")))
    rows = docs.select(F.struct("*").alias("_row"), key.alias("_key"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("_words"))
    listed = lambda name: F.coalesce(F.array_join(F.array_sort(name), ","), F.lit(""))
    joined = rows.withColumnRenamed("_key", "_own").join(results, F.col("_own").eqNullSafe(F.col("_key")), "left")
    return with_results("_row", joined, {
        "n_words": F.col("_words"), "n_base": F.coalesce("n_base", F.lit(0).cast("long")), "first_word": F.col("first_word"),
        "last_word": F.col("last_word"), "base_labels": listed("base_labels"), "labels": listed("labels"),
        "score": F.coalesce("score", F.lit(0.0))})
