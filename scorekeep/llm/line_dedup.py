"""Line dedup: remove lines that many sites repeat, keeping each line's first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.common import WORD, cut, with_results

LINE = ["_h1", "_h2"]


def spread_lines(lines: DataFrame, log2_registers: int = 10, band: float = 0.15) -> DataFrame:
    """Hashes of lines that appear on ``_least`` distinct sites or more, with each line's first place.

    A HyperLogLog sketch of sites per line hash is built before the shuffle
    and merged after it. Estimates outside ``band`` around the threshold are
    taken as they are; lines within it get an exact distinct count.
    """
    least = F.col("_least")
    sketched = cut(lines.groupBy(*LINE).agg(
        F.hll_sketch_agg("_site", F.lit(log2_registers)).alias("_sketch"), F.min(F.struct("_doc", "_text", "_at")).alias("_first"),
        F.max(least).alias("_least"))
        .select(*LINE, "_first", "_least", F.hll_sketch_estimate("_sketch").alias("_sites"))
        .where(F.col("_sites") >= least * (1 - band)))
    clear = F.col("_sites") > least * (1 + band)
    exact = (lines.join(sketched.where(~clear).select(*LINE), LINE, "left_semi").groupBy(*LINE, "_site").agg(F.max(least).alias("_least"))
             .groupBy(*LINE).agg(F.count("*").alias("_exact"), F.max(least).alias("_least")).where(F.col("_exact") >= least).select(*LINE))
    return sketched.where(clear).select(*LINE, "_first").unionByName(
        sketched.where(~clear).join(exact, LINE, "left_semi").select(*LINE, "_first"))


def drop_spread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 5,
    min_words: int = 3,
    min_sites_short: int = 10,
) -> DataFrame:
    """Remove cross-site boilerplate from the texts.

    A line that appears on ``min_sites`` distinct sites or more is
    boilerplate. Lines of fewer than ``min_words`` words come up by chance
    more easily and need ``min_sites_short`` sites; lines without a word are
    left alone. Boilerplate stays where it appears first (smallest id, then
    text hash, then position) and goes everywhere else, so no text is lost
    altogether. The text column holds what is left;
    n_lines and n_removed are added and replace columns of these names.

    Lines are compared without surrounding white space. A null site counts as
    one site, a null text stays null with 0 lines, and rows alike in id and
    text are treated alike. An empty table gives no rows.
    """
    text = F.col(text_col)
    keyed = docs.select(F.struct("*").alias("_row"), F.struct(F.col(id_col).alias("_doc"), F.xxhash64(text).alias("_text")).alias("_key"))
    line = F.btrim(F.col("_line"), F.lit(" \t\n\v\f\r"))
    long = F.col("_line").rlike(rf"(?:{WORD}[\x20\x09-\x0D]+){{{min_words - 1}}}{WORD}")
    lines = (docs.select(F.col(id_col).alias("_doc"), F.xxhash64(text).alias("_text"),
                         F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("_site"),
                         F.posexplode(F.split(text, "\n")).alias("_at", "_line"))
             .where(F.col("_line").rlike(WORD))
             .select("_doc", "_text", "_site", "_at", F.when(long, min_sites).otherwise(min_sites_short).alias("_least"),
                     F.xxhash64(line).alias("_h1"), F.hash(line).alias("_h2")))
    spread = spread_lines(lines)
    here = F.struct("_doc", "_text", "_at")
    removed = (lines.join(spread, LINE).where(~here.eqNullSafe(F.col("_first")))
               .groupBy(F.struct("_doc", "_text").alias("_key")).agg(F.sort_array(F.collect_set("_at")).alias("_gone")))
    parts = F.split(F.col("_row")[text_col], "\n")
    left = F.when(F.col("_gone").isNull(), F.col("_row")[text_col]).otherwise(
        F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("_gone", i)), "\n"))
    return with_results("_row", keyed.join(removed, "_key", "left"), {
        text_col: left, "n_lines": F.coalesce(F.size(parts), F.lit(0)), "n_removed": F.coalesce(F.size("_gone"), F.lit(0))})
