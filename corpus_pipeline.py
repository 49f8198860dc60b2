"""Prepare a text corpus for training: filter, remove repeats, mix sources, tokenise.

Each stage takes the documents that the one before it kept. :func:`run`
writes every stage's result to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.llm import line_dedup, mixing, near_dedup, piece_codec, quality_rules
from scorekeep.llm.common import documents
from scorekeep.llm.queries import trusted_ids
from scorekeep.session import output_dir
from scorekeep.sources.catalog import quote_identifier


USED = ("doc_id", "text", "source")  # the columns that stages work on


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all others in ``_rest``, where no result of a stage can overwrite them."""
    rest = [F.col(quote_identifier(c)) for c in docs.columns if c not in USED]
    return docs.select(*[c for c in docs.columns if c in USED], F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result over its packed form."""
    return result.select(*[F.col(c) if c in USED else F.col("_rest")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them; repeated rows fare alike."""
    ratios = quality_rules.fit_ratio(docs, trusted_ids(spark, sf_dir))
    return unpacked(quality_rules.score_quality(packed(docs), ratios).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources repeat, and documents of which nothing else is left.

    Null and empty texts have no lines and stay, as do repeated rows, which lose the same lines.
    """
    left = line_dedup.drop_spread_lines(packed(docs))
    return unpacked(left.where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Near duplicates share four fifths of their five-word shingles, which spares
    texts that merely use the same phrases. Ids may be missing or repeated. So
    rows are linked by numbers of their own, written out first because a number
    given anew could change between reads. Null and empty texts all stay.
    """
    path = output_dir(spark, "numbered")
    packed(docs).withColumn("_number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_dedup.link_documents(numbered.select("_number", "doc_id", "text", F.xxhash64("text").alias("_hash")), id_col="_number")
    first = F.min(F.struct(F.isnull("doc_id").alias("_none"), "doc_id", "_hash", "_number"))
    kept = groups.groupBy("component_id").agg(first.alias("_first")).select("_first._number")
    return unpacked(numbered.join(kept, "_number", "left_semi"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares; null and empty texts go."""
    return unpacked(mixing.write_mix(mixing.mix_sources(packed(docs))), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text; null texts count as empty ones."""
    encoded = piece_codec.encode_documents(docs.select("doc_id", "text", "source"))
    return encoded.selectExpr("doc_id", "source", "n_tokens", "ids", "decoded = coalesce(text, '') as exact")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{output_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
