"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekeep.llm import (
    filter_audit,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    nearest,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    url_filter,
)
from scorekeep.llm.common import documents
from scorekeep.sources.files import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources repeat."""
    return line_dedup.drop_spread_lines(documents(spark, folder, "doc_id", "text", "source"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    return mixing.mix_sources(documents(spark, folder, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled URL by lists and, beyond them, by a classifier."""
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = documents(spark, folder, "doc_id", "text")
    machine = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = documents(spark, folder, "doc_id", "text")
    return quality_rules.score_quality(docs, quality_rules.fit_ratio(docs, trusted_ids(spark, folder))).drop("text")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_codec.encode_documents(documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in forty shards of equal row counts."""
    measured = sharding.measure_text(documents(spark, folder, "doc_id", "text"))
    return sharding.shard_rows(measured, 40, measured.columns).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and its language within the source."""
    docs = documents(spark, folder, "doc_id", "text", "source", "lang")
    model = quality_classifier.fit_evidence(docs, read_table(spark, folder, "labels"))
    return quality_classifier.classify_quality(docs, model).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.link_documents(documents(spark, folder, "doc_id", "text"), width=2).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.find_nearest(read_table(spark, folder, "embeddings"), lambda i: i % 50 == 0)


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(documents(spark, folder, "doc_id", "text")).drop("text")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in every order, per language."""
    flagged = filter_audit.mark_documents(
        filter_audit.flag_documents(documents(spark, folder, "doc_id", "text", "lang")), read_table(spark, folder, "labels"),
        {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
    return filter_audit.audit_orders(flagged, list("ABCDE"), ["good", "toxic"]).withColumnsRenamed(
        {"good_removed": "good_lost", "toxic_removed": "toxic_lost"})
