"""Quality classifier: evidence from the text, combined with what its site and section are like."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.common import cut, stored_model, with_results, words


def shapes(text: Column) -> Column:
    """The shapes of a text's words: letters become a or A and digits 0.

    They say how a text is written, in any language, and not what it is about.
    """
    plain = F.coalesce(text, F.lit(""))
    for pattern, letter in ((r"\p{Lu}{2,}", "AA"), (r"\p{Lu}", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{N}+", "0")):
        plain = F.regexp_replace(plain, pattern, letter)
    return words(plain)


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", max_rows: int = 10_000, buckets: int = 1 << 13):
    """Logistic regression on word shapes of labelled documents, at most ``max_rows`` picked by hash.

    The bound keeps the list of ids small enough to broadcast. Returns None
    if the documents don't hold both labels.
    """
    picked = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
              .where("_id is not null and label in (0, 1)").orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id")
            .select("label", shapes(F.col("_text")).alias("_shapes"))).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return stored_model(Pipeline(stages=[
            HashingTF(inputCol="_shapes", outputCol="_counts", numFeatures=buckets),
            Normalizer(inputCol="_counts", outputCol="_features", p=1.0),
            LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                               predictionCol="_prediction", regParam=0.001, maxIter=40)]).fit(rows))
    finally:
        rows.unpersist()


def log_odds(p: Column) -> Column:
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(held / (1 - held))


def prior_strength(groups: DataFrame, n: str, total: str, squares: str, parent_n: Column, parent_share: Column, most: float = 1e9) -> float:
    """How many documents the parent's share counts for in a group: the variance within groups over that between them.

    ``groups`` has a row per group with its number of documents and the sums
    of their evidence and its squares. Where groups differ no more than by
    chance, the parent's share counts for ``most`` documents.
    """
    size, mean = F.col(n), F.col(total) / F.col(n)
    r = groups.agg(F.sum(size).alias("docs"), F.count("*").alias("groups"), F.sum(size / parent_n).alias("parents"),
                   F.sum(F.col(squares) - size * mean * mean).alias("within"), F.sum(size * (mean - parent_share) ** 2).alias("between"),
                   F.sum(size * size / parent_n).alias("uneven")).first()
    if not r["docs"] or r["docs"] == r["groups"] or r["docs"] - r["uneven"] < 1e-6:
        return most
    within = max(0.0, r["within"] / (r["docs"] - r["groups"]))
    between = (r["between"] - (r["groups"] - r["parents"]) * within) / (r["docs"] - r["uneven"])
    return min(most, within / between) if between > 0 else most


def classify_quality(
    docs: DataFrame,
    model,
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document from its text, its site and its section of the site.

    A site's good share is its documents' mean evidence, drawn towards the
    global share as if by some more documents, and a section's towards its
    site's. How many is estimated from the spread between groups
    (:func:`prior_strength`). So small sites count for little and get the
    benefit of the others. The section's log odds over
    the global ones are added to those of the text.

    Adds evidence (the text alone), site_share, section_share, score and kept
    (score reaches ``threshold``) to the input's columns and replaces columns
    of these names. Null sites and sections are groups of their own; a null
    text is an empty one. Without a model every score is 0.5 and all is kept.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"),
                       F.struct(F.col(site_col).alias("site"), F.col(section_col).alias("section")).alias("_place"))
    if model is None:
        scored = rows.select("_row", "_place", F.lit(0.5).alias("_p"))
    else:
        scored = model.transform(rows.withColumn("_shapes", shapes(F.col("_text")))) \
            .select("_row", "_place", vector_to_array("_probability")[1].alias("_p"))
    sections = cut(scored.groupBy("_place").agg(F.sum("_p").alias("_sum"), F.count("*").alias("_n"), F.sum(F.col("_p") * F.col("_p")).alias("_squares")))
    sites = sections.groupBy(F.struct("_place.site").alias("_site")).agg(
        F.sum("_sum").alias("_site_sum"), F.sum("_n").alias("_site_n"), F.sum("_squares").alias("_site_squares"))
    total = sections.agg((F.sum("_sum") / F.sum("_n")).alias("share"), F.sum("_n").alias("n")).first()
    overall = F.lit(0.5 if total["share"] is None else float(total["share"]))
    site_strength = prior_strength(sites, "_site_n", "_site_sum", "_site_squares", F.lit(total["n"] or 1), overall)
    section_strength = prior_strength(sections.withColumn("_site", F.struct("_place.site")).join(sites, "_site"), "_n", "_sum", "_squares",
                                      F.col("_site_n"), F.col("_site_sum") / F.col("_site_n"))
    site = (F.col("_site_sum") + site_strength * overall) / (F.col("_site_n") + site_strength)
    section = (F.col("_sum") + section_strength * F.col("_site_share")) / (F.col("_n") + section_strength)
    shares = (sections.withColumn("_site", F.struct("_place.site")).join(sites, "_site")
              .withColumn("_site_share", site).withColumn("_section_share", section).select("_place", "_site_share", "_section_share"))
    score = 1 / (1 + F.exp(-(log_odds(F.col("_p")) + log_odds(F.col("_section_share")) - log_odds(overall))))
    return with_results("_row", scored.join(shares, "_place"), {
        "evidence": F.col("_p"), "site_share": F.col("_site_share"), "section_share": F.col("_section_share"),
        "score": score, "kept": score >= threshold})
