"""Mix sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.llm.common import with_results, word_count


def cycling_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources numbered from 1."""
    return F.pmod(position - 1, F.lit(3)) + 1


def source_targets(sources: DataFrame, weigh=cycling_weights, max_repeats: int = 3) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    Targets share the sum of all sizes by weight. None exceeds ``max_repeats``
    times its source's size; what such a source can't take is shared by the
    others by weight. With sources sorted by the share at which they reach
    their limit, each prefix of limited sources implies a share for the rest,
    and the right one is the largest of these.
    """
    everything = Window.partitionBy()
    weighed = sources.withColumn("weight", weigh(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    return (weighed.withColumn("_share", share)
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("_share").over(everything)))
            .drop("_share"))


def apportion(parties: DataFrame, group: list[str], key: str, votes: str, seats: str, name: str) -> DataFrame:
    """Sainte-Laguë seats: within each group, ``seats`` go to the highest quotients votes / (2 * seats held + 1).

    Rounded proportional shares come within a few seats of the result. The
    seats still missing (or too many) are settled by ranking only the next
    (or last) few quotients of each party; equal quotients go by ``key``.
    """
    all_of = Window.partitionBy(*group)
    start = (parties.withColumn("_part", F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(all_of)), F.lit(0.0)))
             .withColumn("_held", F.floor(F.col("_part") * F.col(seats) + 0.5).cast("long"))
             .withColumn("_short", F.when(F.sum(votes).over(all_of) > 0, F.col(seats) - F.sum("_held").over(all_of)).otherwise(0))
             .withColumn("_reach", F.ceil(F.col("_part") * (F.abs("_short") + F.count("*").over(all_of))).cast("long") + 1))
    step = F.explode(F.sequence(F.lit(1).cast("long"), F.when(F.col("_short") == 0, F.lit(1)).otherwise(F.col("_reach"))))
    seat = F.col("_held") + F.when(F.col("_short") > 0, F.col("_step")).otherwise(1 - F.col("_step"))
    quotient = F.when(seat >= 1, F.col(votes) / (2 * seat - 1))
    first = F.when(F.col("_short") > 0, -F.col("_quotient")).otherwise(F.col("_quotient"))
    ranked = (start.withColumn("_step", step).withColumn("_quotient", quotient)
              .withColumn("_rank", F.row_number().over(all_of.orderBy(first.asc_nulls_last(), F.col(key).asc_nulls_last(), "_step"))))
    moved = F.count_if(F.col("_rank") <= F.abs("_short")) * F.signum(F.col("_short").cast("double")).cast("long")
    return ranked.groupBy(*parties.columns, "_held", "_short").agg(moved.alias("_moved")) \
        .withColumn(name, F.col("_held") + F.col("_moved")).drop("_held", "_short", "_moved")


def block_quotas(shards: DataFrame, block_words: int, weigh=cycling_weights, max_repeats: int = 3) -> DataFrame:
    """How many blocks of ``block_words`` words a mix takes from each shard of each source.

    ``shards`` has (_source, _shard, _words), _source being a struct of source.
    Adds source_size, target and _quota. Sainte-Laguë apportionment first gives
    every source its blocks by target, and then every shard its part of them
    by the words it holds.
    """
    sources = source_targets(shards.groupBy("_source").agg(F.sum("_words").alias("source_size")).select("_source.source", "source_size"), weigh, max_repeats)
    blocks = F.floor(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(sources.withColumn("_blocks", blocks), [], "source", "target", "_blocks", "_seats").select(
        F.struct("source").alias("_source"), "source_size", "target", "_seats")
    return apportion(shards.join(sources, "_source"), ["_source"], "_shard", "_words", "_seats", "_quota").drop("_seats")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weigh=cycling_weights,
    max_repeats: int = 3,
    block_words: int = 8,
    shard_words: int = 1_000_000,
    slice_docs: int = 4096,
    seed: int = 31,
) -> DataFrame:
    """Say for every document how many of its words a mix with the target weights takes.

    Adds size (words), source_size, target (words wanted of its source) and
    taken (words taken, repeats counted) to the input's columns and replaces
    columns of these names.

    A source's documents lie end to end in seeded order and are cut into shards
    of about ``shard_words``, and these into blocks of ``block_words`` words.
    Each shard has an integer quota of blocks (:func:`block_quotas`). It gives
    all of its text as often as the quota holds it. The blocks that are left
    come one after the other from a seeded block on, past the end to the
    first, so that most documents are taken whole. Over all seeds, every word
    is taken equally often, however long its document is.

    To lay the documents out, a hash deals them over slices of about
    ``slice_docs``, of which a shard has one or more. So no source, however
    large, is put in order in one piece.

    A null source is a source of its own. Null and empty texts have size 0,
    and nothing is taken of them. Rows alike in id and text are
    interchangeable. An empty table gives no rows.
    """
    slices = max(1, -(-docs.count() // slice_docs))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(F.col(source_col).alias("source")).alias("_source"),
                       word_count(F.col(text_col)).alias("_size"), order.alias("_order"), F.pmod(order, F.lit(slices)).alias("_slice"))
    part, shard = ["_source", "_slice"], ["_source", "_shard"]
    before = F.coalesce(F.sum("_size").over(Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid_slices = rows.groupBy(*part).agg(F.sum("_size").alias("_size")).withColumn("_before", before) \
        .withColumn("_shard", F.floor(F.col("_before") / shard_words))
    quotas = block_quotas(laid_slices.groupBy(*shard).agg(F.sum("_size").alias("_words"), F.min("_before").alias("_begin")), block_words, weigh, max_repeats)

    words = F.greatest(F.col("_words"), F.lit(1))
    wanted = F.least(F.col("_quota") * block_words, F.col("_words") * max_repeats)
    first_block = F.pmod(F.xxhash64(F.lit(seed), *shard), F.ceil(words / block_words))
    places = laid_slices.join(quotas, shard).select(
        *part, "source_size", "target", words.alias("_words"), (F.col("_before") - F.col("_begin")).alias("_offset"),
        F.floor(wanted / words).alias("_rounds"), F.pmod(wanted, words).alias("_left"), (first_block * block_words).alias("_from"))

    line = Window.partitionBy(*part).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    laid = rows.withColumn("_start", F.coalesce(F.sum("_size").over(line), F.lit(0))).join(places, part)
    size, start, low = F.col("_size"), F.col("_offset") + F.col("_start"), F.col("_from")
    high = low + F.col("_left")
    within = lambda a, b: F.greatest(F.lit(0), F.least(start + size, b) - F.greatest(start, a))
    return with_results("_row", laid, {"size": size, "source_size": F.col("source_size"), "target": F.col("target"),
                                       "taken": F.col("_rounds") * size + within(low, high) + within(F.lit(0), high - F.col("_words"))})


def write_mix(mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 32) -> DataFrame:
    """The documents of a mix: each row as often as the mix takes it, in whole documents.

    A document taken in part is rounded up with the probability of that part,
    by a seeded hash. So long documents of small sources have their chance too.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.coalesce(F.try_divide(F.col("taken"), F.col("size")), F.lit(0.0)) + chance).cast("int")
    return (mixed.withColumn("_times", times).where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .drop("_copy", "_times", "size", "source_size", "target", "taken"))
