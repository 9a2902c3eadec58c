"""Mixing of sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equal size. Blocks go to sources, and each source's
blocks to its shards, by highest quotients, which gives whole quotas that add up. In
every shard the quota is a run of blocks that starts at a seeded place in a seeded
order of the documents. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, small_side, stored

WORDS = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds each source's ``target``: ``share`` of all sizes, split by weight.

    No target exceeds ``most`` times the source's own size; what is over is shared out
    again by weight. ``sources`` has one row per source with size and weight.
    """
    limit = F.col("size") * most
    total = F.sum("size").over(Window.partitionBy()) * share
    rows = sources.withColumn("limit", limit).withColumn("total", total)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    below, above = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    # A source is at its limit if all targets together still fit when the level is its own ratio.
    at_own_level = F.sum("limit").over(below) + F.col("limit") / F.col("weight") * F.coalesce(
        F.sum("weight").over(above), F.lit(0))
    rows = rows.withColumn("full", at_own_level <= F.col("total"))
    everyone = Window.partitionBy()
    level = ((F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everyone), F.lit(0.0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone))
    return (rows.withColumn("target", F.when(F.col("full"), F.col("limit"))
                            .otherwise(F.least("limit", F.col("weight") * level)).cast("double"))
            .drop("limit", "total", "full"))


def apportion(rows: DataFrame, votes: str, seats: Column, within: list[str], key: str, into: str) -> DataFrame:
    """Adds ``into``: whole seats by the highest quotients votes / (2k + 1) of each group.

    Only quotients near the cut are compared: a divisor method keeps each share within
    half a seat per member of its exact value, so the rest are won or lost for sure.
    Ties go to the lesser ``key``.
    """
    plain, group = rows.columns, Window.partitionBy(*within)
    rows = (rows.withColumn("__seats", seats.cast("long"))
            .withColumn("__all", F.sum(votes).over(group)).withColumn("__n", F.count("*").over(group))
            .withColumn("__exact", F.when(F.col("__all") > 0, F.col(votes) / F.col("__all")).otherwise(F.lit(0.0))))
    sure = F.greatest(F.lit(0), F.ceil(F.col("__exact") * (F.col("__seats") - F.col("__n") / 2) - 0.5) - 1)
    last = F.floor(F.col("__exact") * (F.col("__seats") + F.col("__n") / 2) + 0.5) + 1
    rows = rows.withColumn("__sure", sure.cast("long")).withColumn("__last", F.greatest(sure, last).cast("long"))
    rows = rows.withColumn("__left", F.col("__seats") - F.sum("__sure").over(group))
    quotients = rows.select("*", F.explode(F.sequence("__sure", "__last")).alias("__k"))
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(
        F.desc(F.col(votes) / (2 * F.col("__k") + 1)), F.col(key), F.col("__k")))
    won = F.when((F.col(votes) > 0) & (rank <= F.col("__left")), 1).otherwise(0)
    return (quotients.withColumn("__won", won).groupBy(*plain)
            .agg((F.first("__sure") + F.sum("__won")).alias(into)))


def mix_sources(docs: DataFrame, weights, share: float = 1.5, most: float = 2.0, block: int = 64,
                shard_docs: int = 512, seed: int = 17) -> DataFrame:
    """All rows of ``docs`` with how much of each the mix takes.

    ``weights`` maps a DataFrame of distinct sources to (source, weight). Added columns:
    ``size`` (words), ``source_size``, ``target`` (the source's), ``taken`` (words,
    repeats counted), ``passes`` (whole copies) and ``extra_from``/``extra_words``: a run
    of words taken once more, which goes on at the text's start when it passes the end.
    A null text has size 0 and a null source is a source of its own. No document gives
    more than ``most`` times its size. Existing columns of these names are replaced.
    The same rows and seed give the same mix, however they are partitioned; repeated
    rows may swap their shares.
    """
    added = ["size", "source_size", "target", "taken", "passes", "extra_from", "extra_words"]
    docs = docs.drop(*added)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    fine = max(1, -(-docs.count() // shard_docs))
    sized = docs.withColumn("size", size).withColumn("__place", place).withColumn(
        "__fine", F.pmod("__place", F.lit(fine)))

    cells = stored(sized.groupBy("source", "__fine").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "cells")
    sources = cells.groupBy("source").agg(F.sum("size").alias("size"), F.sum("n").alias("n"))
    sources = capped_targets(sources.join(weights(sources.select("source")).withColumnRenamed("source", "__s"),
                                          F.col("source").eqNullSafe(F.col("__s"))).drop("__s"), share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    sources = apportion(sources, "target", blocks, [], "source", "blocks")
    sources = stored(sources.select(
        F.col("source").alias("__source"), F.col("size").alias("source_size"), "target", "blocks",
        F.greatest(F.lit(1), F.ceil(F.col("n") / shard_docs)).cast("long").alias("__shards")), "sources")

    of_source = F.col("source").eqNullSafe(F.col("__source"))
    shard = F.floor(F.col("__fine") * F.col("__shards") / fine).cast("long")
    shards = (cells.join(small_side(sources), of_source).withColumn("__shard", shard)
              .groupBy("__source", "__shard", "blocks").agg(F.sum("size").alias("shard_size")))
    quotas = apportion(shards, "shard_size", F.col("blocks"), ["__source"], "__shard", "quota")
    quotas = small_side(stored(quotas.select(F.col("__source").alias("__s"), F.col("__shard").alias("__h"),
                                             "shard_size", "quota"), "quotas"))

    rows = (sized.join(small_side(sources), of_source).withColumn("__shard", shard)
            .join(quotas, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__shard") == F.col("__h"))))
    order = Window.partitionBy("source", "__shard").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__stop", F.sum("size").over(order)).withColumn("__start", F.col("__stop") - F.col("size"))
    words = F.least(F.col("quota") * block, F.floor(F.col("shard_size") * most))
    rows = (rows.withColumn("passes", F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0))
            .withColumn("__run", words - F.col("passes") * F.col("shard_size"))
            .withColumn("__first", block * F.pmod(F.xxhash64(F.lit(seed), "source", "__shard"),
                                                  F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block)))))
    # The run covers [first, first + run) and, past the shard's end, goes on at its start.
    covered = lambda start, stop: F.greatest(F.lit(0), F.least("__stop", stop) - F.greatest("__start", start))
    end = F.col("__first") + F.col("__run")
    straight, wrapped = covered(F.col("__first"), end), covered(F.lit(0), end - F.col("shard_size"))
    rows = (rows.withColumn("extra_words", (straight + wrapped).cast("long"))
            .withColumn("extra_from", F.when(straight > 0, F.greatest(F.lit(0), F.col("__first") - F.col("__start")))
                        .otherwise(0).cast("long"))
            .withColumn("passes", F.col("passes").cast("long"))
            .withColumn("taken", F.col("passes") * F.col("size") + F.col("extra_words")))
    return rows.select(*docs.columns, *added)


def cycled_weights(*cycle: int):
    """Weights that repeat over the sources in code-point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
                              .alias("weight"))

    return weigh


def run_source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(read_texts(spark, location, "documents"), cycled_weights(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "passes")
