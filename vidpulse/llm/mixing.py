"""Mixing sources: temperature weights, realised as blocks that each hold the whole mixture."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vidpulse.session import materialize

ROWS_PER_BUCKET = 4096
COMB = 16


def mixing_exponent(sources: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None) -> float:
    """The exponent ``a`` for source weights in proportion to ``tokens ** a``.

    1 keeps the sources' shares and 0 makes them equal.  Without a target it
    is the smallest exponent at which no source is read more than
    ``max_repeats`` times while the largest is read once.  With
    ``target_entropy`` it is the one whose weights have that entropy, in nats,
    or the nearest to it.  The interval is bisected by a comb of exponents at
    a time; each step is one aggregate over ``source, tokens``, and only its
    sums reach the driver.
    """
    largest = sources.agg(F.max("tokens")).first()[0]
    low, high = 0.0, 1.0
    if not largest:
        return high
    share = F.log(F.col("tokens") / float(largest))
    for _ in range(5):
        comb = [low + (high - low) * i / COMB for i in range(COMB + 1)]
        if target_entropy is None:
            most = sources.agg(*(F.max(F.exp((a - 1) * share)) for a in comb)).first()
            reached = [repeats <= max_repeats for repeats in most]
        else:
            sums = sources.agg(*(F.sum(F.exp(a * share)) for a in comb), *(F.sum(a * share * F.exp(a * share)) for a in comb)).first()
            reached = [math.log(total) - logs / total <= target_entropy for total, logs in zip(sums[:COMB + 1], sums[COMB + 1:])]
        at = reached.index(True) if any(reached) else COMB
        low, high = comb[max(0, at - 1)], comb[at]
    return high


#: A pseudo-random number for each different document.
KEY = ("doc_id", "source", "text")


def place_documents(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                    block_words: int = 1_000_000) -> DataFrame:
    """``_key, words, pass, block, place`` for each time a document is read.

    The largest source is read once and the others as often as their weights
    ask, so every document is read at least once.  A source's documents are
    permuted, read whole pass after pass, and cut where the budget of its last
    pass is spent.  A block takes the same part of each source's budget, and
    has an order of its own.
    """
    words = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")
    sized = materialize(docs.select("source", F.xxhash64(*KEY).alias("_key"), words.alias("words"))
                        .groupBy("source", "_key").agg(F.sum("words").alias("words")), "sizes")
    sources = materialize(sized.groupBy("source").agg(
        F.sum("words").alias("tokens"), F.ceil(F.count("*") / ROWS_PER_BUCKET).alias("buckets")), "sources")
    exponent = mixing_exponent(sources, max_repeats, target_entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    read = sources.withColumn("passes", F.greatest(F.exp((exponent - 1) * F.log(F.col("tokens") / float(largest))), F.lit(1.0)))
    budget = read.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 0
    blocks = max(1, math.ceil(budget / block_words))

    # A running sum over a whole source would be one task's work: sum up buckets, then add what lies before each.
    known = read.withColumnRenamed("source", "_source")
    dealt = (sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("bucket", F.pmod("_key", "buckets")))
    before = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "bucket").agg(F.sum("words").alias("words"))
              .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    earlier = W.partitionBy("source", "bucket").orderBy("_key").rowsBetween(W.unboundedPreceding, -1)
    offset = (F.col("start") + F.coalesce("earlier", F.lit(0))) / F.col("tokens")
    return (
        dealt.withColumn("earlier", F.sum("words").over(earlier))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("offset", offset)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("passes") - F.col("offset")) - 1, F.lit(0)).cast("int"))))
        .select("_key", "words", "pass",
                F.least(F.floor((F.col("pass") + F.col("offset")) / F.col("passes") * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
                F.xxhash64("_key", "pass", F.lit(1)).alias("place")))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, words, pass, block, place``: the order in which documents are read.

    Options are those of ``place_documents``.  A null source is a source of
    its own; texts without words count as one word.  Rows that are equal in
    id, source and text are placed together.  An empty table gives no rows.
    """
    placed = place_documents(docs, **options)
    return docs.select("doc_id", "source", F.xxhash64(*KEY).alias("_key")).join(placed, "_key").drop("_key")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of the mixture, each row as often as it is read; blocks lie whole in one file."""
    placed = place_documents(docs, **options).select("_key", "block", "place")
    read = docs.select(F.xxhash64(*KEY).alias("_key"), F.struct(*docs.columns).alias("row")).join(placed, "_key")
    return read.repartition("block").sortWithinPartitions("block", "place").select("row.*")
