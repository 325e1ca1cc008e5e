"""Mix sources to target weights with Sainte-Lague apportionment.

Every source gets a target number of words. The mix is made of equal blocks
of words; blocks go to the sources by the highest quotients
``target / (2 * blocks so far + 1)``, and each source's blocks are spread over
its shards in proportion to their size. In each shard the documents form one
stream in a seeded order, and the shard's blocks are taken from its start,
around again if the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rancfg.llm.storage import stored
from rancfg.llm.words import plain_words

WEIGHTS = (1.0, 2.0, 3.0)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn and share
    the total size by them. A target stops at ``most`` times its source's
    size; the excess is shared by weight among the others until none is above.

    Filling sources in the order of their limit per unit of weight finds that
    state directly: a source is full if its fair share of what the full ones
    before it leave is above its limit. The table has one small row per source,
    so its windows run in one task.
    """
    everything = Window.partitionBy(F.lit(1))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    ranked = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("ratio", F.col("limit") / F.col("weight"))
    before = everything.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / open_weight).withColumn("full", F.col("ratio") <= F.col("level"))
    final = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("ratio"))).over(everything)
    return level.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", final * F.col("weight"))).alias("target"),
    )


def apportion(targets: DataFrame, block: int) -> DataFrame:
    """Add ``blocks``: the source's share of all ``total / block`` blocks.

    With ``m`` sources, the divisors ``total / (N - m/2)`` and
    ``total / (N + m/2)`` enclose the one that hands out exactly N blocks, so
    all but about 2m blocks are settled by a division; only the quotients
    between the two are ranked. Equal quotients go to the earlier source.
    """
    everything = Window.partitionBy(F.lit(1))
    total, m = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    n = F.ceil(total / block)
    seats = lambda count: F.when(total > 0, F.floor(F.col("target") * F.greatest(count, F.lit(0.0)) / total + 0.5)).otherwise(F.lit(0))
    sure = targets.withColumn("n", n).withColumn("sure", seats(n - m / 2)).withColumn("up_to", seats(n + m / 2))
    sure = sure.withColumn("rest", F.col("n") - F.sum("sure").over(everything))
    contested = sure.where("up_to > sure").select("source", "target", "rest", F.explode(F.sequence("sure", F.col("up_to") - 1)).alias("k"))
    best = everything.orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), F.col("source").asc_nulls_last(), "k")
    won = contested.withColumn("place", F.row_number().over(best)).where("place <= rest").groupBy(F.col("source").alias("_s")).agg(F.count(F.lit(1)).alias("more"))
    return sure.join(won, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", "target", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("blocks")
    )


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: float = 3.0,
    block: int = 64,
    shard_words: int = 1_000_000,
    seed: int = 17,
    size: Column | None = None,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``size`` is the number
    of white-space separated words (NULL or empty text: 0, never taken).
    ``taken`` counts the words the mix takes from the document, repeats
    included, and is at most ``most`` times its size. Repeated rows are
    separate documents; a NULL source is a source of its own; a NULL id is
    kept. The same input and seed give the same mix, however it is partitioned.
    The columns ``carried`` are added to the result.
    """
    counted = F.size(plain_words(F.col("text"))).cast("long") if size is None else size
    sizes = stored(docs.select("doc_id", "source", counted.alias("size"), *carried), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = stored(apportion(source_targets(sources, weights, most), block), "quotas")

    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    keyed = sizes.join(quotas.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    keyed = keyed.withColumn("shard", F.pmod(key, F.ceil(F.col("source_size") / shard_words) + 1))
    shards = keyed.groupBy("source", "shard", "source_size", "blocks").agg(F.sum("size").alias("shard_size"))
    upto = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard"))
    part = lambda words: F.floor(F.col("blocks") * words / F.col("source_size") + 0.5)
    shards = shards.withColumn("upto", upto).select(
        F.col("source").alias("_s2"),
        F.col("shard").alias("_h"),
        "shard_size",
        F.least((part(F.col("upto")) - part(F.col("upto") - F.col("shard_size"))) * block, F.floor(F.col("shard_size") * most)).alias("quota"),
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = keyed.withColumn("start", start).join(shards, F.col("source").eqNullSafe(F.col("_s2")) & (F.col("shard") == F.col("_h")))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(F.lit(0))
    rest = F.col("quota") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), *carried)
