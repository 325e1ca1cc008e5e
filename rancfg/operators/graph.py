"""Walking the registry's parent links over any number of levels.

The registry is a forest given as (object id, parent id) pairs. Both walks
here are iterative DataFrame joins, one round per step, with the state
written to the session's checkpoint folder after every round so the plan
stays short and a lost executor only repeats the current round. A round
joins a (shrinking) frontier to a table keyed by object id; a parent with very
many children makes that join skewed on one side only, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """``df``, computed once into the session's checkpoint folder, from which
    it is read from then on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_paths(registry: DataFrame) -> DataFrame:
    """``(co_gid, depth, root_gid, status)`` for every registry object.

    Following parent links from the object: ``'root'`` when the chain ends
    at an object without a parent (``root_gid`` is that object and ``depth``
    the steps to it), ``'broken'`` when it reaches a parent id that no object
    has (``root_gid`` is the last existing object), ``'cycle'`` when it never
    ends (``depth`` and ``root_gid`` NULL).

    Pointer jumping: every unresolved object keeps a pointer some steps up
    its chain, and each round replaces the pointer by the pointer's own
    pointer, adding their step counts, so a chain of length L resolves in
    about log2(L) rounds. Objects whose parent has no parent of its own are
    resolved from the start, so no pointer that is still followed ever names a
    root, under which most objects meet. A round that resolves nothing proves that every
    object still unresolved sits on or above a cycle.
    """
    nodes = registry.select("co_gid", "co_parent_gid")
    ids = registry.select(F.col("co_gid").alias("_pid"), F.col("co_parent_gid").isNull().alias("_top"))
    linked = nodes.join(ids, nodes["co_parent_gid"] == ids["_pid"], "left")
    state = linked.select(
        "co_gid",
        F.when(F.col("_pid").isNotNull(), F.col("co_parent_gid"))
        .otherwise(F.col("co_gid"))
        .alias("ptr"),
        F.when(F.col("_pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(F.col("co_parent_gid").isNull() | F.col("_top"), F.lit("root"))
        .when(F.col("_pid").isNull(), F.lit("broken"))
        .alias("status"),
    )
    state = written(state)
    unresolved = state.where(F.col("status").isNull()).count()
    while unresolved:
        look = state.select(
            F.col("co_gid").alias("_y"),
            F.col("ptr").alias("_yptr"),
            F.col("dist").alias("_ydist"),
            F.col("status").alias("_ystatus"),
        )
        open_ = state.where(F.col("status").isNull())
        done = state.where(F.col("status").isNotNull())
        stepped = open_.join(look, open_["ptr"] == look["_y"]).select(
            "co_gid",
            F.col("_yptr").alias("ptr"),
            (F.col("dist") + F.col("_ydist")).alias("dist"),
            F.col("_ystatus").alias("status"),
        )
        state = written(done.unionByName(stepped))
        left = state.where(F.col("status").isNull()).count()
        if left == unresolved:
            break
        unresolved = left
    return state.select(
        "co_gid",
        F.when(F.col("status").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("status").isNotNull(), F.col("ptr")).alias("root_gid"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
    )


def descendant_pairs(registry: DataFrame, tops: DataFrame) -> DataFrame:
    """``(top_gid, co_gid)``: every registry object whose parent chain reaches
    one of ``tops`` (a frame with ``co_gid``), the top itself excluded.

    Expands one level per round from all tops at once: the frontier's
    objects are joined to the registry rows naming them as parent. Object
    ids are unique, so every pair is produced once. An object below a top
    cannot sit on a cycle unless the top does, and then the walk stops when
    it comes back to the top, which is never paired with itself. Work per
    round is proportional to the frontier; the number of rounds is the depth
    of the deepest subtree.
    """
    edges = written(
        registry.where(F.col("co_parent_gid").isNotNull()).select(
            F.col("co_parent_gid").alias("_parent"), F.col("co_gid").alias("_child")
        )
    )
    frontier = tops.select(F.col("co_gid").alias("top_gid"), F.col("co_gid").alias("co_gid"))
    levels = []
    while True:
        step = written(
            frontier.join(edges, frontier["co_gid"] == edges["_parent"])
            .select("top_gid", F.col("_child").alias("co_gid"))
            .where(F.col("top_gid") != F.col("co_gid"))
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    if not levels:
        return tops.sparkSession.createDataFrame([], "top_gid bigint, co_gid bigint")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def descendant_counts(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(gid, distance, n)``: how many objects lie so many parent links below
    each object, and ``(gid,)``: the objects on a cycle, whose counts don't end.

    Counts move up one link a round. An object has one parent, so a round joins
    on a unique key, and the sums by parent are combined before they are
    shuffled; a parent with very many children is no burden. Fewer objects take
    part from round to round, until none is left or only cycles are.
    """
    links = written(registry.where(F.col("co_parent_gid").isNotNull()).select("co_gid", "co_parent_gid"))
    level = written(links.groupBy(F.col("co_parent_gid").alias("gid")).agg(F.count(F.lit(1)).alias("n")))
    found, distance, objects = level.withColumn("distance", F.lit(1)), 1, level.count()
    while objects:
        distance += 1
        moved = level.join(links, level["gid"] == links["co_gid"]).groupBy(F.col("co_parent_gid").alias("gid"))
        level = written(moved.agg(F.sum("n").alias("n")))
        left = level.count()
        if left == objects:  # in a tree, at least the roots drop out
            break
        found, objects = found.unionByName(level.withColumn("distance", F.lit(distance))), left
    return found, level.select("gid")


def subtree_sizes(registry: DataFrame, tops: DataFrame) -> DataFrame:
    """``(co_gid, descendants, by_direct)`` per object of ``tops``: objects
    reaching it through any number of parent links, and direct children."""
    counts, cyclic = descendant_counts(registry)
    sums = counts.groupBy(F.col("gid").alias("co_gid")).agg(
        F.sum("n").alias("descendants"), F.sum(F.when(F.col("distance") == 1, F.col("n"))).alias("by_direct")
    )
    out = tops.select("co_gid").join(sums, "co_gid", "left")
    turning = written(tops.select("co_gid").join(cyclic, tops["co_gid"] == cyclic["gid"], "left_semi"))
    if not turning.isEmpty():
        below = descendant_pairs(registry, turning).groupBy("top_gid").agg(F.count(F.lit(1)).alias("_walked"))
        out = out.join(below, out["co_gid"] == below["top_gid"], "left").withColumn("descendants", F.coalesce("_walked", "descendants"))
    zero = F.lit(0).cast("bigint")
    return out.select("co_gid", F.coalesce("descendants", zero).alias("descendants"), F.coalesce("by_direct", zero).alias("by_direct"))
