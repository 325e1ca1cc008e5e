"""Settings that normally go together, and the cells that deviate.

Rules are learnt from the network itself. Cells are first counted by their
combination of settings, of which there are far fewer than cells, and all
further counting is done on combinations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.operators.graph import written


def _subsets(items: Column) -> Column:
    """All subsets of an array, each in the array's order."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, none, lambda done, x: F.concat(done, F.transform(done, lambda s: F.concat(s, F.array(x)))))


def setting_rules(cells: DataFrame, key: str = "obj_gid", support: float = 0.01, confidence: float = 0.98) -> DataFrame:
    """``(conditions, expected, matching, confidence, breakers)``: the rules
    that at least one cell breaks.

    A setting is a non-NULL value, written ``column=value``; every column but
    ``key`` counts. A rule says that cells with all ``conditions`` also have the
    ``expected`` setting of a further column. ``matching`` counts the cells
    that have the conditions and any value in that column. A rule holds if
    those are at least the share ``support`` of all rows, and at least
    ``confidence`` of them have the expected setting. A rule is left out if one
    with only some of its conditions holds as well. ``breakers`` are the keys
    of the matching cells without the expected setting, ascending.
    """
    names = [c.lower() for c in cells.columns if c != key]
    total = cells.count()
    rows = cells.select(F.col(key).alias("key"), *[F.concat(F.lit(f"{n}="), F.col(n).cast("string")).alias(n) for n in names])

    # A setting too rare for any rule stands as its column's name alone, which still counts as a value.
    counts = rows.select(F.explode(F.array_compact(F.array(*names))).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / (support * confidence) settings of each column are left.
    common = counts.where(F.col("n") >= support * confidence * total * (1 - 1e-9)).agg(F.collect_list("item").alias("common"))
    known = lambda c: F.when(F.array_contains("common", F.col(c)), F.col(c)).when(F.col(c).isNotNull(), F.lit(c))
    patterns = rows.crossJoin(F.broadcast(common)).select("key", F.array_sort(F.array_compact(F.array(*map(known, names)))).alias("items"))
    patterns = written(patterns.withColumn("pattern", F.xxhash64("items")))
    combined = written(patterns.groupBy("items").agg(F.count(F.lit(1)).alias("n")))

    # Every combination has at most one value a column, so at most 2 ** columns
    # of its subsets, and those that enough cells share are few.
    usable = F.filter("items", lambda x: x.contains("="))
    sets = combined.select("items", "n", F.explode(_subsets(usable)).alias("conditions")).where(F.size("conditions") > 0)
    often = sets.groupBy("conditions").agg(F.sum("n").alias("cells")).where(F.col("cells") / total >= support).select("conditions")
    column = lambda x: F.substring_index(x, "=", 1)
    others = F.filter("items", lambda x: ~F.exists("conditions", lambda c: column(c) == column(x)))
    outcomes = written(sets.join(often, "conditions").select("items", "n", "conditions", F.explode(others).alias("value")).withColumn("column", column(F.col("value"))))
    counted = outcomes.groupBy("conditions", "column", "value").agg(F.sum("n").alias("n"))
    matching = outcomes.groupBy("conditions", "column").agg(F.sum("n").alias("matching"))
    share = F.col("n") / F.col("matching")
    holding = written(
        counted.join(matching, ["conditions", "column"])
        .where((F.col("matching") / total >= support) & (share >= confidence) & F.col("value").contains("="))
        .select("conditions", "column", F.col("value").alias("expected"), "matching", share.alias("confidence"))
    )
    parts = holding.select("conditions", "expected", F.explode(_subsets(F.col("conditions"))).alias("part")).where("part != conditions")
    shorter = holding.select(F.col("conditions").alias("part"), "expected")
    implied = parts.join(shorter, ["part", "expected"]).select("conditions", "expected").distinct()
    rules = written(holding.where("confidence < 1").join(implied, ["conditions", "expected"], "left_anti"))

    breaking = outcomes.join(rules, ["conditions", "column"]).where("value != expected").select(F.xxhash64("items").alias("pattern"), "items", "conditions", "expected")
    breakers = patterns.join(breaking, ["pattern", "items"]).groupBy("conditions", "expected").agg(F.array_sort(F.collect_list("key")).alias("breakers"))
    return rules.join(breakers, ["conditions", "expected"]).select("conditions", "expected", "matching", "confidence", "breakers")
