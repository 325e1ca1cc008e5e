"""Spreading hot keys of a join over several tasks.

A join key that holds a large share of one side (the hub node owns a tenth
or more of all cells) sends all of that share to a single task. Here such
keys are split: each row of the large side gets a split number from a hash
of other columns, and each row of the small side with that key is copied once
per split, so the join runs on ``(key, split)``. Only hot keys are split,
each into as many parts as its size needs; all other keys keep one split and
are not copied. The list of hot keys holds at most ``total / rows_per_split``
entries, so it is sent to both sides, which then move only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = "_split"
SPLITS = "_splits"


def hot_keys(counts: DataFrame, key: str, count: str, rows_per_split: int) -> DataFrame:
    """``(key, _splits)`` for the keys whose ``count`` exceeds
    ``rows_per_split``, with the number of parts each should get."""
    return counts.where(F.col(count) > rows_per_split).select(
        key, F.ceil(F.col(count) / F.lit(rows_per_split)).cast("int").alias(SPLITS)
    )


def split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join of ``big`` and ``small`` on ``key`` (``how`` is ``"inner"`` or
    ``"left"``, ``big`` on the left) with the hot keys of ``big`` (from
    ``hot_keys``) spread over several tasks.

    ``spread_by`` names ``big`` columns whose hash picks a row's split. Every
    ``big`` row meets exactly the copies of its key's ``small`` rows made for
    its split, so the result rows are those of the plain join.
    """
    hot = F.broadcast(hot)
    b = big.join(hot, key, "left").withColumn(
        SPLIT,
        F.when(
            F.col(SPLITS).isNotNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col(SPLITS)).cast("int"),
        ).otherwise(F.lit(0)),
    ).drop(SPLITS)
    s = small.join(hot, key, "left").withColumn(
        SPLIT,
        F.explode(
            F.when(F.col(SPLITS).isNotNull(), F.sequence(F.lit(0), F.col(SPLITS) - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop(SPLITS)
    return b.join(s, [key, SPLIT], how).drop(SPLIT)
