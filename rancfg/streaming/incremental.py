"""Incremental extract of the registry by change time.

Each run takes the rows changed after the last committed watermark and at or
before its own watermark, writes them, and only then records its watermark.
A run stopped before the record is made leaves the old watermark, so the
rerun selects and rewrites the same rows (its output folder is replaced).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WATERMARKS = "watermarks"
_RUNS = "runs"


def committed_watermark(spark: SparkSession, state: str) -> dt.datetime | None:
    """The newest committed watermark, or None before the first run."""
    try:
        marks = spark.read.parquet(f"{state.rstrip('/')}/{_WATERMARKS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return None
    return marks.agg(F.max("watermark")).first()[0]


def changes_between(
    registry: DataFrame, after: dt.datetime | None, upto: dt.datetime
) -> DataFrame:
    """Registry rows with ``after < co_modified <= upto`` (any, when ``after``
    is None); the range reaches the scan as a pushed filter."""
    cond = F.col("co_modified") <= F.lit(upto)
    if after is not None:
        cond = cond & (F.col("co_modified") > F.lit(after))
    return registry.where(cond)


def _label(upto: dt.datetime) -> str:
    return upto.strftime("%Y%m%dT%H%M%S%f")


def write_changes(
    spark: SparkSession, registry: DataFrame, state: str, upto: dt.datetime
) -> str:
    """First half of a run: write the rows changed after the committed
    watermark and at or before ``upto`` to this run's folder (replacing what
    an earlier, uncommitted attempt of the same run left there)."""
    after = committed_watermark(spark, state)
    out = f"{state.rstrip('/')}/{_RUNS}/upto={_label(upto)}"
    changes_between(registry, after, upto).write.mode("overwrite").parquet(out)
    return out


def commit_watermark(spark: SparkSession, state: str, upto: dt.datetime) -> None:
    """Second half of a run: record ``upto`` as the committed watermark."""
    (
        spark.createDataFrame([(upto, _label(upto))], "watermark timestamp, run string")
        .write.mode("append")
        .parquet(f"{state.rstrip('/')}/{_WATERMARKS}")
    )


def run_extract(
    spark: SparkSession, registry: DataFrame, state: str, upto: dt.datetime
) -> DataFrame:
    """One incremental run up to ``upto``: write the changed rows, then
    commit ``upto``. Returns the rows written by this run (read back)."""
    out = write_changes(spark, registry, state, upto)
    commit_watermark(spark, state, upto)
    return spark.read.parquet(out)


def committed_changes(spark: SparkSession, state: str) -> DataFrame:
    """The rows of every committed run. The output folder of a run that was
    stopped before its commit is never included, because the next run selects
    its rows again, whatever that run's own watermark is."""
    runs = spark.read.parquet(f"{state.rstrip('/')}/{_RUNS}")
    if committed_watermark(spark, state) is None:
        return runs.where(F.lit(False)).drop("upto")
    marks = spark.read.parquet(f"{state.rstrip('/')}/{_WATERMARKS}").select("run").distinct()
    return runs.join(marks, runs["upto"].cast("string") == marks["run"], "left_semi").drop("upto")
