"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rancfg.session import checkpoint_dir


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: an executor lost later costs no recomputation, and
    Spark knows the size of what it reads when it picks a join. ``compression``
    names another codec than the session's, such as a denser one for texts.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as ``stored`` gives it, for a large table that is needed only
    inside the block: its files, written here, are removed at the end."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
