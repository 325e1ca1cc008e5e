"""Ingesting legacy snapshot files as they land in a drop folder.

Files named ``<y-m-d>_<TAG>...`` (or folders of CSV parts with such a name)
are picked up by a file stream per technology. Each micro-batch converts its
rows exactly like the legacy import and adds them to the snapshot store, beside
saved and imported snapshots, under their date, file and batch. The stream's
checkpoint records which files were taken, and a replayed batch replaces its
own rows, so after any number of restarts every file's rows are in the store
exactly once. Files that the store holds from an import are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rancfg.functions.labels import TECH_TAGS
from rancfg.sources.snapshots import (
    BATCH_COL,
    DATE_COL,
    IMPORTED,
    SOURCE_COL,
    add_file_rows,
    dated_file_rows,
    file_rows,
    legacy_read_schema,
    snapshot_catalog,
)


def _ingest_batch(batch: DataFrame, batch_id: int, drop: str, store: str, tech: str) -> None:
    imported = file_rows(batch.sparkSession, store, tech).where(F.col(BATCH_COL) == IMPORTED)
    # The short list of files goes to the rows, not all rows of a file to one task.
    known = F.broadcast(imported.select(SOURCE_COL).distinct())
    rows = dated_file_rows(batch, drop, tech).join(known, SOURCE_COL, "left_anti")
    add_file_rows(rows, store, tech, str(batch_id))


def start_ingest(
    spark: SparkSession,
    drop: str,
    store: str,
    checkpoint: str,
    tech: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting ``tech`` files from ``drop`` into ``store``.

    Only names holding the technology tag are read; undated ones are
    ignored. ``checkpoint`` is this stream's own progress folder.
    """
    reader = (
        spark.readStream.schema(legacy_read_schema(tech))
        .option("header", "true")
        .option("escape", '"')
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.csv(f"{drop.rstrip('/')}/*{TECH_TAGS[tech]}*").withColumn(
        "_path", F.col("_metadata.file_path")
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: _ingest_batch(df, bid, drop, store, tech)
    ).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{tech}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_files(spark: SparkSession, store: str, drop: str | None = None) -> DataFrame:
    """``(file_name, tech, snapshot_date, rows)``: rows now in the snapshot
    store per source file. With the ``drop`` folder, its dated files of which
    the store has no rows, such as those with a header only, are listed with 0."""
    out = spark.createDataFrame([], "file_name string, tech string, snapshot_date date, rows bigint")
    for tech in TECH_TAGS:
        counts = file_rows(spark, store, tech).groupBy(SOURCE_COL, DATE_COL).agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(counts.select(F.col(SOURCE_COL).alias("file_name"), F.lit(tech).alias("tech"), DATE_COL, "rows"))
    if drop is None:
        return out
    listed = snapshot_catalog(spark, drop).where(F.col(DATE_COL).isNotNull())
    missing = listed.join(out, ["file_name", "tech"], "left_anti")
    return out.unionByName(missing.withColumn("rows", F.lit(0).cast("long")))
