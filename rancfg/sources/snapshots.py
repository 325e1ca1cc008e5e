"""Dated snapshots of the cell tables, and the older flat snapshot files.

The snapshot store keeps one dataset per technology, ``<store>/<tech>``
(``tech`` is ``LTE`` or ``3G``), partitioned by ``snapshot_date``, then by
where the rows come from: ``source_file`` (``saved`` for a job's own save) and
the ``batch`` that brought them. A save replaces only what was saved for its
date; its new files appear at commit, so a stopped save leaves no saved rows
for that date, never a mix; run it again. Rows taken from files stay beside it.
Readers select a date by partition filter, which prunes the scan to it.

Legacy snapshots are flat files named ``<y-m-d>_<TAG>.csv`` (``TAG`` is
``LTE_CFG_QUERRY`` or ``3G_CFG_QUERRY``), with a header and an unnamed
leading row-index column. An entry may also be a folder of that name
holding CSV part files, as Spark writes one. They are listed, picked and
imported here.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rancfg.functions.columns import snapshot_date as date_from_name
from rancfg.functions.columns import value_set
from rancfg.functions.labels import TECH_TAGS
from rancfg.sources.schemas import CELL_TABLES

DATE_COL = "snapshot_date"
SOURCE_COL = "source_file"
BATCH_COL = "batch"
SAVED = "saved"
IMPORTED = "import"

# Default floor of "latest": only snapshots dated strictly after it count.
LATEST_FLOOR = dt.date(2018, 1, 1)

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def store_schema(tech: str) -> T.StructType:
    """The stored columns of a technology's cell table plus the date."""
    return T.StructType(CELL_TABLES[tech].fields + [T.StructField(DATE_COL, T.DateType(), True)])


def write_snapshot(
    df: DataFrame, store: str, tech: str, date: dt.date | str, fmt: str = "parquet"
) -> str:
    """Save a cell table as the ``tech`` snapshot of ``date``.

    Only the rows saved for that date are replaced, also by an empty table;
    rows taken from files, other dates and the other technology are untouched.
    No row index is written and key columns stay text. Returns the
    technology's dataset path.
    """
    path = f"{store.rstrip('/')}/{tech}"
    cols = CELL_TABLES[tech].fieldNames()
    writer = (
        df.select(*cols)
        .write.mode("overwrite")
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.options(**_CSV_WRITE)
    writer.save(f"{path}/{DATE_COL}={date}/{SOURCE_COL}={SAVED}/{BATCH_COL}={SAVED}")
    return path


def add_file_rows(rows: DataFrame, store: str, tech: str, batch: str) -> None:
    """Store ``rows`` of snapshot files, which name their ``snapshot_date`` and
    ``source_file``, as brought by ``batch``. Doing it again replaces them."""
    (
        rows.select(*CELL_TABLES[tech].fieldNames(), DATE_COL, SOURCE_COL, F.lit(batch).alias(BATCH_COL))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COL, SOURCE_COL, BATCH_COL)
        .parquet(f"{store.rstrip('/')}/{tech}")
    )


def file_rows(spark: SparkSession, store: str, tech: str) -> DataFrame:
    """The stored rows that came from files, with ``snapshot_date``,
    ``source_file`` and ``batch``."""
    return _stored_rows(spark, store, tech, "parquet").where(F.col(BATCH_COL) != SAVED)


def _stored_rows(spark: SparkSession, store: str, tech: str, fmt: str) -> DataFrame:
    schema = store_schema(tech).add(SOURCE_COL, "string").add(BATCH_COL, "string")
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    try:
        return reader.load(f"{store.rstrip('/')}/{tech}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_snapshots(
    spark: SparkSession, store: str, tech: str, fmt: str = "parquet"
) -> DataFrame:
    """All stored snapshots of ``tech``, saved, imported or ingested, with
    their ``snapshot_date``; an empty frame with the schema when nothing was
    stored yet."""
    return _stored_rows(spark, store, tech, fmt).select(*store_schema(tech).fieldNames())


def select_snapshot(snapshots: DataFrame, date: dt.date | str) -> DataFrame:
    """The rows saved for one date (pruned to that partition), without the
    date column; no rows when that date was never saved."""
    return snapshots.where(F.col(DATE_COL) == _as_date(date)).drop(DATE_COL)


def latest_snapshot(snapshots: DataFrame, after: dt.date | str = LATEST_FLOOR) -> DataFrame:
    """The rows of the newest snapshot dated strictly after ``after``.

    The newest date is one aggregate row, joined back as a broadcast semi
    join, which lets Spark prune the scan to that partition.
    """
    dated = snapshots.where(F.col(DATE_COL) > _as_date(after))
    newest = dated.agg(F.max(DATE_COL).alias("_newest"))
    return dated.join(
        F.broadcast(newest), dated[DATE_COL] == newest["_newest"], "left_semi"
    )


def history_counts(snapshots_by_tech: dict[str, DataFrame]) -> DataFrame:
    """``(tech, snapshot_date, rows, sites)`` per saved snapshot."""
    parts = [
        df.groupBy(DATE_COL)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Site").alias("sites"))
        .select(F.lit(tech).alias("tech"), DATE_COL, "rows", "sites")
        for tech, df in snapshots_by_tech.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_cells(snapshots: DataFrame, d1: dt.date | str, d2: dt.date | str) -> DataFrame:
    """LTE cells added, removed or changed between two snapshot dates.

    Each snapshot's rows are grouped by CELLID. A cell is ``changed`` when
    its sets of distinct rows differ; ``changed_columns`` then names, sorted,
    the columns whose sets of distinct values (NULL counted) differ. Repeats
    of an identical row are no change. One aggregation keyed by CELLID over
    both dates together; a cell's group holds only its few rows, and the values
    of each column are taken from them afterwards.
    """
    cols = [c for c in CELL_TABLES["LTE"].fieldNames() if c != "CELLID"]
    rows = snapshots.where(F.col(DATE_COL).isin(_as_date(d1), _as_date(d2))).where(F.col("CELLID").isNotNull())
    first = F.col(DATE_COL) == _as_date(d1)
    g = rows.groupBy("CELLID").agg(
        F.collect_set(F.when(first, F.struct(*cols))).alias("_old"),
        F.collect_set(F.when(~first, F.struct(*cols))).alias("_new"),
    )
    differs = [F.when(value_set(F.col("_old")[c]) != value_set(F.col("_new")[c]), F.lit(c)) for c in sorted(cols)]
    change = (
        F.when(F.size("_old") == 0, F.lit("added"))
        .when(F.size("_new") == 0, F.lit("removed"))
        .when(F.array_sort("_old") != F.array_sort("_new"), F.lit("changed"))
    )
    changed_cols = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(
        F.array().cast("array<string>")
    )
    return g.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "CELLID", "change", changed_cols.alias("changed_columns")
    )


# Legacy flat files ---------------------------------------------------------


def _strip_scheme(c: Column) -> Column:
    return F.regexp_replace(c, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def _plain_root(folder: str) -> str:
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    return re.sub(r"/+", "/", root)


def _entry_name(path: Column, folder: str) -> Column:
    """Name of the top-level entry of ``folder`` that holds the file."""
    root = _plain_root(folder)
    rel = F.substring(F.regexp_replace(_strip_scheme(path), "/+", "/"), len(root) + 2, 1 << 30)
    return F.substring_index(rel, "/", 1)


def _tag_rows(names: DataFrame) -> DataFrame:
    """``(file_name, tech, snapshot_date)`` for each technology tag a name holds."""
    tags = F.array(
        *[F.when(F.col("file_name").contains(tag), F.lit(tech)) for tech, tag in TECH_TAGS.items()]
    )
    return names.select(
        "file_name", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("tech")
    ).select("file_name", "tech", date_from_name("file_name").alias(DATE_COL))


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, tech, snapshot_date)`` per legacy snapshot entry of a
    folder whose name holds a technology tag (case-sensitive); the date comes
    from a leading year-month-day and is NULL when there is none.

    Only names are read. Empty files are listed too; hidden entries
    (``_``/``.``) are not, as Spark never reads them.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    paths = spark.createDataFrame([(unquote(p),) for p in found.inputFiles()], "path string")
    return _tag_rows(paths.select(_entry_name(F.col("path"), folder).alias("file_name")).distinct())


def legacy_read_schema(tech: str) -> T.StructType:
    """All-text schema of a legacy file: the index column, then the table."""
    return T.StructType(
        [T.StructField("_index", T.StringType(), True)]
        + [T.StructField(f.name, T.StringType(), True) for f in CELL_TABLES[tech].fields]
    )


def _typed_cols(tech: str) -> list[Column]:
    """Legacy text columns cast to the cell-table types.

    Integer columns may hold ``'430.0'`` (an integer column with NULLs as
    pandas writes it), so numbers pass through a decimal first. Text columns,
    keys included, stay text, so ``'0123456'`` keeps its zero.
    """
    cols = []
    for f in CELL_TABLES[tech].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            c = c.try_cast("decimal(38,6)").cast(f.dataType)
        cols.append(c.alias(f.name))
    return cols


def typed_legacy(rows: DataFrame, tech: str) -> DataFrame:
    """Legacy text rows with their columns cast to the cell-table types."""
    return rows.select(*_typed_cols(tech))


def read_legacy_files(
    spark: SparkSession,
    folder: str,
    tech: str,
    multiline: bool = False,
    entry: str | None = None,
) -> DataFrame:
    """Raw text rows of the ``tech`` entries of a legacy folder, or of the one
    named ``entry``, with ``_path`` (the file's path).

    Only entries whose name holds the technology tag are listed and read (a
    path pattern), so the other technology's files and unrelated files are
    never parsed. ``multiline`` allows quoted line breaks inside fields; it
    makes each file one unsplittable read, so it is off by default.
    """
    name = f"*{TECH_TAGS[tech]}*" if entry is None else re.sub(r"([\\\[\]{}*?])", r"\\\1", entry)
    pattern = f"{folder.rstrip('/')}/{name}"
    reader = (
        spark.read.schema(legacy_read_schema(tech))
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
    )
    try:
        rows = reader.csv(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        rows = spark.createDataFrame([], legacy_read_schema(tech))
        return rows.withColumn("_path", F.lit(None).cast("string"))
    return rows.withColumn("_path", F.col("_metadata.file_path"))


def dated_file_rows(rows: DataFrame, folder: str, tech: str) -> DataFrame:
    """Typed rows of the dated ``tech`` files among ``rows``, text rows with
    their ``_path`` below ``folder``; adds ``snapshot_date`` and
    ``source_file``. The index column is dropped, undated files are skipped."""
    named = rows.withColumn(SOURCE_COL, _entry_name(F.col("_path"), folder))
    dated = named.withColumn(DATE_COL, date_from_name(SOURCE_COL)).where(
        F.col(DATE_COL).isNotNull() & F.col(SOURCE_COL).contains(TECH_TAGS[tech])
    )
    return dated.select(DATE_COL, *_typed_cols(tech), SOURCE_COL)


def legacy_snapshot_import(
    spark: SparkSession, folder: str, tech: str = "LTE", multiline: bool = False
) -> DataFrame:
    """Typed rows of every dated legacy ``tech`` file in ``folder``, with the
    date from the file's name; the index column is dropped and undated files
    are skipped."""
    return dated_file_rows(read_legacy_files(spark, folder, tech, multiline), folder, tech).drop(SOURCE_COL)


def import_legacy_snapshots(
    spark: SparkSession, folder: str, store: str, tech: str = "LTE", multiline: bool = False
) -> DataFrame:
    """Add the dated legacy ``tech`` files of ``folder`` to the snapshot store
    under their dates and return the store's rows of those dates. The store
    knows its rows by file, so all rows of a new file are added, also those
    that equal saved ones, and a file that it already holds is left out.

    There are few files and dates, each with very many rows, so their lists are
    sent to the rows: shuffled by file or date, one task would get a whole dump."""
    rows = dated_file_rows(read_legacy_files(spark, folder, tech, multiline), folder, tech)
    held = file_rows(spark, store, tech).select(SOURCE_COL).distinct()
    add_file_rows(rows.join(F.broadcast(held), SOURCE_COL, "left_anti"), store, tech, IMPORTED)
    stored = read_snapshots(spark, store, tech)
    return stored.join(F.broadcast(rows.select(DATE_COL).distinct()), DATE_COL, "left_semi")


def pick_latest(catalog: DataFrame, after: dt.date | str = LATEST_FLOOR) -> DataFrame:
    """Per technology, the catalog entry with the newest date after ``after``;
    among equal dates the smallest file name. Undated entries are skipped."""
    dated = catalog.where(F.col(DATE_COL) > _as_date(after))
    best = dated.groupBy("tech").agg(
        F.min(F.struct((-F.unix_date(DATE_COL)).alias("k"), "file_name", DATE_COL)).alias("b")
    )
    return best.select("tech", F.col("b")[DATE_COL].alias(DATE_COL), F.col("b.file_name").alias("file_name"))


def pick_date(catalog: DataFrame, date: dt.date | str) -> DataFrame:
    """Per technology, the entry dated ``date`` with the smallest file name."""
    on_date = catalog.where(F.col(DATE_COL) == _as_date(date))
    return on_date.groupBy("tech", DATE_COL).agg(F.min("file_name").alias("file_name"))


def load_picked(
    spark: SparkSession, folder: str, picked: DataFrame, tech: str, multiline: bool = False
) -> DataFrame:
    """Typed rows of the picked entry of ``tech`` (from ``pick_latest`` or
    ``pick_date``), with ``file_name`` and ``snapshot_date``.

    The pick is one row per technology, and only the entry it names is read;
    without a pick there are no rows.
    """
    choice = picked.where(F.col("tech") == tech).first()
    if choice is None:
        return spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType())] + [T.StructField(DATE_COL, T.DateType())] + CELL_TABLES[tech].fields))
    rows = read_legacy_files(spark, folder, tech, multiline, choice["file_name"])
    named = (F.lit(choice["file_name"]).alias("file_name"), F.lit(choice[DATE_COL]).alias(DATE_COL))
    return rows.select(*named, *_typed_cols(tech))


def snapshot_latest(
    spark: SparkSession, folder: str, after: dt.date | str = LATEST_FLOOR, multiline: bool = False
) -> DataFrame:
    """``(tech, snapshot_date, file_name, rows)``: the newest legacy snapshot
    of each technology after the floor, with its number of data rows."""
    picked = pick_latest(snapshot_catalog(spark, folder), after)
    counts = []
    for tech in TECH_TAGS:
        rows = load_picked(spark, folder, picked, tech, multiline)
        counts.append(rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(tech).alias("tech"), "file_name", "rows"))
    n = counts[0].unionByName(counts[1])
    out = picked.join(n, ["tech", "file_name"], "left")
    return out.select(
        "tech", DATE_COL, "file_name", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )
