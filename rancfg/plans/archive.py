"""Reports and history from archived dump lines, without the source database.

An archive holds the text lines of many old dump files in one table, each line
with the name of its file. The date of a dump is the leading year-month-day of
that name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancfg.functions.columns import snapshot_date, sorted_set_with_null
from rancfg.plans.entry import site_reports
from rancfg.sources.schemas import LTE_INVENTORY
from rancfg.sources.snapshots import CELL_TABLES, DATE_COL, TECH_TAGS, pick_date, pick_latest

INTEGERS = (T.IntegerType, T.LongType)


def dump_files(lines: DataFrame, tech: str) -> DataFrame:
    """``(tech, file_name, snapshot_date)`` of the archive's dated ``tech`` files."""
    files = lines.where(F.col("file_name").contains(TECH_TAGS[tech])).select("file_name").distinct()
    dated = files.select(F.lit(tech).alias("tech"), "file_name", snapshot_date("file_name").alias(DATE_COL))
    return dated.where(F.col(DATE_COL).isNotNull())


def _text(field: T.StructField) -> Column:
    """A line's value as text: empty is NULL, and whole numbers of integer
    columns lose a trailing ``.0``."""
    value = F.nullif(F.col(field.name), F.lit(""))
    if isinstance(field.dataType, INTEGERS):
        value = F.regexp_replace(value, r"\A(-?[0-9]+)\.0+\z", "$1")
    return value.alias(field.name)


def archived_cells(lines: DataFrame, tech: str, date: dt.date | str | None = None) -> DataFrame:
    """The cell table of one archived dump: the newest, or that of ``date``. Of
    several files of one date the smallest name is taken; without a file there
    are no rows. Text that is no integer is NULL in integer columns."""
    files = dump_files(lines, tech)
    chosen = pick_latest(files) if date is None else pick_date(files, date)
    fields = CELL_TABLES[tech].fields
    rows = lines.join(chosen.select("file_name"), "file_name", "left_semi").select(*[_text(f) for f in fields])
    whole = {f.name: F.when(F.col(f.name).rlike(r"\A-?[0-9]+\z"), F.col(f.name).try_cast(f.dataType)) for f in fields if isinstance(f.dataType, INTEGERS)}
    return rows.withColumns(whole)


def archived_site_reports(lte_lines: DataFrame, umts_lines: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """``(report, header, fields)``: the lines of the three site reports over
    the newest archived dumps, or those of ``date``. LTE and 3G pick their
    files independently."""
    made = site_reports(archived_cells(lte_lines, "LTE", date), archived_cells(umts_lines, "3G", date))
    out = None
    for name, report in made.items():
        report = report.drop("tech_rank")
        header = F.array(*[F.lit(c) for c in report.columns])
        fields = F.array(*[F.col(f"`{c}`").cast("string") for c in report.columns])
        part = report.select(F.lit(name).alias("report"), header.alias("header"), fields.alias("fields"))
        out = part if out is None else out.unionByName(part)
    return out


def cell_setting_history(lines: DataFrame) -> DataFrame:
    """``(CELLID, setting, first_date, last_date, values, is_current)``: the
    longest runs of successive dumps in which a cell's setting held the same
    set of values.

    Lines are shuffled once, by cell; every later step finds them in place. The
    list of dumps has one entry per date.
    """
    names = [f.name for f in LTE_INVENTORY.fields if f.name != "CELLID"]
    one = dump_files(lines, "LTE").groupBy(DATE_COL).agg(F.min("file_name").alias("file_name"))
    listed = one.agg(F.array_sort(F.collect_list(F.struct(DATE_COL, "file_name"))).alias("d"))
    dumps = listed.select((F.size("d") - 1).alias("newest"), F.posexplode("d").alias("seq", "dump")).select("newest", "seq", "dump.*")
    cells = lines.where("cellid != ''").select("file_name", *[_text(f) for f in LTE_INVENTORY.fields])
    placed = cells.join(dumps, "file_name").repartition("CELLID")
    sets = placed.groupBy("CELLID", "seq", DATE_COL, "newest").agg(*[sorted_set_with_null(c).alias(c) for c in names])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("setting"), F.col(c).alias("values")) for c in names]))
    long = sets.select("CELLID", "seq", DATE_COL, "newest", pairs.alias("p")).select("CELLID", "seq", DATE_COL, "newest", "p.*")
    w = Window.partitionBy("CELLID", "setting").orderBy("seq")
    goes_on = (F.lag("seq").over(w) == F.col("seq") - 1) & F.lag("values").over(w).eqNullSafe(F.col("values"))
    runs = long.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(w))
    return runs.groupBy("CELLID", "setting", "run").agg(
        F.min(DATE_COL).alias("first_date"),
        F.max(DATE_COL).alias("last_date"),
        F.first("values").alias("values"),
        (F.max("seq") == F.max("newest")).alias("is_current"),
    ).drop("run")
