"""Snapshot store round trips and legacy snapshot files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import golden_rows, make_tables
from rancfg.plans import inventory, reports, umts
from rancfg.sources import snapshots as snap

D1, D2 = dt.date(2026, 3, 5), dt.date(2026, 3, 9)


@pytest.fixture(scope="module")
def cells(spark):
    t = make_tables(spark, golden_rows())
    return inventory.lte_inventory(t), umts.umts_cells(t)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_write_read_round_trip(spark, cells):
    lte, u3g = cells
    store = tempfile.mkdtemp(prefix="store-")
    snap.write_snapshot(lte, store, "LTE", D1)
    snap.write_snapshot(u3g, store, "3G", D1)
    back = snap.select_snapshot(snap.read_snapshots(spark, store, "LTE"), D1)
    assert rows(back) == rows(lte)
    assert back.schema.simpleString() == lte.schema.simpleString()
    assert rows(snap.select_snapshot(snap.read_snapshots(spark, store, "3G"), D1)) == rows(u3g)
    # Reports agree before and after a save.
    assert rows(reports.hardware_check(back)) == rows(reports.hardware_check(lte))


def test_second_save_replaces_only_its_date(spark, cells):
    lte, _ = cells
    store = tempfile.mkdtemp(prefix="store-")
    snap.write_snapshot(lte, store, "LTE", D1)
    snap.write_snapshot(lte, store, "LTE", D2)
    snap.write_snapshot(lte.limit(1), store, "LTE", D2)
    saved = snap.read_snapshots(spark, store, "LTE")
    assert snap.select_snapshot(saved, D1).count() == lte.count()
    assert snap.select_snapshot(saved, D2).count() == 1
    assert snap.select_snapshot(saved, dt.date(2020, 1, 1)).count() == 0


def test_latest_after_floor(spark, cells):
    lte, _ = cells
    store = tempfile.mkdtemp(prefix="store-")
    snap.write_snapshot(lte, store, "LTE", D1)
    snap.write_snapshot(lte.limit(2), store, "LTE", D2)
    saved = snap.read_snapshots(spark, store, "LTE")
    assert snap.latest_snapshot(saved).count() == 2
    assert snap.latest_snapshot(saved, D2).count() == 0


def test_empty_store_reads_empty(spark):
    assert snap.read_snapshots(spark, tempfile.mkdtemp(), "LTE").count() == 0


def test_diff_cells(spark, cells):
    from pyspark.sql import functions as F

    lte, _ = cells
    store = tempfile.mkdtemp(prefix="store-")
    snap.write_snapshot(lte, store, "LTE", D1)
    later = (
        lte.where(F.col("CELLID") != "101-10")
        .withColumn("pMax", F.when(F.col("CELLID") == "101-1", 999).otherwise(F.col("pMax")))
        .unionByName(lte.where("CELLID = '101-11'").withColumn("CELLID", F.lit("101-99")))
        .unionByName(lte.where("CELLID = '101-111'"))  # an exact repeat is no change
    )
    snap.write_snapshot(later, store, "LTE", D2)
    got = {r[0]: (r[1], r[2]) for r in snap.diff_cells(snap.read_snapshots(spark, store, "LTE"), D1, D2).collect()}
    assert got == {
        "101-10": ("removed", []),
        "101-1": ("changed", ["pMax"]),
        "101-99": ("added", []),
    }


# Made-up legacy file in the old format: index column, quoted commas and
# quotes, an integer column written as n.0, a node number with a leading zero.
def test_diff_gathers_each_row_once(spark, cells):
    lte, _ = cells
    cleared = lte.withColumn("pMax", F.lit(None).cast("int"))
    both = lte.withColumn("snapshot_date", F.lit(D1)).unionByName(cleared.withColumn("snapshot_date", F.lit(D2)))
    diff = snap.diff_cells(both, D1, D2)
    assert {(r["change"], *r["changed_columns"]) for r in diff.collect()} == {("changed", "pMax")}
    assert diff._jdf.queryExecution().optimizedPlan().toString().count("collect_set(") == 2


LEGACY = (
    ',CELLID,ID,Layer,MRBTS,Site,CellName,eutraCelId,FreqBW,phyCellId,pMax,dlMimoMode,'
    'administrativeState,cellBarred,primPlmnCellres,TXRX,RMOD,Rfsharing,IP\n'
    '0,0101-1,1,L2100,0101,ZZ00001A,"LZZ00001A1,x ""q""",25857,2000/20,11,430.0,TXDiv,unlocked,'
    'barred,Reserved,1TX1RX,1xRMA,none,192.0.2.1\n'
    '1,0101-2,2,L2100,0101,ZZ00001A,LZZ00001A2,25858,2000/20,12,,,locked,,,1RX,1xRMA,none,\n'
)


def _legacy_folder(names):
    folder = tempfile.mkdtemp(prefix="legacy-")
    for n in names:
        with open(f"{folder}/{n}", "w") as fh:
            fh.write(LEGACY)
    return folder


def test_legacy_import(spark):
    folder = _legacy_folder(["2018-2-9_LTE_CFG_QUERRY.csv", "copy_LTE_CFG_QUERRY.csv", "notes.txt"])
    got = sorted(snap.legacy_snapshot_import(spark, folder, "LTE").collect(), key=lambda r: r["ID"])
    assert len(got) == 2
    first, second = got
    assert first["snapshot_date"] == dt.date(2018, 2, 9)
    assert first["MRBTS"] == "0101" and first["pMax"] == 430
    assert first["CellName"] == 'LZZ00001A1,x "q"'
    assert second["pMax"] is None and second["IP"] is None


def test_import_adds_each_file_once_beside_equal_saved_rows(spark):
    folder, store = _legacy_folder(["2018-2-9_LTE_CFG_QUERRY.csv"]), tempfile.mkdtemp(prefix="store-")
    rows_of_file = snap.legacy_snapshot_import(spark, folder, "LTE").drop("snapshot_date")
    snap.write_snapshot(rows_of_file, store, "LTE", "2018-02-09")
    for _ in range(2):
        assert snap.import_legacy_snapshots(spark, folder, store, "LTE").count() == 4
    # A new save replaces the saved rows, not the imported ones.
    snap.write_snapshot(rows_of_file.limit(0), store, "LTE", "2018-02-09")
    assert rows(snap.select_snapshot(snap.read_snapshots(spark, store, "LTE"), "2018-02-09")) == rows(rows_of_file)


def test_import_spreads_one_dump_over_tasks(spark):
    folder, store = tempfile.mkdtemp(prefix="legacy-"), tempfile.mkdtemp(prefix="store-")
    os.makedirs(f"{folder}/2018-2-9_LTE_CFG_QUERRY.csv")
    for part in range(4):
        with open(f"{folder}/2018-2-9_LTE_CFG_QUERRY.csv/part-{part}.csv", "w") as fh:
            fh.write(LEGACY)
    assert snap.import_legacy_snapshots(spark, folder, store, "LTE").count() == 8
    assert len(snap.file_rows(spark, store, "LTE").inputFiles()) > 1


def test_catalog_and_latest(spark):
    folder = _legacy_folder([
        "2018-01-01_LTE_CFG_QUERRY.csv",
        "2018-2-9_LTE_CFG_QUERRY.csv",
        "2018-02-10_LTE_CFG_QUERRY.csv",
        "2018-02-08_3G_CFG_QUERRY.csv",
        "copy_LTE_CFG_QUERRY.csv",
        "2018-03-01_notes.txt",
    ])
    cat = {(r[0], r[1]): r[2] for r in snap.snapshot_catalog(spark, folder).collect()}
    assert len(cat) == 5
    assert cat[("copy_LTE_CFG_QUERRY.csv", "LTE")] is None
    assert cat[("2018-2-9_LTE_CFG_QUERRY.csv", "LTE")] == dt.date(2018, 2, 9)
    latest = {r[0]: (r[1], r[2], r[3]) for r in snap.snapshot_latest(spark, folder).collect()}
    assert latest == {
        "LTE": (dt.date(2018, 2, 10), "2018-02-10_LTE_CFG_QUERRY.csv", 2),
        "3G": (dt.date(2018, 2, 8), "2018-02-08_3G_CFG_QUERRY.csv", 2),
    }


def test_csv_store_round_trip(spark, cells):
    lte, _ = cells
    store = tempfile.mkdtemp(prefix="csvstore-")
    snap.write_snapshot(lte, store, "LTE", D1, fmt="csv")
    back = snap.select_snapshot(snap.read_snapshots(spark, store, "LTE", fmt="csv"), D1)
    assert back.schema.simpleString() == lte.schema.simpleString()
    assert rows(back) == rows(lte)


def test_report_tsv_keeps_spaces_and_never_replaces(spark, tmp_path):
    from rancfg.plans.reports import write_report

    # Made-up report rows with padded text.
    df = spark.createDataFrame([(" KV0001A ", "a\tb"), ("X", None)], "Site string, IP string")
    out = str(tmp_path / "report")
    write_report(df, out)
    text = "".join(open(p).read() for p in sorted((tmp_path / "report").glob("part-*")))
    assert text.splitlines()[0] == "Site\tIP"
    assert " KV0001A " in text
    with pytest.raises(Exception):
        write_report(df, out)


def test_date_selection_prunes_partitions(spark, cells):
    lte, _ = cells
    store = tempfile.mkdtemp(prefix="store-")
    snap.write_snapshot(lte, store, "LTE", D1)
    snap.write_snapshot(lte, store, "LTE", D2)
    df = snap.select_snapshot(snap.read_snapshots(spark, store, "LTE"), D1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2026-03-05" in plan


def test_reports_read_the_smallest_legacy_name_of_a_date(spark):
    from rancfg.plans.entry import cell_tables

    folder = _legacy_folder(["2018-2-9_LTE_CFG_QUERRY [b].csv"])
    with open(f"{folder}/2018-2-9_LTE_CFG_QUERRY z.csv", "w") as fh:
        fh.write(LEGACY.replace("0101-1", "other"))
    open(f"{folder}/2018-02-10_3G_CFG_QUERRY.csv", "w").close()
    names = {r["file_name"] for r in snap.snapshot_catalog(spark, folder).collect()}
    assert "2018-02-10_3G_CFG_QUERRY.csv" in names and len(names) == 3
    lte, umts = cell_tables(spark, "dated", date="2018-02-09", legacy=folder)
    assert {r["CELLID"] for r in lte.collect()} == {"0101-1", "0101-2"}
    assert umts.count() == 0
    latest = {r["tech"]: (r["file_name"], r["rows"]) for r in snap.snapshot_latest(spark, folder).collect()}
    assert latest == {"LTE": ("2018-2-9_LTE_CFG_QUERRY [b].csv", 2), "3G": ("2018-02-10_3G_CFG_QUERRY.csv", 0)}


def test_jobs_save_their_table_when_asked(spark, sf0001, tmp_path):
    from rancfg import jobs

    store = str(tmp_path / "store")
    for job, date in ((jobs.umts_cells, D1), (jobs.lte_inventory, D2)):
        saved = Counter(map(tuple, job(spark, sf0001, store, date).collect()))
        assert saved and saved == Counter(map(tuple, job(spark, sf0001).collect()))
    assert snap.select_snapshot(snap.read_snapshots(spark, store, "LTE"), D1).count() == 0
