"""The streaming inventory, drop-folder ingest and incremental extract on
small made-up inputs, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from rancfg.plans import inventory
from rancfg.sources import snapshots
from rancfg.sources.schemas import REGISTRY, SOURCE_SCHEMAS
from rancfg.streaming import incremental, snapshot_ingest


def test_incremental_extract(spark):
    W = dt.datetime
    reg = spark.createDataFrame(
        [(1, None, "A", None, W(2026, 1, 1)), (2, 1, "A/B-1", None, W(2026, 2, 1)), (3, 1, "A/B-2", None, W(2026, 3, 1))],
        SOURCE_SCHEMAS[REGISTRY],
    )
    state = tempfile.mkdtemp(prefix="extract-")
    first = incremental.run_extract(spark, reg, state, W(2026, 2, 15))
    assert sorted(r[0] for r in first.collect()) == [1, 2]
    assert incremental.committed_watermark(spark, state) == W(2026, 2, 15)
    second = incremental.run_extract(spark, reg, state, W(2026, 12, 31))
    assert [r[0] for r in second.collect()] == [3]


def test_drop_folder_ingest(spark):
    drop = tempfile.mkdtemp(prefix="drop-")
    root = tempfile.mkdtemp(prefix="ingest-")
    header = (
        ",CELLID,ID,Layer,MRBTS,Site,CellName,eutraCelId,FreqBW,phyCellId,pMax,dlMimoMode,"
        "administrativeState,cellBarred,primPlmnCellres,TXRX,RMOD,Rfsharing,IP\n"
    )
    line = "{i},0101-{i},{i},L2100,0101,ZZ00001A,LZZ00001A{i},1,2000/20,1,430.0,,,,,1RX,1xRMA,none,192.0.2.1\n"
    files = [("2026-03-05_LTE_CFG_QUERRY.csv", 3), ("2026-3-9_LTE_CFG_QUERRY.csv", 2), ("copy_LTE_CFG_QUERRY.csv", 4), ("2026-03-10_LTE_CFG_QUERRY.csv", 0)]
    for name, n in files:
        with open(f"{drop}/{name}", "w") as fh:
            fh.write(header + "".join(line.format(i=i) for i in range(n)))
        for _ in range(2):  # a second start finds nothing new
            q = snapshot_ingest.start_ingest(spark, drop, f"{root}/store", f"{root}/ckpt", "LTE")
            q.awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in snapshot_ingest.ingested_files(spark, f"{root}/store", drop).collect()}
    assert got == {
        ("2026-03-05_LTE_CFG_QUERRY.csv", "LTE"): (dt.date(2026, 3, 5), 3),
        ("2026-3-9_LTE_CFG_QUERRY.csv", "LTE"): (dt.date(2026, 3, 9), 2),
        ("2026-03-10_LTE_CFG_QUERRY.csv", "LTE"): (dt.date(2026, 3, 10), 0),
    }
    rows = snapshots.read_snapshots(spark, f"{root}/store", "LTE")
    assert {r["pMax"] for r in rows.collect()} == {430}
    # A job's own save and an import of the same folder share the store.
    day = dt.date(2026, 3, 5)
    snapshots.write_snapshot(rows.where("ID = 1").limit(1), f"{root}/store", "LTE", day)
    snapshots.import_legacy_snapshots(spark, drop, f"{root}/store", "LTE")
    per_day = {r[0]: r[1] for r in snapshots.read_snapshots(spark, f"{root}/store", "LTE").groupBy("snapshot_date").count().collect()}
    assert per_day == {day: 4, dt.date(2026, 3, 9): 2}


def test_ingest_leaves_out_imported_files(spark):
    """Made-up snapshot files: one imported before the stream starts, one new."""
    drop, root = tempfile.mkdtemp(prefix="drop-"), tempfile.mkdtemp(prefix="ingest-")
    for day in (1, 2):
        with open(f"{drop}/2026-05-0{day}_LTE_CFG_QUERRY.csv", "w") as fh:
            fh.write(f",CELLID\n0,cell-{day}\n1,cell-{day}\n")
        if day == 1:
            snapshots.import_legacy_snapshots(spark, drop, f"{root}/store", "LTE")
    snapshot_ingest.start_ingest(spark, drop, f"{root}/store", f"{root}/ckpt", "LTE").awaitTermination()
    got = sorted(r["CELLID"] for r in snapshots.read_snapshots(spark, f"{root}/store", "LTE").collect())
    assert got == ["cell-1", "cell-1", "cell-2", "cell-2"]


def test_ingest_spreads_one_dump_over_tasks(spark):
    """A made-up snapshot that arrives as a folder of four parts."""
    drop, root = tempfile.mkdtemp(prefix="drop-"), tempfile.mkdtemp(prefix="ingest-")
    os.makedirs(f"{drop}/2026-05-01_LTE_CFG_QUERRY.csv")
    for part in range(4):
        with open(f"{drop}/2026-05-01_LTE_CFG_QUERRY.csv/part-{part}.csv", "w") as fh:
            fh.write(f",CELLID\n0,cell-{part}\n")
    snapshot_ingest.start_ingest(spark, drop, f"{root}/store", f"{root}/ckpt", "LTE").awaitTermination()
    stored = snapshots.file_rows(spark, f"{root}/store", "LTE")
    assert stored.count() == 4 and len(stored.inputFiles()) > 1


def test_stopped_run_is_redone_once(spark):
    W = dt.datetime
    reg = spark.createDataFrame(
        [(i, None, f"A-{i}", None, W(2026, 1 + i, 1)) for i in range(6)], SOURCE_SCHEMAS[REGISTRY]
    )
    state = tempfile.mkdtemp(prefix="extract-")
    incremental.run_extract(spark, reg, state, W(2026, 2, 15))
    incremental.write_changes(spark, reg, state, W(2026, 4, 15))  # stopped before its commit
    assert sorted(r[0] for r in incremental.committed_changes(spark, state).collect()) == [0, 1]
    incremental.run_extract(spark, reg, state, W(2026, 4, 15))
    incremental.run_extract(spark, reg, state, W(2026, 12, 31))
    assert sorted(r[0] for r in incremental.committed_changes(spark, state).collect()) == [0, 1, 2, 3, 4, 5]
