"""State that jobs keep between runs: extracts, snapshots, registry walks."""

from __future__ import annotations

import datetime as dt

from rancfg.operators.graph import ancestor_paths
from rancfg.plans.network import approx_distinct_sites_per_layer
from rancfg.sources import snapshots as snap
from rancfg.sources.schemas import CELL_TABLES
from rancfg.streaming import incremental


def test_stopped_run_then_later_watermark_gives_each_row_once(spark, tmp_path):
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    registry = spark.createDataFrame(list(enumerate(days)), "co_gid long, co_modified timestamp")
    state = str(tmp_path)
    incremental.run_extract(spark, registry, state, days[0])
    incremental.write_changes(spark, registry, state, days[2])  # stopped before its commit
    incremental.run_extract(spark, registry, state, days[3])
    assert sorted(r.co_gid for r in incremental.committed_changes(spark, state).collect()) == [0, 1, 2, 3]


def test_empty_save_clears_its_date_only(spark, tmp_path):
    schema = CELL_TABLES["LTE"]
    one = spark.createDataFrame([tuple(None for _ in schema)], schema)
    for date in ("2026-01-01", "2026-01-02"):
        snap.write_snapshot(one, str(tmp_path), "LTE", date)
    snap.write_snapshot(one.limit(0), str(tmp_path), "LTE", "2026-01-01")
    assert [str(r.snapshot_date) for r in snap.read_snapshots(spark, str(tmp_path), "LTE").collect()] == ["2026-01-02"]


def test_long_chain_cycle_and_broken_parent(spark):
    chain = [(i, i - 1 if i else None) for i in range(200)]
    rows = {r.co_gid: r for r in ancestor_paths(spark.createDataFrame([*chain, (300, 301), (301, 300), (400, 999), (401, 400)], "co_gid long, co_parent_gid long")).collect()}
    assert all((rows[i].depth, rows[i].root_gid, rows[i].status) == (i, 0, "root") for i in range(200))
    assert rows[300].status == rows[301].status == "cycle"
    assert (rows[401].depth, rows[401].root_gid, rows[401].status) == (1, 400, "broken")


def test_empty_site_code_is_counted(spark):
    cells = spark.createDataFrame([("L2100", ""), ("L2100", "A"), ("L2100", None)], "Layer string, Site string")
    assert approx_distinct_sites_per_layer(cells).first().sites_approx == 2
