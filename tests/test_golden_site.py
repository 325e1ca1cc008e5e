"""One hand-checked site: every report value is derived by hand."""

from __future__ import annotations

import pytest

from fixtures import golden_rows, make_tables
from rancfg.plans import inventory, reports, umts


@pytest.fixture(scope="module")
def golden(spark):
    t = make_tables(spark, golden_rows())
    return inventory.lte_inventory(t), umts.umts_cells(t)


def test_site_ips(golden):
    lte, u3g = golden
    got = sorted(tuple(r) for r in reports.site_ips(lte, u3g).collect())
    assert got == [("ZZ00001A", "3G", "192.0.2.1"), ("ZZ00001A", "LTE", "192.0.2.1")]


def test_hardware_check(golden):
    lte, _ = golden
    got = {r["Layer"]: tuple(r) for r in reports.hardware_check(lte).collect()}
    assert got == {
        "L2100": ("ZZ00001A", "L2100", 2, "2xRMA 1xX", "none", "1TX1RX, 1TX2RX",
                  "Closed Loop Mimo, nan", "90, 430", "2000/1.4, 2000/20"),
        "L1900": ("ZZ00001A", "L1900", 1, "2xRMA 1xX", "none", "1RX", "TXDiv", "460", "675/10"),
    }


def test_hardware_check_dense(golden):
    lte, _ = golden
    rows = reports.hardware_check_dense(lte).collect()
    assert len(rows) == 11
    assert [r["layer_rank"] for r in sorted(rows, key=lambda r: r["layer_rank"])] == list(range(1, 12))
    empty = [r for r in rows if r["Layer"] not in ("L2100", "L1900")]
    assert all(r["ID"] == 0 and r["RMOD"] is None and r["FreqBW"] is None for r in empty)


def test_cell_sheet(golden):
    lte, u3g = golden
    got = sorted(tuple(r)[:9] for r in reports.cell_sheet(lte, u3g).collect())
    assert got == sorted([
        ("101", "ZZ00001A", "LZZ00001A1", 25857, "2000/20", 11, "unlocked", "notBarred", "Not Reserved"),
        ("101", "ZZ00001A", "LZZ00001A2", 25866, "2000/1.4", 12, "locked", None, None),
        ("101", "ZZ00001A", "LZZ00001A3", 25867, "675/10", 13, "shutting down", "barred", "Reserved"),
        ("101", "ZZ00001A", "LZZ00001A4", 25967, "5035/5", 14, "unlocked", None, None),
        ("201", "ZZ00001A", "UZZ00001A1", 501, "637", 21, "Unlocked", "Not barred", "Reserved"),
    ])


def test_dropped_cells_and_reasons(spark, golden):
    from rancfg.plans import audits

    t = make_tables(spark, golden_rows())
    got = [tuple(r) for r in audits.inventory_drop_audit(t).collect()]
    assert got == [("101-21", "101", ["no channels"])]


def test_one_site_equals_filtered_all_sites(golden):
    lte, u3g = golden
    one = sorted(tuple(r) for r in reports.cell_sheet(lte, u3g, ["ZZ00001A"]).collect())
    every = sorted(tuple(r) for r in reports.cell_sheet(lte, u3g).collect() if r["Site Name"] == "ZZ00001A")
    assert one == every
    assert reports.cell_sheet(lte, u3g, ["NOPE0000"]).count() == 0
