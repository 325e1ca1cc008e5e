"""Network planning and change notices: against reference SQL on the sample
dump, and against plain versions and stated rules on made-up rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from fixtures import golden_rows, make_tables
from rancfg import jobs
from rancfg.plans import addresses, changes, inventory, neighbours, tuning
from rancfg.sources.schemas import SOURCE_SCHEMAS
from sqlcheck import assert_same

RELATIONS = "relation_id long, source_gid long, target_gid long"


@pytest.mark.parametrize("job,sql", [
    (jobs.lte_neighbour_repair, neighbours.NEIGHBOUR_REPAIR_SQL),
    (jobs.node_address_blocks, addresses.NODE_ADDRESS_BLOCKS_SQL),
    (jobs.lte_inventory_as_of, changes.LTE_INVENTORY_AS_OF_SQL),
], ids=["neighbour_repair", "address_blocks", "inventory_as_of"])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def cells(spark, codes):
    """Configured LTE cells ``{id: physical cell id}``, and one that is planned only."""
    rows = [(i, 1, None, None, c, None, None) for i, c in codes.items()] + [(999, 2, None, None, 5, None, None)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["c_lte_lncel"])


def test_repaired_neighbours_need_no_repair(spark):
    lncel = cells(spark, dict.fromkeys(range(1, 6), 0))
    pairs = [(1, 2), (2, 1), (1, 2), (3, 1), (4, 4), (4, None), (5, 999), (999, 5), (3, 1)]
    rows = [(i, *p) for i, p in enumerate(pairs)]
    found = neighbours.neighbour_repair(lncel, spark.createDataFrame(rows, RELATIONS)).collect()
    assert {tuple(r) for r in found} == {
        ("remove", 2, 1, 2), ("remove", 4, 4, 4), ("remove", 5, 4, None), ("remove", 6, 5, 999), ("remove", 7, 999, 5), ("remove", 8, 3, 1), ("add", None, 1, 3),
    }
    gone = {r["relation_id"] for r in found if r["action"] == "remove"}
    after = [r for r in rows if r[0] not in gone] + [(100 + i, r[2], r[3]) for i, r in enumerate(found) if r["action"] == "add"]
    assert neighbours.neighbour_repair(lncel, spark.createDataFrame(after, RELATIONS)).count() == 0


def check_plan(codes, relations, plan):
    """The rules of a sound plan; returns how many valid codes were given up."""
    groups = defaultdict(set)
    for s, t in relations:
        if s in codes and t in codes and s != t:
            groups[s] |= {s, t}
    linked = defaultdict(set)
    for g in groups.values():
        for c in g:
            linked[c] |= g - {c}
    ok = lambda c: c is not None and 0 <= c < neighbours.CODES
    new = {r["obj_gid"]: r["new_code"] for r in plan}
    assert new.keys() == codes.keys() and len(plan) == len(codes)
    given_up = 0
    for r in plan:
        cell, old, code = r["obj_gid"], codes[r["obj_gid"]], r["new_code"]
        around = {new[c] for c in linked[cell]} - {None}
        assert r["old_code"] == old and r["clash"] == (ok(old) and any(codes[c] == old for c in linked[cell]))
        assert code not in around if ok(code) else code is None and len(around) == neighbours.CODES
        if ok(old) and code != old:
            given_up += 1
            assert r["clash"] and old in around
    return given_up


def test_cell_id_plan_keeps_its_rules(spark, monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(neighbours, "CODES", 12)
    codes = {i: None if i % 17 == 0 else int(c) for i, c in enumerate(rng.integers(-1, 14, 120))}
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 122, (260, 2))] + [(7, t) for t in range(20, 40)] + [(1, 2), (1, 2), (2, 1)]
    relations = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], RELATIONS)
    plan = neighbours.physical_cell_id_plan(cells(spark, codes), relations).collect()
    assert 0 < check_plan(codes, pairs, plan) < 120
    assert any(r["new_code"] is None for r in plan)  # cell 7 and its targets are more than there are codes


def test_cell_id_plan_of_the_sample_dump(spark, sf001):
    tables = jobs.read_tables(spark, sf001)
    codes = {r["obj_gid"]: r["lncel_phy_cell_id"] for r in tables["c_lte_lncel"].where("conf_id = 1").collect()}
    pairs = [(r["source_gid"], r["target_gid"]) for r in spark.read.parquet(f"{sf001}/lte_neighbours.parquet").collect()]
    assert check_plan(codes, pairs, jobs.physical_cell_id_plan(spark, sf001).collect()) > 0


def test_cell_id_plan_without_cells_or_relations(spark):
    none = spark.createDataFrame([], RELATIONS)
    assert neighbours.physical_cell_id_plan(cells(spark, {}), none).count() == 0
    found = neighbours.physical_cell_id_plan(cells(spark, {1: 7, 2: 7}), none).collect()
    assert {tuple(r) for r in found} == {(1, 7, False, 7), (2, 7, False, 7)}


def test_address_blocks_match_the_standard_library(spark):
    # Addresses are made up for the test.
    rng = np.random.default_rng(2)
    base = int(ipaddress.ip_address("198.18.0.0"))
    numbers = {base + int(i) for i in rng.integers(0, 600, 450)} | set(range(base + (1 << 16), base + (3 << 16)))
    texts = [(i, 1, f" {ipaddress.ip_address(n)}\t") for i, n in enumerate(sorted(numbers))]
    odd = [None, "", "0.0.0.0", "1.2.3", "1.2.3.256", "01.2.3.4", "1.2.3.4.", "2001:db8::1", "1.2.3.4\n5"]
    ipno = spark.createDataFrame(texts + [(-i, 1, a) for i, a in enumerate(odd)] + [(1, 2, "9.9.9.9")], SOURCE_SCHEMAS["c_lte_ipno"])
    wbts = spark.createDataFrame([(10**9, 1, str(ipaddress.ip_address(min(numbers)))), texts[0]], SOURCE_SCHEMAS["c_rnc_wbts"])
    found = addresses.node_addresses(ipno, wbts)
    assert {r["address"] for r in found.where("number is null").collect()} == set(odd[1:])
    blocks = {r["block"]: (r["addresses"], r["nodes"]) for r in addresses.address_blocks(found).collect()}
    want = list(ipaddress.collapse_addresses(ipaddress.ip_network(n) for n in numbers))
    first = next(str(w) for w in want if min(numbers) in range(int(w[0]), int(w[-1]) + 1))
    assert blocks == {str(w): (w.num_addresses, w.num_addresses + (str(w) == first)) for w in want}


def notices(spark, rows):
    base = dt.datetime(2027, 1, 1)
    schema = "record_id long, change_no long, changed_at timestamp, op string, obj_gid long, table_name string, co_parent_gid long, co_dn string, settings array<struct<name string, value string>>"
    return spark.createDataFrame([(i, no, base + dt.timedelta(days=no), *rest) for i, no, *rest in rows], schema)


def test_change_notices_in_any_order(spark):
    tables = make_tables(spark, golden_rows())
    cell = "PLMN-PLMN/MRBTS-101/LNBTS-101/LNCEL-1"
    rows = [
        (9, 1, "set", 1001, "c_lte_lncel", None, None, [("LNCEL_P_MAX", "100"), ("LNCEL_P_MAX", "7"), ("LNCEL_PHY_CELL_ID", None)]),
        (3, 2, "set", 1001, "c_lte_lncel", None, None, [("LNCEL_P_MAX", "200")]),
        (8, 2, "set", 1001, "c_lte_lncel", None, None, [("LNCEL_P_MAX", "200")]),
        (4, 3, "delete", 2010, None, None, None, None),
        (5, 4, "set", 2010, "c_lte_lncel_fdd", None, None, [("LNCEL_FDD_EARFCN_DL", "1")]),
        (6, 5, "create", 2001, "c_lte_lncel_fdd", 1001, f"{cell}/LNCEL_FDD-0", [("LNCEL_FDD_EARFCN_DL", "3000"), ("LNCEL_FDD_DL_CH_BW", "x")]),
        (1, 6, "set", 2001, "c_lte_lncel_fdd", None, None, [("LNCEL_FDD_DL_CH_BW", "100")]),
        (2, 7, "move", 1001, "c_lte_lncel", None, None, [("LNCEL_P_MAX", "1")]),
        (7, 0, "set", 2001, "c_lte_lncel_fdd", None, None, [("LNCEL_FDD_DL_MIMO_MODE", "0")]),
    ]

    def cells_at(moment=None):
        later = changes.tables_as_of(tables, notices(spark, rows), moment)
        return {r["ID"]: (r["pMax"], r["phyCellId"], r["FreqBW"], r["dlMimoMode"]) for r in inventory.lte_cells(later).collect()}

    now = cells_at()
    assert now[1] == (200, None, "3000/10", None) and 10 not in now and now[11] == (460, 13, "675/10", "TXDiv")
    before = cells_at(dt.datetime(2027, 1, 2))
    assert before[1] == (100, None, "2000/20", "SingleTX") and before[10][0] == 90


def rules_by_hand(rows, names, support, confidence):
    """Every rule, by trying all conditions."""
    cells = {r[0]: {f"{n}={v}" for n, v in zip(names, r[1:]) if v is not None} for r in rows}
    column = lambda s: s.split("=")[0]
    holding = {}
    for conditions in {c for s in cells.values() for k in range(1, len(names)) for c in combinations(sorted(s), k)}:
        inside = {i: s for i, s in cells.items() if s >= set(conditions)}
        for name in set(names) - {column(c) for c in conditions}:
            values = {i: next(x for x in s if column(x) == name) for i, s in inside.items() if any(column(x) == name for x in s)}
            for expected in set(values.values()):
                share = sum(v == expected for v in values.values()) / len(values)
                if len(values) / len(rows) >= support and share >= confidence:
                    holding[conditions, expected] = (len(values), share, sorted(i for i, v in values.items() if v != expected))
    implied = lambda c, e: any((p, e) in holding for k in range(1, len(c)) for p in combinations(c, k))
    return {k: v for k, v in holding.items() if v[2] and not implied(*k)}


def test_setting_rules_match_all_conditions_tried(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        a, b = int(rng.integers(0, 3)), int(rng.integers(0, 2))
        row = [i, a, str(b), "x" if a == b else "y=", int(a + b > 1), int(rng.integers(0, 300))]
        if rng.random() < 0.06:
            row[rng.integers(1, 5)] = None
        if rng.random() < 0.05:
            row[3] = "z"
        rows.append(tuple(row))
    table = spark.createDataFrame(rows, "obj_gid long, A int, b string, c string, d int, e int")
    found = {(tuple(r["conditions"]), r["expected"]): (r["matching"], r["confidence"], r["breakers"]) for r in tuning.setting_rules(table, support=0.05, confidence=0.9).collect()}
    want = rules_by_hand(rows, ["a", "b", "c", "d", "e"], 0.05, 0.9)
    assert found == want and len(want) > 3 and any(len(c) > 1 for c, _ in want)


def test_setting_rules_of_an_empty_table(spark):
    assert tuning.setting_rules(spark.createDataFrame([], "obj_gid long, a int, b int")).count() == 0
