"""Archived dumps, planned changes and site repair on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from fixtures import golden_rows, make_tables
from rancfg.plans import archive, audits, inventory, rollout
from rancfg.sources.schemas import CELL_TABLES, SOURCE_SCHEMAS

RECORDS = "conf_id int, object_class string, co_dn string, settings array<struct<name string, value string>>"


def lines(spark, tech, rows):
    """Archive lines: the file's name and the given columns, all others NULL."""
    names = [f.name for f in CELL_TABLES[tech].fields]
    data = [(file, *[given.get(n) for n in names]) for file, given in rows]
    return spark.createDataFrame(data, ", ".join(["file_name string", *[f"{n.lower()} string" for n in names]]))


def lte_lines(spark):
    def cell(pmax, admin="locked"):
        return {"CELLID": "7-1", "Site": "ZZ00001A", "Layer": "L2100", "pMax": pmax, "administrativeState": admin}

    return lines(spark, "LTE", [
        ("2020-1-5_LTE_CFG_QUERRY.csv", cell("430.0")),
        ("2020-02-05_LTE_CFG_QUERRY.csv", cell("430")),
        ("2020-02-05_LTE_CFG_QUERRY_2.csv", cell("1")),
        ("copy_LTE_CFG_QUERRY.csv", cell("2")),
        ("2020-03-05_LTE_CFG_QUERRY.csv", {"CELLID": "8-1"}),
        ("2020-04-05_LTE_CFG_QUERRY.csv", cell("430")),
        ("2020-04-05_LTE_CFG_QUERRY.csv", cell("4.5", "")),
    ])


def test_setting_history(spark):
    found = archive.cell_setting_history(lte_lines(spark)).where("CELLID = '7-1'").collect()
    got = {(r["setting"], r["first_date"].month, r["last_date"].month): (r["values"], r["is_current"]) for r in found}
    assert got["pMax", 1, 2] == (["430"], False)  # the dump of March lacks the cell
    assert got["pMax", 4, 4] == (["4.5", "430"], True)
    assert got["administrativeState", 4, 4] == (["locked", None], True)
    assert len(got) == 2 * 17


def test_archived_cells_and_reports(spark):
    lte, none = lte_lines(spark), lines(spark, "3G", [])
    assert archive.archived_cells(lte, "LTE").schema.simpleString() == CELL_TABLES["LTE"].simpleString()
    assert sorted((r["pMax"] or 0, r["administrativeState"]) for r in archive.archived_cells(lte, "LTE").collect()) == [(0, None), (430, "locked")]
    assert [r["pMax"] for r in archive.archived_cells(lte, "LTE", dt.date(2020, 2, 5)).collect()] == [430]
    assert archive.archived_cells(lte, "LTE", dt.date(2020, 2, 6)).count() == 0
    reports = archive.archived_site_reports(lte, none).collect()
    assert sorted(r["report"] for r in reports) == ["cell_sheet", "cell_sheet", "hardware_check", "site_ips"]
    assert all(len(r["header"]) == len(r["fields"]) for r in reports)


def planned_records(spark, plan=5):
    """The rows of the hand-made node as delivered object records."""
    rows = golden_rows()
    names = {r[0]: r[2] for r in rows["ctp_common_objects"]}
    out = []
    for cls, table in rollout.CLASS_TABLES.items():
        columns = SOURCE_SCHEMAS[table].fieldNames()
        for r in rows[table]:
            if r[1] == 1:
                settings = [(c.upper(), str(v)) for c, v in zip(columns[2:], r[2:]) if v is not None]
                out.append((plan, cls, names[r[0]], [*settings[::-1], ("REMARK", "x"), *[(n, "0") for n, _ in settings]]))
    return spark.createDataFrame([*out, (plan, "LNBTS", "PLMN-PLMN/MRBTS-101/LNBTS-101", None), (6, "IPNO", names[11], None)], RECORDS)


def test_planned_node_gives_the_same_inventory(spark):
    want = inventory.lte_inventory(make_tables(spark, golden_rows())).collect()
    found = rollout.rollout_inventory(planned_records(spark), 5).collect()
    assert want and sorted(map(repr, found)) == sorted(map(repr, want))


def test_rollout_conflicts(spark):
    records = spark.createDataFrame([
        (5, "IPNO", "a", [("IPNO_MPIA_8", " 192.0.2.1 ")]),
        (5, "IPNO", "b", [("IPNO_MPIA_8", "192.0.2.50")]),
        (5, "IPNO", "b", [("IPNO_MPIA_8", "192.0.2.50")]),
        (5, "LNCEL", "c", [("LNCEL_EUTRA_CEL_ID", "007")]),
        (5, "LNCEL", "d", [("LNCEL_EUTRA_CEL_ID", "7")]),
        (5, "LNCEL", "e", [("LNCEL_EUTRA_CEL_ID", "7x")]),
        (6, "LNCEL", "f", [("LNCEL_EUTRA_CEL_ID", "25857")]),
        (5, "LNCEL", "g", None),
    ], RECORDS)
    found = rollout.rollout_conflicts(records, make_tables(spark, golden_rows()), 5).collect()
    assert sorted(tuple(r) for r in found) == [("cell id", "7", ["c", "d"], []), ("ip", "192.0.2.1", ["a"], [11])]


def test_activation_impact(spark):
    rows = golden_rows()
    first = rows["c_lte_lncel"][0]
    rows["c_lte_lncel"].append((first[0], 2, *first[2:5], 999, first[6]))
    found = {(r["CELLID"], r["column_name"]): (r["old_values"], r["new_values"]) for r in rollout.activation_impact(make_tables(spark, rows), 2).collect()}
    changed = {k: v for k, v in found.items() if k[1] == "pMax"}
    assert changed == {("101-1", "pMax"): (["430"], ["999"])}
    assert {c for _, c in found} == {"pMax", "IP"}  # the plan also holds another address


def test_site_code_repair(spark):
    rows = golden_rows()
    reg, lncel = rows["ctp_common_objects"], rows["c_lte_lncel"]
    for gid, parent, name in ((1, 20, "L"), (2, 99, "short"), (3, 51, "LZZ00009A1"), (4, 51, "LZZ00008A1"), (5, 51, None)):
        reg.append((9000 + gid, parent, f"x/LNCEL-{gid}", None))
        lncel.append((9000 + gid, 1, name, 1, 1, 1, 1))
    lncel.append((9999, 1, "", 1, 1, 1, 1))
    found = {r["obj_gid"]: (r["tech"], r["site"], r["witnesses"]) for r in audits.site_code_repair(make_tables(spark, rows)).collect()}
    assert found == {9001: ("LTE", "ZZ00001A", 5), 9002: ("LTE", None, 0), 9005: ("LTE", None, 2), 9999: ("LTE", None, 0)}


def test_activation_impact_gathers_each_row_once(spark):
    found = rollout.activation_impact(make_tables(spark, golden_rows()), 2)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("collect_set(") == 2


def test_planned_changes_put_untouched_objects_aside_first(spark):
    rows = golden_rows()
    gid = rows["c_lte_ipno"][0][0]
    rows["c_lte_ipno"] = [(gid, 1, "192.0.2.1"), (gid, 1, "192.0.2.1"), (gid + 1, 1, "192.0.2.2"), (gid, 2, None)]
    found = audits.plan_vs_actual_changes(make_tables(spark, rows), 2)
    got = [tuple(r) for r in found.where("table_name = 'c_lte_ipno'").collect()]
    assert got == [("c_lte_ipno", gid, "ipno_mpia_8", "192.0.2.1", None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") >= 1
