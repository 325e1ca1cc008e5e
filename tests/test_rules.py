"""Edge cases of the builders: odd DNs, repeats, unknown codes, empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import golden_rows, make_tables
from rancfg.functions import columns as C
from rancfg.functions.labels import LAYER_LABELS
from rancfg.plans import codes, inventory, reports, umts
from rancfg.sources.schemas import LTE_INVENTORY, UMTS_CELLS


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_dn_id_cases(spark):
    df = spark.createDataFrame(
        [
            ("PLMN-PLMN/MRBTS-0123/LNBTS-5",),
            ("PLMN-PLMN/mrbts-12/LNBTS-5",),
            ("PLMN-PLMN/MRBTS-/X",),
            ("X/SUBMRBTS-77",),
            (None,),
        ],
        "dn string",
    )
    got = [r[0] for r in df.select(C.dn_id("dn", "MRBTS")).collect()]
    assert got == ["0123", None, None, "77", None]


@pytest.mark.parametrize(
    "cell_id,layer",
    [(0, None), (1, "L2100"), (10, "L2100"), (11, "L1900"), (20, "L1900"), (21, "L700"),
     (101, "L2100-2"), (110, "L2100-2"), (111, None), (-5, None), (None, None)],
)
def test_layer_boundaries(spark, cell_id, layer):
    assert one_col(spark, [cell_id], "int").select(C.layer_of("v")).first()[0] == layer


def test_every_layer_label_in_order(spark):
    ids = [10 * i + 5 for i in range(11)]
    got = [r[0] for r in one_col(spark, ids, "int").select(C.layer_of("v")).collect()]
    assert got == list(LAYER_LABELS)


def test_bandwidth_text(spark):
    got = [r[0] for r in one_col(spark, [14, 200, 50, 5, 0, None], "int").select(C.bandwidth_text("v")).collect()]
    assert got == ["1.4", "20", "5", "0.5", "0", None]


def test_site_of_short_and_null(spark):
    got = [r[0] for r in one_col(spark, ["LKV00389A11", "LAB", "", None], "string").select(C.site_of("v")).collect()]
    assert got == ["KV00389A", "AB", "", None]


def test_distinct_text_nulls(spark):
    df = spark.createDataFrame([(1, 430), (1, 90), (1, None), (2, None), (3, 5)], "k int, v int")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(C.distinct_text("v")).collect()}
    assert got == {1: "90, 430, nan", 2: "nan", 3: "5"}


def test_decode_unknown_is_null(spark):
    got = [r[0] for r in one_col(spark, [0, 9, None], "int").select(C.decode("v", {0: "none"})).collect()]
    assert got == ["none", None, None]


def test_snapshot_date_from_name(spark):
    names = ["2018-2-9_LTE", "2018-02-10_x", "copy_LTE", "2018-02-30_x", "2018-13-1_x"]
    got = [str(r[0]) if r[0] else None for r in one_col(spark, names, "string").select(C.snapshot_date("v")).collect()]
    assert got == ["2018-02-09", "2018-02-10", None, None, None]


def _with(spark, **changes):
    rows = golden_rows()
    for k, v in changes.items():
        rows[k] = v(rows[k])
    return make_tables(spark, rows)


def test_second_ip_doubles_cells(spark):
    base = inventory.lte_inventory(make_tables(spark, golden_rows())).count()
    t = _with(spark, c_lte_ipno=lambda r: r + [(11, 1, "192.0.2.1")])
    assert inventory.lte_inventory(t).count() == 2 * base
    # The report lists the address once per technology all the same.
    assert reports.site_ips(inventory.lte_inventory(t), umts.umts_cells(t)).count() == 2


def test_two_sibs_give_two_rows(spark):
    extra_reg = lambda r: r + [(3901, 1001, "PLMN-PLMN/MRBTS-101/LNBTS-101/LNCEL-1/SIB-1", None)]
    t = _with(spark, ctp_common_objects=extra_reg, c_lte_sib=lambda r: r + [(3901, 1, 0, 0)])
    cells = inventory.lte_cells(t).where("CELLID = '101-1'").collect()
    assert sorted(r["cellBarred"] for r in cells) == ["barred", "notBarred"]


def test_no_module_drops_node(spark):
    t = _with(spark, c_srer_rmod_r=lambda r: [])
    assert inventory.lte_inventory(t).count() == 0


def test_unknown_direction_dropped(spark):
    # Cell 111 has one channel, object 4000 + 10 * 111 + 1.
    t = _with(spark, c_srm_ch=lambda r: [(g, c, 3 if g == 5111 else d) for g, c, d in r])
    got = {r["CELLID"]: r["TXRX"] for r in inventory.cell_txrx(t).collect()}
    assert "101-111" not in got
    assert got["101-1"] == "1TX2RX"


def test_dn_without_segment_is_dropped(spark):
    t = _with(
        spark,
        ctp_common_objects=lambda r: [
            (g, p, dn.replace("MRBTS-101", "mrbts-101") if g == 11 else dn, n) for g, p, dn, n in r
        ],
    )
    assert inventory.node_ips(t).count() == 0


def test_leading_zero_kept(spark):
    t = _with(
        spark,
        ctp_common_objects=lambda r: [(g, p, dn.replace("MRBTS-101", "MRBTS-0101"), n) for g, p, dn, n in r],
    )
    assert {r["MRBTS"] for r in inventory.lte_inventory(t).collect()} == {"0101"}


def test_empty_tables_keep_schema(spark):
    t = make_tables(spark, {})
    inv = inventory.lte_inventory(t)
    assert inv.schema.simpleString() == LTE_INVENTORY.simpleString() and inv.count() == 0
    u = umts.umts_cells(t)
    assert u.schema.fieldNames() == UMTS_CELLS.fieldNames() and u.count() == 0
    assert codes.lte_label_codes(t).count() == 0


def test_partitioning_does_not_change_results(spark):
    rows = golden_rows()
    t1 = make_tables(spark, rows)
    t2 = make_tables(spark, {k: list(reversed(v)) for k, v in rows.items()})
    t2 = t2.with_tables(**{k: t2[k].repartition(5) for k in rows})
    a = sorted(tuple(r) for r in reports.hardware_check(inventory.lte_inventory(t1)).collect())
    b = sorted(tuple(r) for r in reports.hardware_check(inventory.lte_inventory(t2)).collect())
    assert a == b


def test_module_counts_add_up(spark, sf001):
    from rancfg.sources.tables import read_tables

    t = read_tables(spark, sf001)
    rmod = inventory.node_radio_modules(t)
    counts = rmod.select(
        F.aggregate(
            F.transform(
                F.regexp_extract_all("RMOD", F.lit(r"(?:^| )([0-9]+)x"), 1), lambda x: x.cast("long")
            ),
            F.lit(0).cast("long"),
            lambda a, b: a + b,
        ).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert counts == inventory.module_rows(t).count()


def test_plan_has_no_python_or_cartesian(spark, sf001):
    from rancfg.sources.tables import read_tables

    plan = inventory.lte_inventory(read_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("EqualTo(conf_id,1)") >= 7


def test_split_join_shuffles_each_side_once(spark):
    from rancfg.operators.skew import split_join

    big = spark.range(100).selectExpr("id % 7 AS k", "id AS v")
    small = spark.range(7).selectExpr("id AS k", "id * 2 AS w")
    hot = spark.createDataFrame([(1, 2)], "k long, _splits int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with sides too large to broadcast
    try:
        joined = split_join(big, small, "k", hot, spread_by=["v"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
        assert sorted(joined.collect()) == sorted(big.join(small, "k").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_split_join_equals_plain_join(spark, sf001):
    from collections import Counter

    from rancfg.sources.tables import read_tables

    t = read_tables(spark, sf001)
    assert inventory.hot_nodes(t, 100).count() >= 1  # the hub node is split
    plain = Counter(tuple(r) for r in inventory.lte_inventory(t, rows_per_split=10**12).collect())
    split = Counter(tuple(r) for r in inventory.lte_inventory(t, rows_per_split=100).collect())
    assert plain == split


def test_conform_casts_source_types(spark):
    from decimal import Decimal

    from rancfg.sources.tables import conform

    # Made-up rows as a database might hand them back: upper-case names,
    # decimals for integers, a column missing.
    raw = spark.createDataFrame(
        [(Decimal(11), Decimal(1), "192.0.2.1")],
        "OBJ_GID decimal(20,0), CONF_ID decimal(10,0), IPNO_MPIA_8 string",
    )
    out = conform(raw, "c_lte_ipno")
    assert out.dtypes == [("obj_gid", "bigint"), ("conf_id", "int"), ("ipno_mpia_8", "string")]
    assert out.first() == (11, 1, "192.0.2.1")
    wbts = conform(raw.drop("IPNO_MPIA_8"), "c_rnc_wbts")
    assert wbts.first()["wbts_btsip_address"] is None
