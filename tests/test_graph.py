"""Parent-chain walks over a small made-up registry with a cycle and a
missing parent."""

from __future__ import annotations

import datetime as dt

from rancfg.operators import graph
from rancfg.plans import audits
from rancfg.sources.schemas import SOURCE_SCHEMAS

W = dt.datetime(2026, 1, 1)
REG = [
    (1, None, "PLMN-PLMN", None, W),
    (2, 1, "PLMN-PLMN/MRBTS-7", None, W),
    (3, 2, "PLMN-PLMN/MRBTS-7/LNBTS-7", None, W),
    (4, 3, "PLMN-PLMN/MRBTS-7/LNBTS-7/LNCEL-1", None, W),
    (5, 99, "PLMN-PLMN/MRBTS-8", None, W),  # parent 99 does not exist
    (6, 5, "PLMN-PLMN/MRBTS-8/X-1", None, W),
    (7, 8, "A-1/WBTS-3", None, W),  # 7 -> 8 -> 7 is a cycle
    (8, 7, "A-1/WBTS-3/B-1", None, W),
    (9, 8, "A-1/WBTS-3/B-1/C-1", None, W),
]


def test_ancestor_paths(spark):
    reg = spark.createDataFrame(REG, SOURCE_SCHEMAS["ctp_common_objects"])
    got = {r[0]: tuple(r)[1:] for r in graph.ancestor_paths(reg).collect()}
    assert got == {
        1: (0, 1, "root"),
        2: (1, 1, "root"),
        3: (2, 1, "root"),
        4: (3, 1, "root"),
        5: (0, 5, "broken"),
        6: (1, 5, "broken"),
        7: (None, None, "cycle"),
        8: (None, None, "cycle"),
        9: (None, None, "cycle"),
    }


def test_subtree_sizes(spark):
    reg = spark.createDataFrame(REG, SOURCE_SCHEMAS["ctp_common_objects"])
    got = {r[0]: (r[2], r[3]) for r in audits.node_subtree_sizes(reg).collect()}
    # MRBTS-7: objects 3 and 4; MRBTS-8: object 6; WBTS-3 sits on a cycle, so
    # 8 and 9 reach it.
    assert got == {2: (2, 1), 5: (1, 1), 7: (2, 1)}


def test_parent_consistency(spark):
    reg = spark.createDataFrame(REG, SOURCE_SCHEMAS["ctp_common_objects"])
    got = {r[0]: r[3] for r in audits.registry_parent_consistency(reg).collect()}
    assert got == {5: "missing parent", 7: "dn mismatch"}
