"""Small hand-made configuration dumps for unit tests.

All rows here are made up for the tests: invented object ids, names and
addresses (192.0.2.0/24 is a documentation range).
"""

from __future__ import annotations

import datetime as dt

from rancfg.sources.schemas import SOURCE_SCHEMAS
from rancfg.sources.tables import Tables

WHEN = dt.datetime(2026, 1, 1, 12, 0, 0)


def make_tables(spark, rows: dict[str, list[tuple]]) -> Tables:
    """Tables from literal rows; tables not given are empty. Registry rows
    may omit the change time."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        data = rows.get(name, [])
        if name == "ctp_common_objects":
            data = [r if len(r) == 5 else (*r, WHEN) for r in data]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, "", overrides=frames)


N = "PLMN-PLMN/MRBTS-101"
CELLS = {
    # id: (name, eutra id, pci, pMax, admin, earfcn, bw, mimo, sib (barred, reserved) or None, directions)
    1: ("LZZ00001A1", 25857, 11, 430, 1, 2000, 200, 40, (1, 0), [1, 2, 2]),
    10: ("LZZ00001A2", 25866, 12, 90, 3, 2000, 14, 99, None, [1, 2]),
    11: ("LZZ00001A3", 25867, 13, 460, 2, 675, 100, 10, (0, 1), [2]),
    111: ("LZZ00001A4", 25967, 14, 430, 1, 5035, 50, 0, None, [1]),
    21: ("LZZ00001A5", 25877, 15, 430, 1, 5035, 50, 0, None, []),
}


def golden_rows() -> dict[str, list[tuple]]:
    """One LTE node with five cells and two 3G nodes sharing the site
    ZZ00001A."""
    reg = [
        (1, None, "PLMN-PLMN", None),
        (10, 1, N, "site node"),
        (11, 10, f"{N}/TNLSVC-1/TNL-1/IPNO-1", None),
        (12, 10, f"{N}/MNL_R-1", None),
        (13, 10, f"{N}/EQM_R-1/APEQM_R-1/RMOD_R-1", None),
        (14, 10, f"{N}/EQM_R-1/APEQM_R-1/RMOD_R-2", None),
        (15, 10, f"{N}/EQM_R-1/APEQM_R-1/RMOD_R-3", None),
        (20, 10, f"{N}/LNBTS-101", None),
        (50, 1, "PLMN-PLMN/RNC-1", None),
        (51, 50, "PLMN-PLMN/RNC-1/WBTS-201", None),
        (52, 50, "PLMN-PLMN/RNC-1/WBTS-202", None),
        (61, 51, "PLMN-PLMN/RNC-1/WBTS-201/WCEL-501", "UZZ00001A1"),
        (62, 52, "PLMN-PLMN/RNC-1/WBTS-202/WCEL-502", "UZZ00001A2"),
    ]
    lncel, fdd, sib, ch = [], [], [], []
    for cid, (name, eci, pci, pmax, adm, earfcn, bw, mimo, s, dirs) in CELLS.items():
        cell = f"{N}/LNBTS-101/LNCEL-{cid}"
        reg.append((1000 + cid, 20, cell, None))
        reg.append((2000 + cid, 1000 + cid, f"{cell}/LNCEL_FDD-0", None))
        lncel.append((1000 + cid, 1, name, eci, pci, pmax, adm))
        fdd.append((2000 + cid, 1, earfcn, bw, mimo))
        if s is not None:
            reg.append((3000 + cid, 1000 + cid, f"{cell}/SIB-0", None))
            sib.append((3000 + cid, 1, s[0], s[1]))
        for k, d in enumerate(dirs, start=1):
            gid = 4000 + 10 * cid + k
            reg.append((gid, 10, f"{N}/MNL-1/MNLENT-1/CELLMAPPING-1/LCELL-{cid}/CH-{k}", None))
            ch.append((gid, 1, d))
    return {
        "ctp_common_objects": reg,
        "c_lte_ipno": [(11, 1, "192.0.2.1"), (11, 2, "192.0.2.99")],
        "c_srm_mnl_r": [(12, 1, 0)],
        "c_srer_rmod_r": [(13, 1, "RMA"), (14, 1, "RMA"), (15, 1, None)],
        "c_lte_lncel": lncel,
        "c_lte_lncel_fdd": fdd,
        "c_lte_sib": sib,
        "c_srm_ch": ch,
        "c_rnc_wcel": [(61, 1, 501, 637, 21, 1, 1, 0), (62, 1, 502, 662, 22, 0, 0, 1)],
        "c_rnc_wbts": [(51, 1, "192.0.2.1"), (52, 2, "192.0.2.7")],
    }
