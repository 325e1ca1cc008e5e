"""The builders against their reference SQL over the sf0.01 sample dump."""

from __future__ import annotations

import pytest

from fixtures import golden_rows, make_tables
from sqlcheck import assert_same
from rancfg.operators.objects import object_keys
from rancfg.plans import codes, inventory, reports, umts
from rancfg.plans.sqltext import with_views
from rancfg.sources.schemas import REGISTRY
from rancfg.sources.tables import materialized_keys, read_tables

CELLS = {"lte_inventory": inventory.LTE_INVENTORY_SQL, "umts_cells": umts.UMTS_CELLS_SQL}

CASES = [
    ("node_ips", lambda t: inventory.node_ips(t), inventory.NODE_IPS_SQL),
    ("node_radio_modules", lambda t: inventory.node_radio_modules(t), inventory.NODE_RADIO_MODULES_SQL),
    ("node_rf_sharing", lambda t: inventory.node_rf_sharing(t), inventory.NODE_RF_SHARING_SQL),
    ("cell_txrx", lambda t: inventory.cell_txrx(t), inventory.CELL_TXRX_SQL),
    ("lte_cells", lambda t: inventory.lte_cells(t), inventory.LTE_CELLS_SQL),
    ("lte_inventory", lambda t: inventory.lte_inventory(t), inventory.LTE_INVENTORY_SQL),
    ("lte_inventory_plan3", lambda t: inventory.lte_inventory(t, 3), inventory.lte_inventory_sql(3)),
    ("umts_cells", lambda t: umts.umts_cells(t), umts.UMTS_CELLS_SQL),
    (
        "site_ips",
        lambda t: reports.site_ips(inventory.lte_inventory(t), umts.umts_cells(t)),
        with_views(reports.SITE_IP_REPORT_SQL, **CELLS),
    ),
    (
        "hardware_check",
        lambda t: reports.hardware_check(inventory.lte_inventory(t)),
        with_views(reports.SITE_HARDWARE_CHECK_SQL, **CELLS),
    ),
    (
        "hardware_check_dense",
        lambda t: reports.hardware_check_dense(inventory.lte_inventory(t)),
        with_views(reports.SITE_HARDWARE_CHECK_DENSE_SQL, **CELLS),
    ),
    (
        "cell_sheet",
        lambda t: reports.cell_sheet(inventory.lte_inventory(t), umts.umts_cells(t)),
        with_views(reports.SITE_CELL_SHEET_SQL, **CELLS),
    ),
    ("lte_label_codes", lambda t: codes.lte_label_codes(t), codes.LTE_LABEL_CODES_SQL),
    ("unknown_code_audit", lambda t: codes.unknown_code_audit(t), codes.UNKNOWN_CODE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, build, sql):
    assert_same(build(read_tables(spark, sf001)), duck001, sql)


def test_keyed_registry_is_kept_in_columnar_files(spark):
    registry = make_tables(spark, golden_rows())[REGISTRY]
    keyed = materialized_keys(registry)
    assert all(f.endswith(".parquet") for f in keyed.inputFiles()) and keyed.inputFiles()
    assert sorted(map(str, keyed.collect())) == sorted(map(str, object_keys(registry).collect()))
