"""Audits and network summaries against their reference SQL (sf0.01)."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same
from rancfg import jobs
from rancfg.plans import audits, network

CASES = [
    ("orphan_parameter_rows", lambda s, d: audits.orphan_parameter_rows(jobs.read_tables(s, d)), audits.ORPHAN_PARAMETER_ROWS_SQL),
    ("unresolvable_dn_rows", lambda s, d: audits.unresolvable_dn_rows(jobs.read_tables(s, d)), audits.UNRESOLVABLE_DN_ROWS_SQL),
    ("inventory_drop_audit", jobs.inventory_drop_audit, audits.INVENTORY_DROP_AUDIT_SQL),
    ("duplicate_parameter_rows", jobs.duplicate_parameter_rows, audits.DUPLICATE_PARAMETER_ROWS_SQL),
    ("parameter_table_profile", jobs.parameter_table_profile, audits.PARAMETER_TABLE_PROFILE_SQL),
    ("nodes_with_multiple_ips", jobs.nodes_with_multiple_ips, audits.NODES_WITH_MULTIPLE_IPS_SQL),
    ("cell_name_site_anomalies", lambda s, d: audits.cell_name_site_anomalies(jobs.read_tables(s, d)), audits.CELL_NAME_SITE_ANOMALIES_SQL),
    ("registry_parent_consistency", jobs.registry_parent_consistency, audits.REGISTRY_PARENT_CONSISTENCY_SQL),
    ("wbts_number_reuse", jobs.wbts_number_reuse, audits.WBTS_NUMBER_REUSE_SQL),
    ("registry_dn_keys", jobs.registry_dn_keys, audits.REGISTRY_DN_KEYS_SQL),
    ("registry_class_counts", jobs.registry_class_counts, audits.REGISTRY_CLASS_COUNTS_SQL),
    ("plan_vs_actual_changes", jobs.plan_vs_actual_changes, audits.plan_vs_actual_changes_sql(jobs.DEFAULT_PLAN)),
    ("planned_only_objects", jobs.planned_only_objects, audits.PLANNED_ONLY_OBJECTS_SQL),
    ("registry_ancestor_paths", jobs.registry_ancestor_paths, audits.REGISTRY_ANCESTOR_PATHS_SQL),
    ("node_subtree_sizes", jobs.node_subtree_sizes, audits.NODE_SUBTREE_SIZES_SQL),
    ("eutra_cell_id_collisions", jobs.eutra_cell_id_collisions, network.EUTRA_CELL_ID_COLLISIONS_SQL),
    ("pci_psc_conflicts_per_site", jobs.pci_psc_conflicts_per_site, network.PCI_PSC_CONFLICTS_PER_SITE_SQL),
    ("ip_conflicts_across_sites", jobs.ip_conflicts_across_sites, network.IP_CONFLICTS_ACROSS_SITES_SQL),
    ("shared_ip_lte_3g", jobs.shared_ip_lte_3g, network.SHARED_IP_LTE_3G_SQL),
    ("txrx_signature_distribution", jobs.txrx_signature_distribution, network.TXRX_SIGNATURE_DISTRIBUTION_SQL),
    ("module_product_totals", jobs.module_product_totals, network.MODULE_PRODUCT_TOTALS_SQL),
    ("rf_sharing_distribution", jobs.rf_sharing_distribution, network.RF_SHARING_DISTRIBUTION_SQL),
    ("mimo_mode_by_layer", jobs.mimo_mode_by_layer, network.MIMO_MODE_BY_LAYER_SQL),
    ("frequency_usage", jobs.frequency_usage, network.FREQUENCY_USAGE_SQL),
    ("site_cell_state_counts", jobs.site_cell_state_counts, network.SITE_CELL_STATE_COUNTS_SQL),
    ("site_lte_bandwidth_totals", jobs.site_lte_bandwidth_totals, network.SITE_LTE_BANDWIDTH_TOTALS_SQL),
    ("node_summary", jobs.node_summary, network.NODE_SUMMARY_SQL),
    ("site_technology_coverage", jobs.site_technology_coverage, network.SITE_TECHNOLOGY_COVERAGE_SQL),
    ("layer_parameter_mismatch", jobs.layer_parameter_mismatch, network.LAYER_PARAMETER_MISMATCH_SQL),
    ("network_layer_summary", jobs.network_layer_summary, network.NETWORK_LAYER_SUMMARY_SQL),
    ("multi_site_nodes", jobs.multi_site_nodes, network.MULTI_SITE_NODES_SQL),
    ("sites_with_multiple_nodes", jobs.sites_with_multiple_nodes, network.SITES_WITH_MULTIPLE_NODES_SQL),
    ("site_node_map", jobs.site_node_map, network.SITE_NODE_MAP_SQL),
    ("umts_rnc_summary", jobs.umts_rnc_summary, network.UMTS_RNC_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_approx_sites_close_to_exact(spark, sf001):
    from pyspark.sql import functions as F

    inv = jobs.lte_inventory(spark, sf001)
    exact = {r[0]: r[1] for r in inv.groupBy("Layer").agg(F.count_distinct("Site")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_sites_per_layer(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for layer, n in exact.items():
        if n <= 100:
            assert approx[layer] == n
        else:
            assert abs(approx[layer] - n) <= 0.1 * n


def test_quantiles_within_rank_error(spark, sf001):
    from pyspark.sql import functions as F

    cells = jobs.lte_cells(spark, sf001)
    per_node = sorted(r[1] for r in cells.groupBy("MRBTS").agg(F.count_distinct("CELLID")).collect())
    n = len(per_node)
    got = {r[0]: r[1] for r in jobs.approx_cells_per_node_quantiles(spark, sf001).collect()}
    assert got[1.0] == per_node[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i for i, c in enumerate(per_node, start=1) if c == got[q]]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quarantine_written(spark, sf001, tmp_path):
    out = str(tmp_path / "orphans")
    counts = jobs.orphan_parameter_rows(spark, sf001, quarantine=out)
    total = sum(r["orphan_rows"] for r in counts.collect())
    assert spark.read.parquet(out).count() == total > 0
