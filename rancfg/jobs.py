"""Ready-to-run jobs: each takes a session and the folder of a configuration
dump (the ten tables as ``<name>.parquet``) and returns the job's DataFrame.

These are thin compositions of the builders, reports and audits; callers
with other sources (JDBC, other formats, snapshots) call those directly with
their own tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rancfg.plans import addresses, archive, audits, changes, codes, entry, inventory, neighbours, network, reports, rollout, tuning, umts
from rancfg.session import checkpoint_dir
from rancfg.sources import snapshots
from rancfg.sources.schemas import REGISTRY
from rancfg.sources.tables import read_tables

def _work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


# The plan id used by the plan-inventory job when none is given.
DEFAULT_PLAN = 2


def prepared_tables(spark: SparkSession, root: str):
    """Source tables whose keyed registry is computed once for the job.

    Used by jobs that join the registry several times (the inventory joins it
    six times, the site reports seven): the registry is then scanned, keyed
    and shuffled once instead of once per join.
    """
    return read_tables(spark, root).with_keyed_objects()


def _saved(cells: DataFrame, tech: str, store: str | None, run_date: dt.date | None) -> DataFrame:
    """``cells``; with a ``store``, saved there as the snapshot of ``run_date``
    (today by default) and read back."""
    if store is None:
        return cells
    date = run_date or dt.date.today()
    snapshots.write_snapshot(cells, store, tech, date)
    return snapshots.select_snapshot(snapshots.read_snapshots(cells.sparkSession, store, tech), date)


def lte_inventory(
    spark: SparkSession, root: str, store: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """The 18-column LTE cell inventory of the active configuration, saved as
    the snapshot of ``run_date`` if a ``store`` is given."""
    return _saved(inventory.lte_inventory(prepared_tables(spark, root)), "LTE", store, run_date)


def lte_inventory_for_plan(
    spark: SparkSession, root: str, conf_id: int = DEFAULT_PLAN
) -> DataFrame:
    """The LTE cell inventory computed for a planned configuration."""
    return inventory.lte_inventory(prepared_tables(spark, root), conf_id)


def lte_cells(spark: SparkSession, root: str) -> DataFrame:
    """The first 14 inventory columns: carriers with cell and SIB settings."""
    return inventory.lte_cells(read_tables(spark, root))


def cell_txrx(spark: SparkSession, root: str) -> DataFrame:
    """Antenna signature per LTE local cell."""
    return inventory.cell_txrx(read_tables(spark, root))


def node_ips(spark: SparkSession, root: str) -> DataFrame:
    """Management address rows per LTE node."""
    return inventory.node_ips(read_tables(spark, root))


def node_radio_modules(spark: SparkSession, root: str) -> DataFrame:
    """Counted radio-module products per LTE node."""
    return inventory.node_radio_modules(read_tables(spark, root))


def node_rf_sharing(spark: SparkSession, root: str) -> DataFrame:
    """RF-sharing label per MNL_R row of an LTE node."""
    return inventory.node_rf_sharing(read_tables(spark, root))


def umts_cells(
    spark: SparkSession, root: str, store: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """The 10-column 3G cell table, saved as the snapshot of ``run_date`` if a
    ``store`` is given."""
    return _saved(umts.umts_cells(read_tables(spark, root)), "3G", store, run_date)


def umts_site_lookup(
    spark: SparkSession, root: str, sites: list[str] | DataFrame | None = None
) -> DataFrame:
    """3G cells of the given sites, ``Site`` last; without a site list, every
    3G cell with a site."""
    return umts.umts_site(umts.umts_cells(read_tables(spark, root)), sites)


def _cell_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tables = prepared_tables(spark, root)
    return inventory.lte_inventory(tables), umts.umts_cells(tables)


def site_ip_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct LTE then 3G node addresses of every site."""
    lte, cells3g = _cell_tables(spark, root)
    return reports.site_ips(lte, cells3g)


def site_hardware_check(spark: SparkSession, root: str) -> DataFrame:
    """Per site and observed layer: row count and distinct hardware settings."""
    return reports.hardware_check(inventory.lte_inventory(prepared_tables(spark, root)))


def site_hardware_check_dense(spark: SparkSession, root: str) -> DataFrame:
    """The hardware check with all eleven layers for every site."""
    return reports.hardware_check_dense(
        inventory.lte_inventory(prepared_tables(spark, root))
    )


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """The hardware check in report order, with each row's position within
    its site (layers in category order)."""
    return reports.ordered_hardware_check(
        reports.hardware_check(inventory.lte_inventory(prepared_tables(spark, root)))
    )


def site_cell_sheet(spark: SparkSession, root: str) -> DataFrame:
    """LTE and 3G cells of every site under the nine-column sheet layout."""
    lte, cells3g = _cell_tables(spark, root)
    return reports.cell_sheet(lte, cells3g)


def lte_label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Label of every LTE code found in the active rows, with row counts."""
    return codes.lte_label_codes(read_tables(spark, root))


def unknown_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Active codes that no label covers."""
    return codes.unknown_code_audit(read_tables(spark, root))


# Audits ---------------------------------------------------------------------


def _quarantine(spark: SparkSession, name: str, quarantine: str | None) -> str:
    """Where a job writes its set-aside rows: the given (new) folder, else a
    fresh folder for this run under the session's shared checkpoint folder."""
    return quarantine or _work_dir(spark, f"quarantine/{name}-{uuid.uuid4().hex[:12]}")


def orphan_parameter_rows(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Per table: active rows without a registry row; the rows are written
    to the quarantine folder."""
    return audits.orphan_parameter_rows(
        read_tables(spark, root), quarantine=_quarantine(spark, "orphan_parameter_rows", quarantine)
    )


def unresolvable_dn_rows(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Active rows whose DN lacks a needed id; written to the quarantine."""
    return audits.unresolvable_dn_rows(
        read_tables(spark, root), quarantine=_quarantine(spark, "unresolvable_dn_rows", quarantine)
    )


def cell_name_site_anomalies(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Cell names without a clean site code; written to the quarantine."""
    return audits.cell_name_site_anomalies(
        read_tables(spark, root),
        quarantine=_quarantine(spark, "cell_name_site_anomalies", quarantine),
    )


def inventory_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    """LTE cells the inventory drops, with the reasons."""
    return audits.inventory_drop_audit(prepared_tables(spark, root))


def duplicate_parameter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parameter keys held by two or more rows."""
    return audits.duplicate_parameter_rows(read_tables(spark, root))


def parameter_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, objects, registry coverage and NULLs per table and configuration."""
    return audits.parameter_table_profile(read_tables(spark, root))


def nodes_with_multiple_ips(spark: SparkSession, root: str) -> DataFrame:
    """LTE nodes with more than one address row."""
    return audits.nodes_with_multiple_ips(prepared_tables(spark, root))


def plan_vs_actual_changes(
    spark: SparkSession, root: str, plan: int = DEFAULT_PLAN
) -> DataFrame:
    """Values a plan would change compared with the active configuration."""
    return audits.plan_vs_actual_changes(read_tables(spark, root), plan)


def planned_only_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects present only in planned configurations."""
    return audits.planned_only_objects(read_tables(spark, root))


def registry_dn_keys(spark: SparkSession, root: str) -> DataFrame:
    """Node, cell, local-cell and 3G-node numbers of each registry DN."""
    return audits.registry_dn_keys(read_tables(spark, root)[REGISTRY])


def registry_parent_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Registry objects with a missing parent or a DN that does not extend
    the parent's DN."""
    return audits.registry_parent_consistency(read_tables(spark, root)[REGISTRY])


def wbts_number_reuse(spark: SparkSession, root: str) -> DataFrame:
    """3G node numbers used under several RNCs."""
    return audits.wbts_number_reuse(read_tables(spark, root)[REGISTRY])


def registry_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registry objects per class."""
    return audits.registry_class_counts(read_tables(spark, root)[REGISTRY])


# Network summaries ------------------------------------------------------------


def eutra_cell_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """LTE cell identities used by more than one cell."""
    return network.eutra_cell_id_collisions(inventory.lte_cells(read_tables(spark, root)))


def pci_psc_conflicts_per_site(spark: SparkSession, root: str) -> DataFrame:
    """PCI/PSC codes repeated on one carrier of a site."""
    t = prepared_tables(spark, root)
    return network.pci_psc_conflicts(inventory.lte_cells(t), umts.umts_cells(t))


def approx_distinct_sites_per_layer(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sites per LTE layer."""
    return network.approx_distinct_sites_per_layer(inventory.lte_inventory(prepared_tables(spark, root)))


def approx_cells_per_node_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of cells per LTE node."""
    return network.approx_cells_per_node_quantiles(inventory.lte_cells(read_tables(spark, root)))


def ip_conflicts_across_sites(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that appear on more than one site."""
    return network.ip_conflicts_across_sites(network.ip_report_for(prepared_tables(spark, root)))


def shared_ip_lte_3g(spark: SparkSession, root: str) -> DataFrame:
    """Site addresses used by both the LTE and the 3G node."""
    return network.shared_ip_lte_3g(network.ip_report_for(prepared_tables(spark, root)))


def txrx_signature_distribution(spark: SparkSession, root: str) -> DataFrame:
    """LTE cells per layer and antenna signature."""
    return network.txrx_signature_distribution(inventory.lte_inventory(prepared_tables(spark, root)))


def module_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Radio modules and nodes per product."""
    return network.module_product_totals(inventory.module_rows(read_tables(spark, root)))


def rf_sharing_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nodes per RF-sharing mode."""
    return network.rf_sharing_distribution(inventory.node_rf_sharing(read_tables(spark, root)))


def mimo_mode_by_layer(spark: SparkSession, root: str) -> DataFrame:
    """LTE cells per layer and MIMO mode."""
    return network.mimo_mode_by_layer(inventory.lte_cells(read_tables(spark, root)))


def frequency_usage(spark: SparkSession, root: str) -> DataFrame:
    """Cells and sites per LTE and 3G carrier."""
    t = prepared_tables(spark, root)
    return network.frequency_usage(inventory.lte_cells(t), umts.umts_cells(t))


def site_cell_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Locked and barred cell counts per site."""
    t = prepared_tables(spark, root)
    return network.site_cell_state_counts(inventory.lte_cells(t), umts.umts_cells(t))


def site_lte_bandwidth_totals(spark: SparkSession, root: str) -> DataFrame:
    """Configured LTE bandwidth per site and layer."""
    return network.site_lte_bandwidth_totals(network.cell_bandwidths(read_tables(spark, root)))


def node_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per LTE node with cells, sites, modules, RF sharing and IPs."""
    t = prepared_tables(spark, root)
    return network.node_summary(
        inventory.lte_cells(t),
        inventory.node_radio_modules(t),
        inventory.node_rf_sharing(t),
        inventory.node_ips(t),
    )


def site_technology_coverage(spark: SparkSession, root: str) -> DataFrame:
    """LTE and 3G cells and nodes per site."""
    lte, cells3g = _cell_tables(spark, root)
    return network.site_technology_coverage(lte, cells3g)


def layer_parameter_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Site layers whose cells disagree on a setting."""
    return network.layer_parameter_mismatch(inventory.lte_inventory(prepared_tables(spark, root)))


def network_layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """LTE cells, sites and nodes per layer."""
    return network.network_layer_summary(inventory.lte_inventory(prepared_tables(spark, root)))


def multi_site_nodes(spark: SparkSession, root: str) -> DataFrame:
    """LTE nodes whose cells carry several site codes."""
    return network.multi_site_nodes(inventory.lte_cells(read_tables(spark, root)))


def sites_with_multiple_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Sites served by more than one node of a technology."""
    t = prepared_tables(spark, root)
    return network.sites_with_multiple_nodes(inventory.lte_cells(t), umts.umts_cells(t))


def site_node_map(spark: SparkSession, root: str) -> DataFrame:
    """LTE and 3G node numbers per site."""
    t = prepared_tables(spark, root)
    return network.site_node_map(inventory.lte_cells(t), umts.umts_cells(t))


def umts_rnc_summary(spark: SparkSession, root: str) -> DataFrame:
    """3G nodes, cells and sites per RNC."""
    return network.umts_rnc_summary(read_tables(spark, root))


def registry_ancestor_paths(spark: SparkSession, root: str) -> DataFrame:
    """Root object, depth and status of every registry object's chain."""
    return audits.registry_ancestor_paths(read_tables(spark, root)[REGISTRY])


def node_subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Objects under each LTE or 3G node, over all levels."""
    return audits.node_subtree_sizes(read_tables(spark, root)[REGISTRY])


# Report export and entry point ----------------------------------------------



def site_reports_export(
    spark: SparkSession, root: str, out_root: str | None = None, sites=None
) -> DataFrame:
    """Write the three site reports as tab-separated text (by default under
    the session's shared folder) and return ``(report, rows)`` read back
    from the written files."""
    out = out_root or _work_dir(spark, f"exports/site_reports-{uuid.uuid4().hex[:12]}")
    # All three reports read the same tables, so these are computed once.
    lte, cells3g = (t.checkpoint() for t in _cell_tables(spark, root))
    written = reports.export_site_reports(lte, cells3g, out, sites)
    counts = [
        spark.read.option("sep", "\t").option("header", True).csv(path)
        .groupBy().count().selectExpr(f"'{name}' AS report", "count AS rows")
        for name, path in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def site_report_entry(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    run_date: dt.date | None = None,
    sites=None,
    mode: str = "live",
    report: str = "cell_sheet",
) -> DataFrame:
    """One of the three site reports (``site_ips``, ``hardware_check`` or
    ``cell_sheet``) from the chosen source.

    ``"live"`` pulls the dump, saves it as the ``run_date`` snapshot (today by
    default) and reports from that snapshot alone; ``"latest"`` and ``"dated"``
    (the one of ``run_date``) read a snapshot saved in ``store`` before.
    Without a ``store``, a live pull is saved in a new folder of its own."""
    if mode == "live":
        store = store or _work_dir(spark, f"snapshots-{uuid.uuid4().hex[:12]}")
        run_date = run_date or dt.date.today()
        entry.cell_tables(spark, "live", read_tables(spark, root).with_keyed_objects(), store, save_date=run_date)
        mode = "dated"
    lte, cells3g = entry.cell_tables(spark, mode, store=store, date=run_date)
    return entry.site_reports(lte, cells3g, sites)[report]


# Archived dumps and planned changes ------------------------------------------

# The plan id of new nodes used when none is given.
DEFAULT_ROLLOUT = 5


def archived_site_reports(spark: SparkSession, root: str, date: dt.date | str | None = None) -> DataFrame:
    """The three site reports from archived dump lines: the newest dumps, or
    those of ``date``."""
    lte, cells3g = (spark.read.parquet(f"{root}/{tech}_dump_archive.parquet") for tech in ("lte", "umts"))
    return archive.archived_site_reports(lte, cells3g, date)


def cell_setting_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each archived LTE cell kept a setting's value."""
    return archive.cell_setting_history(spark.read.parquet(f"{root}/lte_dump_archive.parquet"))


def site_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """A proposed site for every cell whose name has no clean site code."""
    return audits.site_code_repair(read_tables(spark, root))


def plan_activation_impact(spark: SparkSession, root: str, plan: int = DEFAULT_PLAN) -> DataFrame:
    """The inventory values of each cell that activating a plan would change."""
    return rollout.activation_impact(prepared_tables(spark, root), plan)


def rollout_inventory(spark: SparkSession, root: str, plan: int = DEFAULT_ROLLOUT) -> DataFrame:
    """The LTE inventory of planned new nodes."""
    return rollout.rollout_inventory(spark.read.parquet(f"{root}/rollout_objects.parquet"), plan)


def rollout_conflict_check(spark: SparkSession, root: str, plan: int = DEFAULT_ROLLOUT) -> DataFrame:
    """Addresses and cell identities of planned new nodes that are in use."""
    return rollout.rollout_conflicts(spark.read.parquet(f"{root}/rollout_objects.parquet"), read_tables(spark, root), plan)


def lte_inventory_as_of(spark: SparkSession, root: str, moment: dt.datetime | None = None) -> DataFrame:
    """The LTE inventory with the change notices up to ``moment`` applied, all
    of them by default."""
    notices = spark.read.parquet(f"{root}/config_changes.parquet")
    later = changes.tables_as_of(read_tables(spark, root), notices, moment)
    return inventory.lte_inventory(later.with_keyed_objects())


# Network planning --------------------------------------------------------------


def lte_neighbour_repair(spark: SparkSession, root: str) -> DataFrame:
    """The handover relations to remove and to add."""
    relations = spark.read.parquet(f"{root}/lte_neighbours.parquet")
    return neighbours.neighbour_repair(read_tables(spark, root)["c_lte_lncel"], relations)


def physical_cell_id_plan(spark: SparkSession, root: str) -> DataFrame:
    """New physical cell ids for the LTE cells that clash with a neighbour."""
    relations = spark.read.parquet(f"{root}/lte_neighbours.parquet")
    return neighbours.physical_cell_id_plan(read_tables(spark, root)["c_lte_lncel"], relations)


def node_address_blocks(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The shortest list of address blocks that covers the node addresses;
    texts that are no valid address are written to the quarantine folder."""
    tables = read_tables(spark, root)
    found = addresses.node_addresses(tables["c_lte_ipno"], tables["c_rnc_wbts"])
    found.where("number is null").select("obj_gid", "address").write.parquet(_quarantine(spark, "node_address_blocks", quarantine))
    return addresses.address_blocks(found)


def cell_tuning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cell settings that normally go together, and the cells that deviate."""
    return tuning.setting_rules(spark.read.parquet(f"{root}/lte_cell_tuning.parquet"))
