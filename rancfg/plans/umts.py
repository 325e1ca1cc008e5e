"""The 3G cell table and the per-site 3G lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.functions import labels
from rancfg.functions.columns import decode, site_of
from rancfg.operators.objects import ACTIVE, active, keyed_objects, with_object, with_parent
from rancfg.plans.sites import for_sites
from rancfg.sources.schemas import UMTS_CELLS

Tables = Mapping[str, DataFrame]


def umts_cells(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """The 10-column 3G cell table.

    One row per configured WCEL row, its registry row and a configured WBTS
    row of its registry parent (both joins inner; repeats multiply).
    ``co_dn`` holds only the WBTS number from the cell's DN, which repeats
    across RNCs; rows without one are dropped. The name comes from the
    registry and the address from the parent node.
    """
    wcel = with_object(
        active(tables["c_rnc_wcel"], conf_id), keyed_objects(tables), "co_name", "key_wbts"
    )
    wbts = active(tables["c_rnc_wbts"], conf_id).select(
        "obj_gid", "conf_id", "wbts_btsip_address"
    )
    cells = with_parent(wcel, wbts)
    out = cells.select(
        F.col("key_wbts").alias("co_dn"),
        site_of("co_name").alias("Site"),
        "co_name",
        "wcel_c_id",
        "wcel_uarfcn",
        "wcel_pri_scr_code",
        decode("wcel_acs_31", labels.UMTS_ADMIN_STATE).alias("wcel_acs_31"),
        decode("wcel_cell_barred", labels.UMTS_CELL_BARRED).alias("wcel_cell_barred"),
        decode("wcel_cell_reserved", labels.UMTS_CELL_RESERVED).alias("wcel_cell_reserved"),
        "wbts_btsip_address",
    ).where(F.col("co_dn").isNotNull())
    return out.select(*UMTS_CELLS.fieldNames())


def umts_site(umts: DataFrame, sites: Iterable[str] | DataFrame | None) -> DataFrame:
    """All 3G cell columns of the given sites, with ``Site`` moved last."""
    rows = for_sites(umts, sites)
    rest = [c for c in UMTS_CELLS.fieldNames() if c != "Site"]
    return rows.select(*rest, "Site")


# Reference SQL (DuckDB dialect) for the 3G cell table, over the source
# tables registered as views under their own names.
UMTS_CELLS_SQL = """
SELECT NULLIF(regexp_extract(o.co_dn, 'WBTS-([0-9]+)', 1), '') AS co_dn,
  substring(o.co_name, 2, 8) AS Site, o.co_name, w.wcel_c_id, w.wcel_uarfcn,
  w.wcel_pri_scr_code,
  CASE w.wcel_acs_31 WHEN 0 THEN 'Locked' WHEN 1 THEN 'Unlocked' END AS wcel_acs_31,
  CASE w.wcel_cell_barred WHEN 0 THEN 'Barred' WHEN 1 THEN 'Not barred' END AS wcel_cell_barred,
  CASE w.wcel_cell_reserved WHEN 0 THEN 'Reserved' WHEN 1 THEN 'Not reserved' END AS wcel_cell_reserved,
  b.wbts_btsip_address
FROM c_rnc_wcel w JOIN ctp_common_objects o ON w.obj_gid = o.co_gid
JOIN c_rnc_wbts b ON b.obj_gid = o.co_parent_gid AND b.conf_id = 1
WHERE w.conf_id = 1 AND regexp_matches(o.co_dn, 'WBTS-[0-9]')
"""

# Every 3G cell with a site, Site last (the lookup over all of the dump's sites).
UMTS_SITE_LOOKUP_SQL = f"""
SELECT co_dn, co_name, wcel_c_id, wcel_uarfcn, wcel_pri_scr_code, wcel_acs_31,
  wcel_cell_barred, wcel_cell_reserved, wbts_btsip_address, Site
FROM ({UMTS_CELLS_SQL}) AS u WHERE Site IS NOT NULL
"""
