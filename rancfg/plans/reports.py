"""Site reports over the LTE inventory and the 3G cell table.

Each report covers every site in one job; ``sites`` narrows it to a list of
site codes (or a DataFrame of them). The inputs may come from a live build
or from a saved snapshot: the reports only need the cell-table columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rancfg.functions.columns import distinct_text, layer_rank
from rancfg.functions.labels import LAYER_LABELS
from rancfg.plans.sites import for_sites

Sites = Iterable[str] | DataFrame | None

# Hardware settings the layer check renders, in report order.
HARDWARE_COLUMNS = ("RMOD", "Rfsharing", "TXRX", "dlMimoMode", "pMax", "FreqBW")


def site_ips(lte: DataFrame, umts: DataFrame, sites: Sites = None) -> DataFrame:
    """``(Site, tech, IP)``: each site's distinct LTE addresses, then its
    distinct 3G addresses.

    The two parts are concatenated without removing duplicates, so an
    address both technologies use on a site appears once per technology. A
    NULL address counts as one value; rows with a NULL site are left out.
    """
    lte_part = (
        for_sites(lte, sites)
        .select("Site", F.lit("LTE").alias("tech"), "IP")
        .distinct()
    )
    umts_part = (
        for_sites(umts, sites)
        .select("Site", F.lit("3G").alias("tech"), F.col("wbts_btsip_address").alias("IP"))
        .distinct()
    )
    return lte_part.unionByName(umts_part)


def layer_settings(rows: DataFrame) -> DataFrame:
    """Row count and settings of each (Site, Layer) pair, a NULL layer included."""
    return rows.groupBy("Site", "Layer").agg(
        F.count(F.lit(1)).alias("ID"),
        *[distinct_text(c).alias(c) for c in HARDWARE_COLUMNS],
    )


def hardware_check(lte: DataFrame, sites: Sites = None) -> DataFrame:
    """Per (site, layer): the row count and each hardware setting's distinct
    values as sorted text.

    Groups are the observed (Site, Layer) pairs with both set. ``ID`` counts
    rows, repeats included. More than one value in a setting reveals a
    mismatch within the layer; a NULL shows as ``nan``. One aggregation,
    whose per-group sets are bounded by the few distinct settings of a layer.
    """
    return layer_settings(for_sites(lte, sites).where(F.col("Layer").isNotNull()))


def hardware_check_dense(lte: DataFrame, sites: Sites = None) -> DataFrame:
    """The hardware check with every layer listed for every site.

    Each non-NULL site of the inventory gets one row per layer label; layers
    without cells have ``ID = 0`` and NULL settings. ``layer_rank`` is the
    label's position in the layer order. The inventory is aggregated once; a
    site then gathers at most one row per layer, and one for cells without.
    """
    found = layer_settings(for_sites(lte, sites))
    by_site = found.groupBy("Site").agg(
        F.collect_list(F.struct("Layer", "ID", *HARDWARE_COLUMNS)).alias("found")
    )
    labels = F.array(*[F.lit(label) for label in LAYER_LABELS])
    grid = by_site.select("Site", "found", F.posexplode(labels).alias("rank", "Layer"))
    check = F.get(F.filter("found", lambda x: x["Layer"] == F.col("Layer")), F.lit(0))
    out = grid.select("Site", "Layer", (F.col("rank") + 1).alias("layer_rank"), check.alias("check"))
    return out.select(
        "Site",
        "Layer",
        "layer_rank",
        F.coalesce(F.col("check.ID"), F.lit(0).cast("bigint")).alias("ID"),
        *[F.col(f"check.{c}") for c in HARDWARE_COLUMNS],
    )


# Column layout of the combined cell sheet: (sheet column, LTE column, 3G column).
CELL_SHEET_LAYOUT = (
    ("MRBTS/WBTS", "MRBTS", "co_dn"),
    ("Site Name", "Site", "Site"),
    ("Sector Name", "CellName", "co_name"),
    ("Cell ID", "eutraCelId", "wcel_c_id"),
    ("Freq/BW", "FreqBW", "wcel_uarfcn"),
    ("PCI/PSC", "phyCellId", "wcel_pri_scr_code"),
    ("administrativeState", "administrativeState", "wcel_acs_31"),
    ("cellBarred", "cellBarred", "wcel_cell_barred"),
    ("primPlmnCellres", "primPlmnCellres", "wcel_cell_reserved"),
)


def cell_sheet(lte: DataFrame, umts: DataFrame, sites: Sites = None) -> DataFrame:
    """LTE and 3G cells of the sites under one nine-column layout.

    LTE rows first, then 3G rows (``tech_rank`` 1 and 2 give that order when
    sorting); the two label vocabularies are kept as they are. The 3G channel
    number becomes text so that it shares the ``Freq/BW`` column.
    """
    lte_rows = for_sites(lte, sites).select(
        *[F.col(src).alias(name) for name, src, _ in CELL_SHEET_LAYOUT],
        F.lit(1).alias("tech_rank"),
    )
    umts_rows = for_sites(umts, sites).select(
        *[
            (F.col(src).cast("string") if name == "Freq/BW" else F.col(src)).alias(name)
            for name, _, src in CELL_SHEET_LAYOUT
        ],
        F.lit(2).alias("tech_rank"),
    )
    return lte_rows.unionByName(umts_rows)


def ordered_hardware_check(check: DataFrame) -> DataFrame:
    """The hardware check in report order: by site, then layers in their
    category order (not alphabetical). ``position`` numbers a site's rows
    from 1; the window per site holds at most eleven rows, one per layer."""
    ranked = check.withColumn("layer_rank", layer_rank("Layer"))
    w = Window.partitionBy("Site").orderBy("layer_rank")
    return ranked.withColumn("position", F.row_number().over(w)).orderBy("Site", "position")


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as tab-separated text with a header (one folder of part
    files) to a new folder; an existing ``path`` is an error, never replaced.
    Leading and trailing spaces in values are kept."""
    (
        df.write.option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_site_reports(
    lte: DataFrame, umts: DataFrame, out_root: str, sites: Sites = None
) -> dict[str, str]:
    """Write the IP list, hardware check and cell sheet of the sites as
    tab-separated text under ``out_root``; returns the written folders."""
    root = out_root.rstrip("/")
    reports = {
        "site_ips": site_ips(lte, umts, sites),
        "hardware_check": hardware_check(lte, sites),
        "cell_sheet": cell_sheet(lte, umts, sites).drop("tech_rank"),
    }
    written = {}
    for name, df in reports.items():
        path = f"{root}/{name}"
        write_report(df, path)
        written[name] = path
    return written


# Reference SQL (DuckDB dialect) over views named ``lte_inventory`` and
# ``umts_cells`` holding the two cell tables.

SITE_IP_REPORT_SQL = """
SELECT DISTINCT Site, 'LTE' AS tech, IP FROM lte_inventory WHERE Site IS NOT NULL
UNION ALL
SELECT DISTINCT Site, '3G' AS tech, wbts_btsip_address AS IP FROM umts_cells WHERE Site IS NOT NULL
"""


def _distinct_text_sql(c: str) -> str:
    joined = f"array_to_string(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL))::VARCHAR[]), ', ')"
    return (
        f"CASE WHEN count({c}) = 0 THEN 'nan' "
        f"WHEN count(*) > count({c}) THEN {joined} || ', nan' ELSE {joined} END"
    )


SITE_HARDWARE_CHECK_SQL = (
    "SELECT Site, Layer, count(*) AS ID, "
    + ", ".join(f"{_distinct_text_sql(c)} AS {c}" for c in HARDWARE_COLUMNS)
    + " FROM lte_inventory WHERE Site IS NOT NULL AND Layer IS NOT NULL GROUP BY Site, Layer"
)

_LAYER_LIST_SQL = ", ".join(f"'{x}'" for x in LAYER_LABELS)

SITE_HARDWARE_CHECK_DENSE_SQL = f"""
WITH h AS ({SITE_HARDWARE_CHECK_SQL}),
s AS (SELECT DISTINCT Site FROM lte_inventory WHERE Site IS NOT NULL),
g AS (
  SELECT s.Site, l.Layer, CAST(l.layer_rank AS INTEGER) AS layer_rank
  FROM s, (SELECT unnest([{_LAYER_LIST_SQL}]) AS Layer,
                  unnest(range(1, {len(LAYER_LABELS) + 1})) AS layer_rank) l
)
SELECT g.Site, g.Layer, g.layer_rank, COALESCE(h.ID, 0) AS ID,
  {", ".join(f"h.{c}" for c in HARDWARE_COLUMNS)}
FROM g LEFT JOIN h ON g.Site = h.Site AND g.Layer = h.Layer
"""

SITE_CELL_SHEET_SQL = """
SELECT MRBTS AS "MRBTS/WBTS", Site AS "Site Name", CellName AS "Sector Name",
  eutraCelId AS "Cell ID", FreqBW AS "Freq/BW", phyCellId AS "PCI/PSC",
  administrativeState, cellBarred, primPlmnCellres, 1 AS tech_rank
FROM lte_inventory WHERE Site IS NOT NULL
UNION ALL
SELECT co_dn, Site, co_name, wcel_c_id, CAST(wcel_uarfcn AS VARCHAR), wcel_pri_scr_code,
  wcel_acs_31, wcel_cell_barred, wcel_cell_reserved, 2
FROM umts_cells WHERE Site IS NOT NULL
"""

SORT_REPORT_SQL = f"""
WITH h AS ({SITE_HARDWARE_CHECK_SQL})
SELECT h.*, CASE Layer {" ".join(f"WHEN '{x}' THEN {i + 1}" for i, x in enumerate(LAYER_LABELS))} END AS layer_rank,
  row_number() OVER (PARTITION BY Site ORDER BY CASE Layer {" ".join(f"WHEN '{x}' THEN {i + 1}" for i, x in enumerate(LAYER_LABELS))} END) AS position
FROM h
"""
