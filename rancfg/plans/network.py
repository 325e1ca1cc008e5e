"""Network-wide summaries and consistency checks over the cell tables.

Inputs are the LTE carrier table (``lte_cells``), the LTE inventory, the 3G
cell table and the node tables, whichever a summary needs. Distinct counts
over a hot key (the hub node) run as Spark's two-phase distinct aggregation,
which de-duplicates on (key, value) before counting per key; a 3G cell is the
``(co_dn, co_name, wcel_c_id)`` triple and is counted as one struct value, so
a NULL field still counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.functions.columns import (
    bandwidth_mhz,
    cell_key,
    count_distinct_with_null,
    distinct_text,
    layer_of,
    layer_rank,
    site_of,
    sorted_set,
)
from rancfg.operators.objects import ACTIVE, active, keyed_objects, with_object
from rancfg.plans import inventory
from rancfg.functions.labels import LAYER_LABELS
from rancfg.plans.reports import (
    HARDWARE_COLUMNS,
    SITE_HARDWARE_CHECK_SQL,
    SITE_IP_REPORT_SQL,
    site_ips,
)
from rancfg.plans.sqltext import with_views
from rancfg.plans.umts import UMTS_CELLS_SQL, umts_cells

Tables = Mapping[str, DataFrame]

UMTS_CELL = ("co_dn", "co_name", "wcel_c_id")


def umts_cell() -> Column:
    """A 3G cell as one value: the (node number, name, cell id) triple."""
    return F.struct(*UMTS_CELL)


def eutra_cell_id_collisions(cells: DataFrame) -> DataFrame:
    """Cell identities carried by two or more distinct cells."""
    pairs = cells.where(F.col("eutraCelId").isNotNull()).select("eutraCelId", "CELLID")
    return (
        pairs.groupBy("eutraCelId")
        .agg(F.count_distinct("CELLID").alias("cells"), sorted_set("CELLID").alias("cellids"))
        .where(F.col("cells") >= 2)
    )


def pci_psc_conflicts(cells: DataFrame, umts: DataFrame) -> DataFrame:
    """Physical cell ids (LTE) and scrambling codes (3G) used by two or more
    cells of one site on the same carrier."""
    lte = cells.select(
        F.lit("LTE").alias("tech"),
        "Site",
        F.col("FreqBW").alias("carrier"),
        F.col("phyCellId").alias("code"),
        F.to_json(F.struct(F.col("CELLID"))).alias("cell"),
    )
    u3g = umts.select(
        F.lit("3G").alias("tech"),
        "Site",
        F.col("wcel_uarfcn").cast("string").alias("carrier"),
        F.col("wcel_pri_scr_code").alias("code"),
        F.to_json(umts_cell()).alias("cell"),
    )
    rows = lte.unionByName(u3g).where(
        F.col("Site").isNotNull() & F.col("carrier").isNotNull() & F.col("code").isNotNull()
    )
    return (
        rows.groupBy("tech", "Site", "carrier", "code")
        .agg(F.count_distinct("cell").alias("cells"))
        .where(F.col("cells") >= 2)
    )


def approx_distinct_sites_per_layer(lte: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct sites per layer (NULL layer included) from an HLL
    sketch per layer: a fixed-size, mergeable summary, so the layer groups do
    not gather their sites. While a sketch holds few values it keeps them as
    a list and counts them exactly; with ``lg_k = 12`` the relative error of
    larger counts is about 1.6%. Sketches pass over empty text, so every code
    gets a fixed first character."""
    return lte.groupBy("Layer").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "Site"), lg_k)).alias("sites_approx")
    )


QUANTILES = (0.5, 0.9, 0.99, 1.0)


def approx_cells_per_node_quantiles(
    cells: DataFrame, quantiles=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of cells per node (``percentile_approx`` with rank
    error ``1/accuracy``); the 1.0 quantile is the exact maximum."""
    per_node = cells.groupBy("MRBTS").agg(F.count_distinct("CELLID").alias("c"))
    qs = [q for q in quantiles if q < 1.0]
    summary = per_node.agg(
        F.percentile_approx("c", qs, accuracy).alias("values"), F.max("c").alias("top")
    )
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("values")[i].alias("cells")) for i, q in enumerate(qs)]
    if 1.0 in quantiles:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("cells")))
    return summary.select(F.inline(F.array(*pairs))).where(F.col("cells").isNotNull())


def ip_conflicts_across_sites(ip_report: DataFrame) -> DataFrame:
    """Addresses found on two or more sites (both technologies together)."""
    rows = ip_report.where(F.col("IP").isNotNull())
    return (
        rows.groupBy("IP")
        .agg(
            F.count_distinct("Site").alias("sites"),
            sorted_set("Site").alias("site_list"),
            sorted_set("tech").alias("techs"),
        )
        .where(F.col("sites") >= 2)
    )


def shared_ip_lte_3g(ip_report: DataFrame) -> DataFrame:
    """(Site, IP) pairs listed for both LTE and 3G."""
    rows = ip_report.where(F.col("Site").isNotNull() & F.col("IP").isNotNull())
    return (
        rows.groupBy("Site", "IP")
        .agg(F.count_distinct("tech").alias("techs"))
        .where(F.col("techs") == 2)
        .drop("techs")
    )


def txrx_signature_distribution(lte: DataFrame) -> DataFrame:
    """Distinct cells per (layer, antenna signature)."""
    return lte.groupBy("Layer", "TXRX").agg(F.count_distinct("CELLID").alias("cells"))


def module_product_totals(modules: DataFrame) -> DataFrame:
    """Modules and nodes per product name, from ``(MRBTS, product)`` rows."""
    return modules.groupBy("product").agg(
        F.count(F.lit(1)).alias("modules"), F.count_distinct("MRBTS").alias("nodes")
    )


def rf_sharing_distribution(rf: DataFrame) -> DataFrame:
    """Rows and distinct nodes per RF-sharing label (NULL included)."""
    return rf.groupBy("Rfsharing").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("MRBTS").alias("nodes")
    )


def mimo_mode_by_layer(cells: DataFrame) -> DataFrame:
    """Distinct cells per (layer, MIMO mode), NULLs as values."""
    return cells.groupBy("Layer", "dlMimoMode").agg(F.count_distinct("CELLID").alias("cells"))


def frequency_usage(cells: DataFrame, umts: DataFrame) -> DataFrame:
    """Cells and sites per carrier: LTE channel/bandwidth labels and 3G
    channel numbers (NULL carrier included)."""
    lte = cells.groupBy(F.col("FreqBW").alias("carrier")).agg(
        F.count_distinct("CELLID").alias("cells"), F.count_distinct("Site").alias("sites")
    )
    u3g = umts.groupBy(F.col("wcel_uarfcn").cast("string").alias("carrier")).agg(
        F.count_distinct(umts_cell()).alias("cells"), F.count_distinct("Site").alias("sites")
    )
    return lte.select(F.lit("LTE").alias("tech"), "*").unionByName(
        u3g.select(F.lit("3G").alias("tech"), "*")
    )


def site_cell_state_counts(cells: DataFrame, umts: DataFrame) -> DataFrame:
    """Per site: LTE cells and how many are locked or barred, and the same
    for 3G. Each technology is aggregated per site, then the two are stacked
    and summed, which avoids a full outer join."""
    counts = ("lte_cells", "lte_locked", "lte_barred", "umts_cells", "umts_locked", "umts_barred")
    zero = F.lit(0).cast("bigint")
    lte = cells.where(F.col("Site").isNotNull()).groupBy("Site").agg(
        F.count_distinct("CELLID").alias("lte_cells"),
        F.count_distinct(F.when(F.col("administrativeState") == "locked", F.col("CELLID"))).alias("lte_locked"),
        F.count_distinct(F.when(F.col("cellBarred") == "barred", F.col("CELLID"))).alias("lte_barred"),
    )
    u3g = umts.where(F.col("Site").isNotNull()).groupBy("Site").agg(
        F.count_distinct(umts_cell()).alias("umts_cells"),
        F.count_distinct(F.when(F.col("wcel_acs_31") == "Locked", umts_cell())).alias("umts_locked"),
        F.count_distinct(F.when(F.col("wcel_cell_barred") == "Barred", umts_cell())).alias("umts_barred"),
    )
    stacked = lte.select("Site", *[F.col(c) if c.startswith("lte") else zero.alias(c) for c in counts]).unionByName(
        u3g.select("Site", *[F.col(c) if c.startswith("umts") else zero.alias(c) for c in counts])
    )
    return stacked.groupBy("Site").agg(*[F.sum(c).alias(c) for c in counts])


def cell_bandwidths(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(CELLID, Site, Layer, bw_mhz)`` per carrier row, the bandwidth as an
    exact decimal number of MHz."""
    rows = inventory.carrier_rows(tables, conf_id)
    name = F.col("lncel_cell_name")
    return rows.select(
        cell_key("MRBTS", "lncel_id").alias("CELLID"),
        site_of(name).alias("Site"),
        layer_of(F.col("lncel_id").try_cast("int")).alias("Layer"),
        bandwidth_mhz("lncel_fdd_dl_ch_bw").alias("bw_mhz"),
    )


def site_lte_bandwidth_totals(bandwidths: DataFrame) -> DataFrame:
    """Per (site, layer): cells, cells without a bandwidth, and the total MHz
    counting each cell once."""
    per_cell = (
        bandwidths.where(F.col("Site").isNotNull())
        .groupBy("Site", "Layer", "CELLID")
        .agg(F.max("bw_mhz").alias("bw"))
    )
    return per_cell.groupBy("Site", "Layer").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("bw").isNull()).alias("cells_without_bw"),
        F.coalesce(F.sum("bw"), F.lit(0)).cast("decimal(18,1)").alias("total_mhz"),
    )


def node_summary(
    cells: DataFrame, modules: DataFrame, rf: DataFrame, ips: DataFrame
) -> DataFrame:
    """One row per LTE node seen anywhere: its distinct cells and sites, its
    module text, RF-sharing labels and addresses. The four inputs are stacked
    into one frame and aggregated once per node."""
    parts = [
        cells.select("MRBTS", "CELLID", "Site"),
        modules.select("MRBTS", "RMOD"),
        rf.select("MRBTS", "Rfsharing"),
        ips.select("MRBTS", "IP"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy("MRBTS").agg(
        F.count_distinct("CELLID").alias("cells"),
        sorted_set("Site").alias("sites"),
        F.max("RMOD").alias("RMOD"),
        sorted_set("Rfsharing").alias("rf_sharing"),
        sorted_set("IP").alias("ips"),
    )


def site_technology_coverage(lte: DataFrame, umts: DataFrame) -> DataFrame:
    """Per site: LTE cells and nodes, 3G cells and nodes, and whether it has
    LTE only, 3G only or both."""
    zero = F.lit(0).cast("bigint")
    lte_part = lte.where(F.col("Site").isNotNull()).groupBy("Site").agg(
        F.count_distinct("CELLID").alias("lte_cells"), F.count_distinct("MRBTS").alias("lte_nodes")
    )
    u3g = umts.where(F.col("Site").isNotNull()).groupBy("Site").agg(
        F.count_distinct(umts_cell()).alias("umts_cells"), F.count_distinct("co_dn").alias("umts_nodes")
    )
    stacked = lte_part.select("Site", "lte_cells", "lte_nodes", zero.alias("umts_cells"), zero.alias("umts_nodes")).unionByName(
        u3g.select("Site", zero.alias("lte_cells"), zero.alias("lte_nodes"), "umts_cells", "umts_nodes")
    )
    sums = stacked.groupBy("Site").agg(
        *[F.sum(c).alias(c) for c in ("lte_cells", "lte_nodes", "umts_cells", "umts_nodes")]
    )
    coverage = (
        F.when((F.col("lte_cells") > 0) & (F.col("umts_cells") > 0), F.lit("both"))
        .when(F.col("lte_cells") > 0, F.lit("LTE only"))
        .otherwise(F.lit("3G only"))
    )
    return sums.withColumn("coverage", coverage)


def layer_parameter_mismatch(lte: DataFrame) -> DataFrame:
    """Site layers whose cells disagree on a hardware or radio setting: one
    row per (Site, Layer, setting) with two or more values (NULL counted as a
    value), with the hardware check's text of that setting."""
    rows = lte.where(F.col("Site").isNotNull() & F.col("Layer").isNotNull())
    agg = rows.groupBy("Site", "Layer").agg(
        *[count_distinct_with_null(c).alias(f"n_{c}") for c in HARDWARE_COLUMNS],
        *[distinct_text(c).alias(f"t_{c}") for c in HARDWARE_COLUMNS],
    )
    settings = F.array(
        *[
            F.struct(
                F.lit(c).alias("parameter"),
                F.col(f"n_{c}").cast("bigint").alias("n_values"),
                F.col(f"t_{c}").alias("values"),
            )
            for c in HARDWARE_COLUMNS
        ]
    )
    return agg.select("Site", "Layer", F.inline(settings)).where(F.col("n_values") >= 2)


def network_layer_summary(lte: DataFrame) -> DataFrame:
    """Distinct cells, sites and nodes per layer (NULL layer included)."""
    return lte.groupBy("Layer").agg(
        F.count_distinct("CELLID").alias("cells"),
        F.count_distinct("Site").alias("sites"),
        F.count_distinct("MRBTS").alias("nodes"),
    ).select("Layer", layer_rank("Layer").alias("layer_rank"), "cells", "sites", "nodes")


def multi_site_nodes(cells: DataFrame) -> DataFrame:
    """LTE nodes whose cells carry two or more site codes."""
    return (
        cells.groupBy("MRBTS")
        .agg(F.count_distinct("Site").alias("sites"), F.count_distinct("CELLID").alias("cells"))
        .where(F.col("sites") >= 2)
    )


def sites_with_multiple_nodes(cells: DataFrame, umts: DataFrame) -> DataFrame:
    """Sites served by two or more LTE nodes or two or more 3G nodes."""
    pairs = cells.select(F.lit("LTE").alias("tech"), "Site", F.col("MRBTS").alias("node")).unionByName(
        umts.select(F.lit("3G").alias("tech"), "Site", F.col("co_dn").alias("node"))
    )
    return (
        pairs.where(F.col("Site").isNotNull())
        .groupBy("tech", "Site")
        .agg(F.count_distinct("node").alias("nodes"), sorted_set("node").alias("node_list"))
        .where(F.col("nodes") >= 2)
    )


def site_node_map(cells: DataFrame, umts: DataFrame) -> DataFrame:
    """Per site: its LTE node numbers and its 3G node numbers."""
    pairs = cells.select("Site", F.col("MRBTS").alias("lte"), F.lit(None).cast("string").alias("umts")).unionByName(
        umts.select("Site", F.lit(None).cast("string").alias("lte"), F.col("co_dn").alias("umts"))
    )
    return (
        pairs.where(F.col("Site").isNotNull())
        .groupBy("Site")
        .agg(sorted_set("lte").alias("lte_nodes"), sorted_set("umts").alias("umts_nodes"))
    )


def umts_rnc_summary(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """Per RNC: distinct 3G nodes, cells (objects) and sites of its configured
    WCEL rows, read from each cell's DN and name."""
    wcel = with_object(
        active(tables["c_rnc_wcel"], conf_id), keyed_objects(tables), "co_name", "key_rnc", "key_wbts"
    )
    rows = wcel.select(
        F.col("key_rnc").alias("rnc"),
        F.col("key_wbts").alias("wbts"),
        "obj_gid",
        site_of("co_name").alias("site"),
    ).where(F.col("rnc").isNotNull() & F.col("wbts").isNotNull())
    return rows.groupBy("rnc").agg(
        F.count_distinct("wbts").alias("wbts"),
        F.count_distinct("obj_gid").alias("cells"),
        F.count_distinct("site").alias("sites"),
    )


def ip_report_for(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """The site IP report of a dump (used by the address checks)."""
    return site_ips(inventory.lte_inventory(tables, conf_id), umts_cells(tables, conf_id))


# Reference SQL (DuckDB dialect) over the source tables registered as views
# under their own names; the cell tables enter as named subqueries.

_U3G_CELL_SQL = "struct_pack(a := co_dn, b := co_name, c := wcel_c_id)"
_CELLS = {"cells": inventory.LTE_CELLS_SQL}
_BOTH = {"cells": inventory.LTE_CELLS_SQL, "umts_cells": UMTS_CELLS_SQL}
_INV = {"lte_inventory": inventory.LTE_INVENTORY_SQL}
_INV_UMTS = {"lte_inventory": inventory.LTE_INVENTORY_SQL, "umts_cells": UMTS_CELLS_SQL}
_IP_REPORT = {"ip_report": with_views(SITE_IP_REPORT_SQL, **_INV_UMTS)}


def _sorted_list(c: str) -> str:
    return f"list_sort(list_distinct(list({c})))"


EUTRA_CELL_ID_COLLISIONS_SQL = with_views(
    f"""SELECT eutraCelId, count(DISTINCT CELLID) AS cells, {_sorted_list("CELLID")} AS cellids
    FROM cells WHERE eutraCelId IS NOT NULL GROUP BY eutraCelId HAVING count(DISTINCT CELLID) >= 2""",
    **_CELLS,
)

PCI_PSC_CONFLICTS_PER_SITE_SQL = with_views(
    f"""SELECT 'LTE' AS tech, Site, FreqBW AS carrier, phyCellId AS code, count(DISTINCT CELLID) AS cells
    FROM cells WHERE Site IS NOT NULL AND FreqBW IS NOT NULL AND phyCellId IS NOT NULL
    GROUP BY Site, FreqBW, phyCellId HAVING count(DISTINCT CELLID) >= 2
    UNION ALL
    SELECT '3G', Site, CAST(wcel_uarfcn AS VARCHAR), wcel_pri_scr_code, count(DISTINCT {_U3G_CELL_SQL})
    FROM umts_cells WHERE Site IS NOT NULL AND wcel_uarfcn IS NOT NULL AND wcel_pri_scr_code IS NOT NULL
    GROUP BY Site, wcel_uarfcn, wcel_pri_scr_code HAVING count(DISTINCT {_U3G_CELL_SQL}) >= 2""",
    **_BOTH,
)

IP_CONFLICTS_ACROSS_SITES_SQL = with_views(
    f"""SELECT IP, count(DISTINCT Site) AS sites, {_sorted_list("Site")} AS site_list,
      {_sorted_list("tech")} AS techs
    FROM ip_report WHERE IP IS NOT NULL GROUP BY IP HAVING count(DISTINCT Site) >= 2""",
    **_IP_REPORT,
)

SHARED_IP_LTE_3G_SQL = with_views(
    """SELECT Site, IP FROM ip_report WHERE Site IS NOT NULL AND IP IS NOT NULL
    GROUP BY Site, IP HAVING count(DISTINCT tech) = 2""",
    **_IP_REPORT,
)

TXRX_SIGNATURE_DISTRIBUTION_SQL = with_views(
    "SELECT Layer, TXRX, count(DISTINCT CELLID) AS cells FROM lte_inventory GROUP BY Layer, TXRX",
    **_INV,
)

MODULE_PRODUCT_TOTALS_SQL = with_views(
    "SELECT product, count(*) AS modules, count(DISTINCT MRBTS) AS nodes FROM m GROUP BY product",
    m=inventory.MODULE_ROWS_SQL,
)

RF_SHARING_DISTRIBUTION_SQL = with_views(
    "SELECT Rfsharing, count(*) AS rows, count(DISTINCT MRBTS) AS nodes FROM rf GROUP BY Rfsharing",
    rf=inventory.NODE_RF_SHARING_SQL,
)

MIMO_MODE_BY_LAYER_SQL = with_views(
    "SELECT Layer, dlMimoMode, count(DISTINCT CELLID) AS cells FROM cells GROUP BY Layer, dlMimoMode",
    **_CELLS,
)

FREQUENCY_USAGE_SQL = with_views(
    f"""SELECT 'LTE' AS tech, FreqBW AS carrier, count(DISTINCT CELLID) AS cells,
      count(DISTINCT Site) AS sites FROM cells GROUP BY FreqBW
    UNION ALL
    SELECT '3G', CAST(wcel_uarfcn AS VARCHAR), count(DISTINCT {_U3G_CELL_SQL}), count(DISTINCT Site)
    FROM umts_cells GROUP BY wcel_uarfcn""",
    **_BOTH,
)

SITE_CELL_STATE_COUNTS_SQL = with_views(
    f"""WITH l AS (
      SELECT Site, count(DISTINCT CELLID) AS lte_cells,
        count(DISTINCT CELLID) FILTER (WHERE administrativeState = 'locked') AS lte_locked,
        count(DISTINCT CELLID) FILTER (WHERE cellBarred = 'barred') AS lte_barred
      FROM cells WHERE Site IS NOT NULL GROUP BY Site
    ), u AS (
      SELECT Site, count(DISTINCT {_U3G_CELL_SQL}) AS umts_cells,
        count(DISTINCT {_U3G_CELL_SQL}) FILTER (WHERE wcel_acs_31 = 'Locked') AS umts_locked,
        count(DISTINCT {_U3G_CELL_SQL}) FILTER (WHERE wcel_cell_barred = 'Barred') AS umts_barred
      FROM umts_cells WHERE Site IS NOT NULL GROUP BY Site
    )
    SELECT COALESCE(l.Site, u.Site) AS Site, COALESCE(lte_cells, 0) AS lte_cells,
      COALESCE(lte_locked, 0) AS lte_locked, COALESCE(lte_barred, 0) AS lte_barred,
      COALESCE(umts_cells, 0) AS umts_cells, COALESCE(umts_locked, 0) AS umts_locked,
      COALESCE(umts_barred, 0) AS umts_barred
    FROM l FULL OUTER JOIN u ON l.Site = u.Site""",
    **_BOTH,
)

SITE_LTE_BANDWIDTH_TOTALS_SQL = with_views(
    """WITH b AS (
      SELECT MRBTS || '-' || lid AS CELLID, substring(lncel_cell_name, 2, 8) AS Site,
        CASE WHEN cid BETWEEN 1 AND 110 THEN
          ['L2100','L1900','L700','L2100-3','NA1','NA2','L600','NA3','NA4','NA5','L2100-2'][(cid - 1) // 10 + 1]
        END AS Layer,
        CAST(CAST(lncel_fdd_dl_ch_bw AS DECIMAL(12,1)) / 10 AS DECIMAL(12,1)) AS bw
      FROM carriers
    ), c AS (
      SELECT Site, Layer, CELLID, max(bw) AS bw FROM b WHERE Site IS NOT NULL GROUP BY Site, Layer, CELLID
    )
    SELECT Site, Layer, count(*) AS cells, count(*) FILTER (WHERE bw IS NULL) AS cells_without_bw,
      CAST(COALESCE(sum(bw), 0) AS DECIMAL(18,1)) AS total_mhz
    FROM c GROUP BY Site, Layer""",
    carriers=inventory.CARRIER_ROWS_SQL,
)

NODE_SUMMARY_SQL = with_views(
    f"""WITH n AS (
      SELECT MRBTS FROM cells UNION SELECT MRBTS FROM rmod
      UNION SELECT MRBTS FROM rf UNION SELECT MRBTS FROM ips
    ), c AS (SELECT MRBTS, count(DISTINCT CELLID) AS cells, {_sorted_list("Site")} AS sites FROM cells GROUP BY MRBTS),
    f AS (SELECT MRBTS, {_sorted_list("Rfsharing")} AS rf_sharing FROM rf GROUP BY MRBTS),
    i AS (SELECT MRBTS, {_sorted_list("IP")} AS ips FROM ips GROUP BY MRBTS)
    SELECT n.MRBTS, COALESCE(c.cells, 0) AS cells, COALESCE(c.sites, []::VARCHAR[]) AS sites,
      m.RMOD, COALESCE(f.rf_sharing, []::VARCHAR[]) AS rf_sharing, COALESCE(i.ips, []::VARCHAR[]) AS ips
    FROM n LEFT JOIN c ON n.MRBTS = c.MRBTS LEFT JOIN rmod m ON n.MRBTS = m.MRBTS
    LEFT JOIN f ON n.MRBTS = f.MRBTS LEFT JOIN i ON n.MRBTS = i.MRBTS""",
    cells=inventory.LTE_CELLS_SQL,
    rmod=inventory.NODE_RADIO_MODULES_SQL,
    rf=inventory.NODE_RF_SHARING_SQL,
    ips=inventory.NODE_IPS_SQL,
)

SITE_TECHNOLOGY_COVERAGE_SQL = with_views(
    f"""WITH l AS (
      SELECT Site, count(DISTINCT CELLID) AS lte_cells, count(DISTINCT MRBTS) AS lte_nodes
      FROM lte_inventory WHERE Site IS NOT NULL GROUP BY Site
    ), u AS (
      SELECT Site, count(DISTINCT {_U3G_CELL_SQL}) AS umts_cells, count(DISTINCT co_dn) AS umts_nodes
      FROM umts_cells WHERE Site IS NOT NULL GROUP BY Site
    )
    SELECT COALESCE(l.Site, u.Site) AS Site, COALESCE(lte_cells, 0) AS lte_cells,
      COALESCE(lte_nodes, 0) AS lte_nodes, COALESCE(umts_cells, 0) AS umts_cells,
      COALESCE(umts_nodes, 0) AS umts_nodes,
      CASE WHEN l.Site IS NOT NULL AND u.Site IS NOT NULL THEN 'both'
           WHEN l.Site IS NOT NULL THEN 'LTE only' ELSE '3G only' END AS coverage
    FROM l FULL OUTER JOIN u ON l.Site = u.Site""",
    **_INV_UMTS,
)


def _n_values_sql(c: str) -> str:
    return f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END"


LAYER_PARAMETER_MISMATCH_SQL = with_views(
    "WITH g AS (SELECT Site, Layer, "
    + ", ".join(f"{_n_values_sql(c)} AS n_{c}" for c in HARDWARE_COLUMNS)
    + " FROM lte_inventory WHERE Site IS NOT NULL AND Layer IS NOT NULL GROUP BY Site, Layer) "
    + " UNION ALL ".join(
        f"SELECT g.Site, g.Layer, '{c}' AS parameter, g.n_{c} AS n_values, h.{c} AS values "
        f"FROM g JOIN h ON g.Site = h.Site AND g.Layer = h.Layer WHERE g.n_{c} >= 2"
        for c in HARDWARE_COLUMNS
    ),
    lte_inventory=inventory.LTE_INVENTORY_SQL,
    h=with_views(SITE_HARDWARE_CHECK_SQL, **_INV),
)

NETWORK_LAYER_SUMMARY_SQL = with_views(
    "SELECT Layer, CASE Layer "
    + " ".join(f"WHEN '{x}' THEN {i + 1}" for i, x in enumerate(LAYER_LABELS))
    + """ END AS layer_rank, count(DISTINCT CELLID) AS cells, count(DISTINCT Site) AS sites,
      count(DISTINCT MRBTS) AS nodes FROM lte_inventory GROUP BY Layer""",
    **_INV,
)

MULTI_SITE_NODES_SQL = with_views(
    """SELECT MRBTS, count(DISTINCT Site) AS sites, count(DISTINCT CELLID) AS cells
    FROM cells GROUP BY MRBTS HAVING count(DISTINCT Site) >= 2""",
    **_CELLS,
)

SITES_WITH_MULTIPLE_NODES_SQL = with_views(
    f"""WITH p AS (
      SELECT 'LTE' AS tech, Site, MRBTS AS node FROM cells
      UNION ALL SELECT '3G', Site, co_dn FROM umts_cells
    )
    SELECT tech, Site, count(DISTINCT node) AS nodes, {_sorted_list("node")} AS node_list
    FROM p WHERE Site IS NOT NULL GROUP BY tech, Site HAVING count(DISTINCT node) >= 2""",
    **_BOTH,
)

SITE_NODE_MAP_SQL = with_views(
    f"""WITH l AS (SELECT Site, {_sorted_list("MRBTS")} AS n FROM cells WHERE Site IS NOT NULL GROUP BY Site),
    u AS (SELECT Site, {_sorted_list("co_dn")} AS n FROM umts_cells WHERE Site IS NOT NULL GROUP BY Site)
    SELECT COALESCE(l.Site, u.Site) AS Site, COALESCE(l.n, []::VARCHAR[]) AS lte_nodes,
      COALESCE(u.n, []::VARCHAR[]) AS umts_nodes
    FROM l FULL OUTER JOIN u ON l.Site = u.Site""",
    **_BOTH,
)

UMTS_RNC_SUMMARY_SQL = """
SELECT NULLIF(regexp_extract(o.co_dn, 'RNC-([0-9]+)', 1), '') AS rnc,
  count(DISTINCT regexp_extract(o.co_dn, 'WBTS-([0-9]+)', 1)) AS wbts,
  count(DISTINCT w.obj_gid) AS cells, count(DISTINCT substring(o.co_name, 2, 8)) AS sites
FROM c_rnc_wcel w JOIN ctp_common_objects o ON w.obj_gid = o.co_gid
WHERE w.conf_id = 1 AND regexp_matches(o.co_dn, 'RNC-[0-9]') AND regexp_matches(o.co_dn, 'WBTS-[0-9]')
GROUP BY 1
"""
