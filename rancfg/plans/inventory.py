"""The LTE cell inventory and the node and antenna tables it is built from.

``tables`` is any mapping from source table name to DataFrame (see
``rancfg.sources.tables``). ``conf_id`` picks the configuration: 1 is the
active one, other ids are plans. The registry is never filtered.

Join cardinality is part of the result: the node-level joins are inner and
nothing is de-duplicated, so a node with two address rows lists each of its
cells twice, and a cell whose node has no module, RF-sharing or address row
is left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.functions import labels
from rancfg.functions.columns import (
    cell_key,
    decode,
    freq_bw,
    layer_of,
    site_of,
)
from rancfg.operators.objects import ACTIVE, active, child_rows, keyed_objects, with_object
from rancfg.operators.skew import hot_keys, split_join
from rancfg.sources.schemas import LTE_INVENTORY

Tables = Mapping[str, DataFrame]


def node_ips(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(MRBTS, IP)``: one row per configured IPNO row of an LTE node.

    The address is kept exactly as stored (NULL, padding and odd text stay).
    Rows whose object has no registry row, or whose DN has no ``MRBTS-<n>``,
    are left out. Not de-duplicated.
    """
    ipno = with_object(active(tables["c_lte_ipno"], conf_id), keyed_objects(tables), "key_mrbts")
    return ipno.select(
        F.col("key_mrbts").alias("MRBTS"), F.col("ipno_mpia_8").alias("IP")
    ).where(F.col("MRBTS").isNotNull())


def module_rows(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(MRBTS, product)``: configured radio modules with a node key; a
    missing product name becomes ``'X'``."""
    rmod = with_object(active(tables["c_srer_rmod_r"], conf_id), keyed_objects(tables), "key_mrbts")
    return rmod.select(
        F.col("key_mrbts").alias("MRBTS"),
        F.coalesce(F.col("rmod_r_product_name"), F.lit("X")).alias("product"),
    ).where(F.col("MRBTS").isNotNull())


def node_radio_modules(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(MRBTS, RMOD)``: one row per node listing its modules as
    ``'<count>x<name>'`` joined by spaces, ascending by name.

    Counted in two steps: per (node, product) first, which map-side combines
    and keeps a hub node with thousands of modules from landing in one task,
    then one short list per node (bounded by its number of distinct names).
    """
    counts = module_rows(tables, conf_id).groupBy("MRBTS", "product").count()
    items = F.array_sort(F.collect_list(F.struct("product", "count")))
    rendered = F.transform(
        items,
        lambda x: F.concat(x["count"].cast("string"), F.lit("x"), x["product"]),
    )
    return counts.groupBy("MRBTS").agg(F.array_join(rendered, " ").alias("RMOD"))


def node_rf_sharing(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(MRBTS, Rfsharing)``: one row per configured MNL_R row, decoded.

    Unknown codes and NULL give NULL. Not de-duplicated.
    """
    mnl = with_object(active(tables["c_srm_mnl_r"], conf_id), keyed_objects(tables), "key_mrbts")
    return mnl.select(
        F.col("key_mrbts").alias("MRBTS"),
        decode("mnl_r_5r64499srt", labels.RF_SHARING).alias("Rfsharing"),
    ).where(F.col("MRBTS").isNotNull())


def channel_rows(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(CELLID, MRBTS, ch_direction)``: configured antenna channels keyed by
    ``<MRBTS>-<LCELL>`` from their DN, with directions other than TX (1) and
    RX (2) dropped."""
    ch = with_object(
        active(tables["c_srm_ch"], conf_id), keyed_objects(tables), "key_mrbts", "key_lcell"
    )
    return ch.select(
        cell_key("key_mrbts", "key_lcell").alias("CELLID"),
        F.col("key_mrbts").alias("MRBTS"),
        "ch_direction",
    ).where(F.col("CELLID").isNotNull() & F.col("ch_direction").isin(1, 2))


def cell_txrx(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(CELLID, TXRX)``: the antenna signature of each local cell.

    ``'<t>TX<r>RX'`` counts the cell's TX and RX channel rows (repeats count
    again); a direction with no channel is left out, as in ``'4RX'``. One
    aggregation with map-side partial counts.
    """
    counts = channel_rows(tables, conf_id).groupBy("CELLID").agg(
        F.count_if(F.col("ch_direction") == 1).alias("tx"),
        F.count_if(F.col("ch_direction") == 2).alias("rx"),
    )
    part = lambda n, tag: F.when(n > 0, F.concat(n.cast("string"), F.lit(tag))).otherwise(
        F.lit("")
    )
    return counts.select(
        "CELLID", F.concat(part(F.col("tx"), "TX"), part(F.col("rx"), "RX")).alias("TXRX")
    )


def carrier_rows(
    tables: Tables, conf_id: int = ACTIVE, antennas: DataFrame | None = None
) -> DataFrame:
    """Configured LTE carriers (FDD rows) with their cell's settings and
    broadcast flags, before decoding.

    FDD rows are joined to their registry row, then (inner) to the cell's
    configured LNCEL row through the registry parent, then (left) to the
    configured SIB rows whose registry parent is that cell. Rows whose FDD DN
    lacks a node or cell number are dropped. Both cell-side joins use the
    same key, so Spark shuffles the carrier side once for the two of them.

    With ``antennas`` (see ``cell_txrx``) each carrier also gets the signature
    of its local cell, and carriers without one are dropped. That join moves the
    carriers by another key, so it comes before the settings make them wide.
    """
    reg = keyed_objects(tables)
    fdd = with_object(active(tables["c_lte_lncel_fdd"], conf_id), reg, "key_mrbts", "key_lncel").select(
        F.col("key_mrbts").alias("MRBTS"),
        F.col("key_lncel").alias("lncel_id"),
        "co_parent_gid",
        "lncel_fdd_earfcn_dl",
        "lncel_fdd_dl_ch_bw",
        "lncel_fdd_dl_mimo_mode",
    )
    if antennas is not None:
        fdd = fdd.withColumn("CELLID", cell_key("MRBTS", "lncel_id")).join(antennas, "CELLID").drop("CELLID")
    lncel = active(tables["c_lte_lncel"], conf_id).select(
        F.col("obj_gid").alias("lncel_gid"),
        "lncel_cell_name",
        "lncel_eutra_cel_id",
        "lncel_phy_cell_id",
        "lncel_p_max",
        "lncel_as_26",
    )
    cells = fdd.join(lncel, fdd["co_parent_gid"] == lncel["lncel_gid"])
    sib = child_rows(active(tables["c_lte_sib"], conf_id), reg, "sib_parent_gid")
    cells = cells.join(sib, cells["lncel_gid"] == sib["sib_parent_gid"], "left")
    return cells.where(F.col("MRBTS").isNotNull() & F.col("lncel_id").isNotNull())


def lte_cells(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """The first 14 inventory columns: one row per configured carrier and
    matching SIB row, decoded into labels."""
    return decoded_cells(carrier_rows(tables, conf_id))


def decoded_cells(rows: DataFrame, *extra: str) -> DataFrame:
    """``carrier_rows`` as the first 14 inventory columns, with the columns
    named in ``extra`` after them."""
    cell_id = F.col("lncel_id").try_cast("int")
    name = F.col("lncel_cell_name")
    return rows.select(
        cell_key("MRBTS", "lncel_id").alias("CELLID"),
        cell_id.alias("ID"),
        layer_of(cell_id).alias("Layer"),
        "MRBTS",
        site_of(name).alias("Site"),
        name.alias("CellName"),
        F.col("lncel_eutra_cel_id").alias("eutraCelId"),
        freq_bw("lncel_fdd_earfcn_dl", "lncel_fdd_dl_ch_bw").alias("FreqBW"),
        F.col("lncel_phy_cell_id").alias("phyCellId"),
        F.col("lncel_p_max").alias("pMax"),
        decode("lncel_fdd_dl_mimo_mode", labels.DL_MIMO_MODE).alias("dlMimoMode"),
        decode("lncel_as_26", labels.LTE_ADMIN_STATE).alias("administrativeState"),
        decode("sib_cll_barred", labels.LTE_CELL_BARRED).alias("cellBarred"),
        decode("sib_ppcr_55", labels.LTE_PRIM_PLMN_CELLRES).alias("primPlmnCellres"),
        *extra,
    )


def node_attributes(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(MRBTS, RMOD, Rfsharing, IP)``: the node-level side of the inventory.

    Joining the three node tables with each other first keeps the big cell
    side to a single join on the node key instead of three. The product has
    one row per (RF-sharing row, address row) pair of a node, which is what
    joining them to the cells one by one would multiply each cell by.
    """
    return (
        node_radio_modules(tables, conf_id)
        .join(node_rf_sharing(tables, conf_id), "MRBTS")
        .join(node_ips(tables, conf_id), "MRBTS")
    )


# Rows of the cell side per task above which a node's rows are split over
# several tasks when joined to the node-level table.
ROWS_PER_SPLIT = 200_000


def hot_nodes(tables: Tables, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """``(MRBTS, _splits)`` for nodes with more cell-level registry objects
    (cells, carriers, broadcast settings) than ``rows_per_split``: a cheap
    over-count of a node's inventory rows, read from the keyed registry."""
    keyed = keyed_objects(tables)
    counts = (
        keyed.where(F.col("key_lncel").isNotNull() & F.col("key_mrbts").isNotNull())
        .groupBy(F.col("key_mrbts").alias("MRBTS"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return hot_keys(counts, "MRBTS", "n", rows_per_split)


def lte_inventory(
    tables: Tables, conf_id: int = ACTIVE, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """The 18-column LTE cell inventory.

    Cells joined (inner) to their antenna signature on CELLID, then to their
    node's modules, RF sharing and addresses on MRBTS. Row multiplicities
    follow the inner joins and are never de-duplicated. The node join splits
    hot nodes (see ``rancfg.operators.skew``): a hub node's cells are spread
    over several tasks and its few node rows copied to each. Codes become
    labels after the joins, so that only the short codes are shuffled.
    """
    inv = split_join(
        carrier_rows(tables, conf_id, cell_txrx(tables, conf_id)),
        node_attributes(tables, conf_id),
        "MRBTS",
        hot_nodes(tables, rows_per_split),
        spread_by=["lncel_id"],
    )
    return decoded_cells(inv, "TXRX", "RMOD", "Rfsharing", "IP").select(*LTE_INVENTORY.fieldNames())


# Reference SQL (DuckDB dialect) stating what each builder returns, over the
# source tables registered as views under their own names. Tests compare the
# builders with these statements.

_DN_NODE = "NULLIF(regexp_extract(o.co_dn, 'MRBTS-([0-9]+)', 1), '')"

NODE_IPS_SQL = f"""
SELECT {_DN_NODE} AS MRBTS, p.ipno_mpia_8 AS IP
FROM c_lte_ipno p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
WHERE p.conf_id = 1 AND {_DN_NODE} IS NOT NULL
"""

MODULE_ROWS_SQL = f"""
SELECT {_DN_NODE} AS MRBTS, COALESCE(p.rmod_r_product_name, 'X') AS product
FROM c_srer_rmod_r p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
WHERE p.conf_id = 1 AND {_DN_NODE} IS NOT NULL
"""

NODE_RADIO_MODULES_SQL = f"""
WITH m AS ({MODULE_ROWS_SQL}), c AS (SELECT MRBTS, product, count(*) AS n FROM m GROUP BY 1, 2)
SELECT MRBTS, string_agg(CAST(n AS VARCHAR) || 'x' || product, ' ' ORDER BY product) AS RMOD
FROM c GROUP BY MRBTS
"""

NODE_RF_SHARING_SQL = f"""
SELECT {_DN_NODE} AS MRBTS,
  CASE p.mnl_r_5r64499srt WHEN 0 THEN 'none' WHEN 1 THEN 'UTRAN-EUTRA'
    WHEN 2 THEN 'UTRAN-GERAN' WHEN 3 THEN 'EUTRA-GERAN'
    WHEN 4 THEN 'UTRAN-GERAN/CONCURRENT' WHEN 5 THEN 'EUTRA-GERAN/CONCURRENT'
    WHEN 6 THEN 'EUTRA-EUTRA' WHEN 7 THEN 'EUTRA-EUTRA/EUTRA-GERAN'
    WHEN 8 THEN 'EUTRA-CDMA' END AS Rfsharing
FROM c_srm_mnl_r p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
WHERE p.conf_id = 1 AND {_DN_NODE} IS NOT NULL
"""

CELL_TXRX_SQL = f"""
WITH ch AS (
  SELECT {_DN_NODE} || '-' || NULLIF(regexp_extract(o.co_dn, 'LCELL-([0-9]+)', 1), '') AS CELLID,
         p.ch_direction AS d
  FROM c_srm_ch p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
  WHERE p.conf_id = 1 AND p.ch_direction IN (1, 2)
), c AS (
  SELECT CELLID, count(*) FILTER (WHERE d = 1) AS tx, count(*) FILTER (WHERE d = 2) AS rx
  FROM ch WHERE CELLID IS NOT NULL GROUP BY CELLID
)
SELECT CELLID,
  (CASE WHEN tx > 0 THEN CAST(tx AS VARCHAR) || 'TX' ELSE '' END) ||
  (CASE WHEN rx > 0 THEN CAST(rx AS VARCHAR) || 'RX' ELSE '' END) AS TXRX
FROM c
"""

CARRIER_ROWS_SQL = """
WITH f AS (
  SELECT o.co_dn, o.co_parent_gid, p.*
  FROM c_lte_lncel_fdd p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
  WHERE p.conf_id = 1
), s AS (
  SELECT o.co_parent_gid AS sib_parent, p.sib_cll_barred, p.sib_ppcr_55
  FROM c_lte_sib p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid
  WHERE p.conf_id = 1
), r AS (
  SELECT NULLIF(regexp_extract(f.co_dn, 'MRBTS-([0-9]+)', 1), '') AS MRBTS,
         NULLIF(regexp_extract(f.co_dn, 'LNCEL-([0-9]+)', 1), '') AS lid,
         f.*, l.lncel_cell_name, l.lncel_eutra_cel_id, l.lncel_phy_cell_id,
         l.lncel_p_max, l.lncel_as_26, s.sib_cll_barred, s.sib_ppcr_55
  FROM f JOIN c_lte_lncel l ON l.obj_gid = f.co_parent_gid AND l.conf_id = 1
  LEFT JOIN s ON s.sib_parent = l.obj_gid
)
SELECT *, TRY_CAST(lid AS INTEGER) AS cid FROM r WHERE MRBTS IS NOT NULL AND lid IS NOT NULL
"""

LTE_CELLS_SQL = f"""
SELECT MRBTS || '-' || lid AS CELLID, cid AS ID,
  CASE WHEN cid BETWEEN 1 AND 110 THEN
    ['L2100','L1900','L700','L2100-3','NA1','NA2','L600','NA3','NA4','NA5','L2100-2'][(cid - 1) // 10 + 1]
  END AS Layer,
  MRBTS, substring(lncel_cell_name, 2, 8) AS Site, lncel_cell_name AS CellName,
  lncel_eutra_cel_id AS eutraCelId,
  CAST(lncel_fdd_earfcn_dl AS VARCHAR) || '/' ||
    regexp_replace(CAST(CAST(CAST(lncel_fdd_dl_ch_bw AS DECIMAL(12,1)) / 10 AS DECIMAL(12,1)) AS VARCHAR), '\\.0$', '') AS FreqBW,
  lncel_phy_cell_id AS phyCellId, lncel_p_max AS pMax,
  CASE lncel_fdd_dl_mimo_mode WHEN 0 THEN 'SingleTX' WHEN 10 THEN 'TXDiv'
    WHEN 11 THEN '4-way TXDiv' WHEN 30 THEN 'Dynamic Open Loop MIMO'
    WHEN 40 THEN 'Closed Loop Mimo' WHEN 41 THEN 'Closed Loop MIMO (4x2)'
    WHEN 43 THEN 'Closed Loop MIMO (4x4)' END AS dlMimoMode,
  CASE lncel_as_26 WHEN 1 THEN 'unlocked' WHEN 2 THEN 'shutting down' WHEN 3 THEN 'locked' END
    AS administrativeState,
  CASE sib_cll_barred WHEN 0 THEN 'barred' WHEN 1 THEN 'notBarred' END AS cellBarred,
  CASE sib_ppcr_55 WHEN 0 THEN 'Not Reserved' WHEN 1 THEN 'Reserved' END AS primPlmnCellres
FROM ({CARRIER_ROWS_SQL}) AS k
"""

LTE_INVENTORY_SQL = f"""
WITH cells AS ({LTE_CELLS_SQL}), txrx AS ({CELL_TXRX_SQL}),
  rmod AS ({NODE_RADIO_MODULES_SQL}), rf AS ({NODE_RF_SHARING_SQL}), ips AS ({NODE_IPS_SQL})
SELECT c.*, t.TXRX, m.RMOD, f.Rfsharing, i.IP
FROM cells c JOIN txrx t ON c.CELLID = t.CELLID
JOIN rmod m ON c.MRBTS = m.MRBTS
JOIN rf f ON c.MRBTS = f.MRBTS
JOIN ips i ON c.MRBTS = i.MRBTS
"""


def lte_inventory_sql(conf_id: int = 1) -> str:
    """``LTE_INVENTORY_SQL`` for another configuration id (every configuration
    condition in these statements is spelled ``conf_id = 1``)."""
    return LTE_INVENTORY_SQL.replace("conf_id = 1", f"conf_id = {int(conf_id)}")
