"""Declared schemas of the source tables and of the derived cell tables.

Sources are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


def _params(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A parameter table: object id and configuration id, then nullable values."""
    return _struct(
        ("obj_gid", T.LongType(), False),
        ("conf_id", T.IntegerType(), False),
        *[(n, t, True) for n, t in fields],
    )


REGISTRY = "ctp_common_objects"

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    REGISTRY: _struct(
        ("co_gid", T.LongType(), False),
        ("co_parent_gid", T.LongType(), True),
        ("co_dn", T.StringType(), False),
        ("co_name", T.StringType(), True),
        ("co_modified", T.TimestampType(), False),
    ),
    "c_lte_ipno": _params(("ipno_mpia_8", T.StringType())),
    "c_srer_rmod_r": _params(("rmod_r_product_name", T.StringType())),
    "c_srm_mnl_r": _params(("mnl_r_5r64499srt", T.IntegerType())),
    "c_srm_ch": _params(("ch_direction", T.IntegerType())),
    "c_lte_lncel": _params(
        ("lncel_cell_name", T.StringType()),
        ("lncel_eutra_cel_id", T.LongType()),
        ("lncel_phy_cell_id", T.IntegerType()),
        ("lncel_p_max", T.IntegerType()),
        ("lncel_as_26", T.IntegerType()),
    ),
    "c_lte_lncel_fdd": _params(
        ("lncel_fdd_earfcn_dl", T.IntegerType()),
        ("lncel_fdd_dl_ch_bw", T.IntegerType()),
        ("lncel_fdd_dl_mimo_mode", T.IntegerType()),
    ),
    "c_lte_sib": _params(
        ("sib_cll_barred", T.IntegerType()),
        ("sib_ppcr_55", T.IntegerType()),
    ),
    "c_rnc_wcel": _params(
        ("wcel_c_id", T.LongType()),
        ("wcel_uarfcn", T.IntegerType()),
        ("wcel_pri_scr_code", T.IntegerType()),
        ("wcel_acs_31", T.IntegerType()),
        ("wcel_cell_barred", T.IntegerType()),
        ("wcel_cell_reserved", T.IntegerType()),
    ),
    "c_rnc_wbts": _params(("wbts_btsip_address", T.StringType())),
}

# The nine parameter tables, in a fixed order used by the audits.
PARAMETER_TABLES: tuple[str, ...] = (
    "c_lte_ipno",
    "c_srer_rmod_r",
    "c_srm_mnl_r",
    "c_srm_ch",
    "c_lte_lncel",
    "c_lte_lncel_fdd",
    "c_lte_sib",
    "c_rnc_wcel",
    "c_rnc_wbts",
)

LTE_TABLES: tuple[str, ...] = (
    REGISTRY,
    "c_lte_lncel",
    "c_lte_lncel_fdd",
    "c_lte_sib",
    "c_srm_ch",
    "c_srer_rmod_r",
    "c_srm_mnl_r",
    "c_lte_ipno",
)

UMTS_TABLES: tuple[str, ...] = (REGISTRY, "c_rnc_wcel", "c_rnc_wbts")


def value_columns(table: str) -> list[str]:
    """The columns of a parameter table other than ``obj_gid`` and ``conf_id``."""
    return [f.name for f in SOURCE_SCHEMAS[table].fields[2:]]


LTE_CELL_COLUMNS = _struct(
    ("CELLID", T.StringType(), True),
    ("ID", T.IntegerType(), True),
    ("Layer", T.StringType(), True),
    ("MRBTS", T.StringType(), True),
    ("Site", T.StringType(), True),
    ("CellName", T.StringType(), True),
    ("eutraCelId", T.LongType(), True),
    ("FreqBW", T.StringType(), True),
    ("phyCellId", T.IntegerType(), True),
    ("pMax", T.IntegerType(), True),
    ("dlMimoMode", T.StringType(), True),
    ("administrativeState", T.StringType(), True),
    ("cellBarred", T.StringType(), True),
    ("primPlmnCellres", T.StringType(), True),
)

LTE_INVENTORY = T.StructType(
    LTE_CELL_COLUMNS.fields
    + [
        T.StructField("TXRX", T.StringType(), True),
        T.StructField("RMOD", T.StringType(), True),
        T.StructField("Rfsharing", T.StringType(), True),
        T.StructField("IP", T.StringType(), True),
    ]
)

UMTS_CELLS = _struct(
    ("co_dn", T.StringType(), True),
    ("Site", T.StringType(), True),
    ("co_name", T.StringType(), True),
    ("wcel_c_id", T.LongType(), True),
    ("wcel_uarfcn", T.IntegerType(), True),
    ("wcel_pri_scr_code", T.IntegerType(), True),
    ("wcel_acs_31", T.StringType(), True),
    ("wcel_cell_barred", T.StringType(), True),
    ("wcel_cell_reserved", T.StringType(), True),
    ("wbts_btsip_address", T.StringType(), True),
)

# Cell-table schema per technology, keyed by the technology name.
CELL_TABLES: dict[str, T.StructType] = {"LTE": LTE_INVENTORY, "3G": UMTS_CELLS}
