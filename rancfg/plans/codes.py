"""Enumeration codes: how the inventory renders them and which have no label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.functions import labels
from rancfg.functions.columns import decode
from rancfg.operators.objects import ACTIVE, active

Tables = Mapping[str, DataFrame]

# LTE inventory fields decoded from codes: (field, table, column, labels).
LTE_CODED_FIELDS = (
    ("dlMimoMode", "c_lte_lncel_fdd", "lncel_fdd_dl_mimo_mode", labels.DL_MIMO_MODE),
    ("administrativeState", "c_lte_lncel", "lncel_as_26", labels.LTE_ADMIN_STATE),
    ("cellBarred", "c_lte_sib", "sib_cll_barred", labels.LTE_CELL_BARRED),
    ("primPlmnCellres", "c_lte_sib", "sib_ppcr_55", labels.LTE_PRIM_PLMN_CELLRES),
    ("Rfsharing", "c_srm_mnl_r", "mnl_r_5r64499srt", labels.RF_SHARING),
)

# Coded columns of the parameter tables with the codes that have a label:
# (table, column, known codes).
KNOWN_CODES = (
    ("c_srm_mnl_r", "mnl_r_5r64499srt", tuple(labels.RF_SHARING)),
    ("c_srm_ch", "ch_direction", tuple(labels.CHANNEL_DIRECTION)),
    ("c_lte_lncel_fdd", "lncel_fdd_dl_mimo_mode", tuple(labels.DL_MIMO_MODE)),
    ("c_lte_lncel", "lncel_as_26", tuple(labels.LTE_ADMIN_STATE)),
    ("c_lte_sib", "sib_cll_barred", tuple(labels.LTE_CELL_BARRED)),
    ("c_lte_sib", "sib_ppcr_55", tuple(labels.LTE_PRIM_PLMN_CELLRES)),
    ("c_rnc_wcel", "wcel_acs_31", tuple(labels.UMTS_ADMIN_STATE)),
    ("c_rnc_wcel", "wcel_cell_barred", tuple(labels.UMTS_CELL_BARRED)),
    ("c_rnc_wcel", "wcel_cell_reserved", tuple(labels.UMTS_CELL_RESERVED)),
)


def _codes_by_table(fields):
    """Group ``(name, table, column, ...)`` entries by table, keeping order."""
    by_table: dict[str, list] = {}
    for entry in fields:
        by_table.setdefault(entry[1], []).append(entry)
    return by_table


def _unpivot(df: DataFrame, pairs) -> DataFrame:
    """``(name, code, obj_gid)`` rows: one per input row and (name, column)
    pair, so each table is scanned once however many coded columns it has."""
    items = F.array(
        *[F.struct(F.lit(name).alias("name"), F.col(column).alias("code")) for name, column in pairs]
    )
    return df.select("obj_gid", F.inline(items))


def lte_label_codes(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(field, code, label, rows)``: every code of the LTE coded fields in
    the configured rows (NULL counted as a code), with the label the
    inventory shows for it (NULL when none) and its number of rows.

    Each table is read once, its coded columns unpivoted into (field, code)
    rows and counted with map-side partial counts; the label is looked up on
    the few counted rows.
    """
    parts = []
    for table, entries in _codes_by_table(LTE_CODED_FIELDS).items():
        rows = _unpivot(active(tables[table], conf_id), [(f, c) for f, _, c, _ in entries])
        counts = rows.groupBy(F.col("name").alias("field"), "code").agg(
            F.count(F.lit(1)).alias("rows")
        )
        label = F.lit(None).cast("string")
        for field, _, _, mapping in entries:
            label = F.when(F.col("field") == field, decode("code", mapping)).otherwise(label)
        parts.append(counts.select("field", "code", label.alias("label"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_code_audit(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(table_name, column_name, code, rows, objects)``: non-NULL codes in
    configured rows that no label covers, so they show as NULL in reports.
    Each table is read once, its coded columns unpivoted and filtered to
    unknown codes before counting."""
    by_table: dict[str, list] = {}
    for table, column, known in KNOWN_CODES:
        by_table.setdefault(table, []).append((column, known))
    parts = []
    for table, cols in by_table.items():
        rows = _unpivot(active(tables[table], conf_id), [(c, c) for c, _ in cols])
        unknown = F.lit(False)
        for column, known in cols:
            unknown = unknown | ((F.col("name") == column) & ~F.col("code").isin(*known))
        flagged = rows.where(F.col("code").isNotNull() & unknown)
        parts.append(
            flagged.groupBy(F.col("name").alias("column_name"), "code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("obj_gid").alias("objects"))
            .select(F.lit(table).alias("table_name"), "column_name", "code", "rows", "objects")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _case_sql(column: str, mapping: Mapping[int, str]) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {column} {whens} END"


# Reference SQL (DuckDB dialect) over the source tables.
LTE_LABEL_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{field}' AS field, {column} AS code, {_case_sql(column, mapping)} AS label, "
    f"count(*) AS rows FROM {table} WHERE conf_id = 1 GROUP BY {column}"
    for field, table, column, mapping in LTE_CODED_FIELDS
)

UNKNOWN_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS code, "
    f"count(*) AS rows, count(DISTINCT obj_gid) AS objects FROM {table} "
    f"WHERE conf_id = 1 AND {column} IS NOT NULL AND {column} NOT IN ({', '.join(map(str, known))}) "
    f"GROUP BY {column}"
    for table, column, known in KNOWN_CODES
)
