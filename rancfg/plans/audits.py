"""Data-quality audits of a configuration dump.

They explain what the builders silently leave out (rows without a registry
entry, DNs without the needed id, cells dropped by the inner joins, planned
objects) and what multiplies rows (exact repeats, nodes with two addresses).

Audits that span the nine parameter tables first stack the tables' keys into
one tagged frame, so the registry is joined (and shuffled) once instead of
once per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.functions.columns import dn_id, has_dn_token, site_of, sorted_set
from rancfg.operators import graph
from rancfg.operators.objects import ACTIVE, active
from rancfg.operators.skew import split_join
from rancfg.plans import inventory
from rancfg.sources.schemas import PARAMETER_TABLES, REGISTRY, value_columns

Tables = Mapping[str, DataFrame]


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tagged_keys(
    tables: Tables,
    names=PARAMETER_TABLES,
    conf_id: int | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``(table_name, obj_gid, conf_id, *extra)`` stacked over parameter
    tables; ``conf_id`` filters to one configuration when given. ``extra``
    maps output names to per-table expressions built by ``extra[name](table)``.
    """
    parts = []
    for name in names:
        df = tables[name]
        if conf_id is not None:
            df = active(df, conf_id)
        cols = [F.lit(name).alias("table_name"), "obj_gid", "conf_id"]
        for out_name, make in (extra or {}).items():
            cols.append(make(name).alias(out_name))
        parts.append(df.select(*cols))
    return _stack(parts)


def _registered(keys: DataFrame, registry: DataFrame, *cols: str) -> DataFrame:
    """Left-join stacked keys to the registry; ``registered`` tells whether the
    object has a registry row (ids are unique there, so no row multiplies)."""
    reg = registry.select(F.col("co_gid"), *cols, F.lit(True).alias("registered"))
    out = keys.join(reg, keys["obj_gid"] == reg["co_gid"], "left").drop("co_gid")
    return out.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def _row_json(name: str) -> Column:
    return F.to_json(F.struct(*value_columns(name)))


def orphan_rows(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """Configured parameter rows whose object has no registry row:
    ``(table_name, obj_gid, conf_id, row_json)``, for the quarantine."""
    known = tables[REGISTRY].select(F.col("co_gid").alias("obj_gid"))
    parts = []
    for name in PARAMETER_TABLES:
        # Rows become text only once the few orphans are found.
        rows = active(tables[name], conf_id).join(known, "obj_gid", "left_anti")
        parts.append(rows.select(F.lit(name).alias("table_name"), "obj_gid", "conf_id", _row_json(name).alias("row_json")))
    return _stack(parts)


def orphan_parameter_rows(
    tables: Tables, conf_id: int = ACTIVE, quarantine: str | None = None
) -> DataFrame:
    """Per parameter table: configured rows, how many lack a registry row,
    and how many distinct objects those are. One row per table, zeros
    included. With ``quarantine`` the orphan rows are written there first."""
    if quarantine:
        orphan_rows(tables, conf_id).write.parquet(quarantine)
    keys = _registered(tagged_keys(tables, conf_id=conf_id), tables[REGISTRY])
    counts = keys.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("active_rows"),
        F.count_if(~F.col("registered")).alias("orphan_rows"),
        F.count_distinct(F.when(~F.col("registered"), F.col("obj_gid"))).alias(
            "orphan_objects"
        ),
    )
    # Every table gets a row, even one without configured rows: the table
    # list is stacked as zero rows and the sums absorb them.
    zero = _stack(
        [
            counts.sparkSession.range(1).select(
                F.lit(n).alias("table_name"),
                *[F.lit(0).cast("bigint").alias(c) for c in ("active_rows", "orphan_rows", "orphan_objects")],
            )
            for n in PARAMETER_TABLES
        ]
    )
    return counts.unionByName(zero).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in ("active_rows", "orphan_rows", "orphan_objects")]
    )


# Id tokens each builder needs in a DN, per table, in report order.
REQUIRED_TOKENS = {
    "c_lte_ipno": ("MRBTS",),
    "c_srer_rmod_r": ("MRBTS",),
    "c_srm_mnl_r": ("MRBTS",),
    "c_srm_ch": ("MRBTS", "LCELL"),
    "c_lte_lncel_fdd": ("MRBTS", "LNCEL"),
    "c_rnc_wcel": ("WBTS",),
}


def unresolvable_dn_rows(
    tables: Tables, conf_id: int = ACTIVE, quarantine: str | None = None
) -> DataFrame:
    """Configured rows with a registry row whose DN lacks an id token the
    builder needs: ``(table_name, obj_gid, co_dn, missing)``, one per row,
    repeats kept. ``missing`` lists the absent tokens in the builder's order.
    With a ``quarantine`` folder they are written there and read back."""
    keys = tagged_keys(tables, REQUIRED_TOKENS, conf_id=conf_id)
    reg = tables[REGISTRY].select("co_gid", "co_dn")
    rows = keys.join(reg, keys["obj_gid"] == reg["co_gid"])
    missing = F.lit(None).cast("array<string>")
    for name, tokens in REQUIRED_TOKENS.items():
        arr = F.filter(
            F.array(*[F.when(~has_dn_token("co_dn", t), F.lit(t)) for t in tokens]),
            lambda x: x.isNotNull(),
        )
        missing = F.when(F.col("table_name") == name, arr).otherwise(missing)
    out = rows.select("table_name", "obj_gid", "co_dn", missing.alias("missing")).where(
        F.size("missing") > 0
    )
    if quarantine:
        out.write.parquet(quarantine)
        return out.sparkSession.read.schema(out.schema).parquet(quarantine)
    return out


def inventory_drop_audit(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """Cells of the carrier table that the inventory's inner joins drop, with
    every reason: no channels, no radio module, no RF sharing, no address.

    Node-level presence is gathered into one flag row per node first, so the
    cells are joined once on the node key and once on the cell key.
    """
    cells = inventory.lte_cells(tables, conf_id).select("CELLID", "MRBTS").distinct()
    txrx = inventory.cell_txrx(tables, conf_id).select(
        "CELLID", F.lit(True).alias("has_channels")
    )
    flags = [
        ("has_module", inventory.node_radio_modules(tables, conf_id)),
        ("has_rf", inventory.node_rf_sharing(tables, conf_id)),
        ("has_ip", inventory.node_ips(tables, conf_id)),
    ]
    nodes = _stack(
        [
            df.select(
                "MRBTS",
                *[F.lit(flag == f).alias(f) for f, _ in flags],
            )
            for flag, df in flags
        ]
    ).groupBy("MRBTS").agg(*[F.max(f).alias(f) for f, _ in flags])
    joined = split_join(
        cells.join(txrx, "CELLID", "left"),
        nodes,
        "MRBTS",
        inventory.hot_nodes(tables),
        spread_by=["CELLID"],
        how="left",
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("has_channels").isNull(), F.lit("no channels")),
            F.when(~F.coalesce(F.col("has_module"), F.lit(False)), F.lit("no radio module")),
            F.when(~F.coalesce(F.col("has_rf"), F.lit(False)), F.lit("no rf sharing")),
            F.when(~F.coalesce(F.col("has_ip"), F.lit(False)), F.lit("no ip")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("CELLID", "MRBTS", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def duplicate_parameter_rows(tables: Tables) -> DataFrame:
    """``(table_name, obj_gid, conf_id, copies)`` for every key held by two or
    more rows of a parameter table, over all configurations."""
    return (
        tagged_keys(tables)
        .groupBy("table_name", "obj_gid", "conf_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def parameter_table_profile(tables: Tables) -> DataFrame:
    """Per table and configuration id: rows, distinct objects, objects with a
    registry row, and NULL values over the value columns."""

    def nulls(name: str) -> Column:
        total = F.lit(0)
        for c in value_columns(name):
            total = total + F.col(c).isNull().cast("int")
        return total

    # One row per object first: the join and the counts then need no distinct sets.
    objects = tagged_keys(tables, extra={"nulls": nulls}).groupBy("table_name", "conf_id", "obj_gid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("nulls").alias("nulls")
    )
    known = tables[REGISTRY].groupBy(F.col("co_gid").alias("obj_gid")).agg(F.count(F.lit(1)).alias("entries"))
    joined = objects.join(known, "obj_gid", "left")
    times = F.coalesce("entries", F.lit(1))
    return joined.groupBy("table_name", "conf_id").agg(
        F.sum(F.col("rows") * times).alias("rows"),
        F.count("obj_gid").alias("objects"),
        F.count(F.when(F.col("entries").isNotNull(), F.col("obj_gid"))).alias("registered"),
        F.coalesce(F.sum(F.col("nulls") * times), F.lit(0)).cast("bigint").alias("null_cells"),
    )


def nodes_with_multiple_ips(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """LTE nodes with two or more address rows: the row count, the distinct
    addresses and the node's number of distinct cells."""
    multi = (
        inventory.node_ips(tables, conf_id)
        .groupBy("MRBTS")
        .agg(F.count(F.lit(1)).alias("ip_rows"), sorted_set("IP").alias("ips"))
        .where(F.col("ip_rows") >= 2)
    )
    cells = (
        inventory.lte_cells(tables, conf_id)
        .groupBy("MRBTS")
        .agg(F.count_distinct("CELLID").alias("cells"))
    )
    out = multi.join(cells, "MRBTS", "left")
    return out.select(
        "MRBTS", "ip_rows", "ips", F.coalesce(F.col("cells"), F.lit(0).cast("bigint")).alias("cells")
    )


# White space: ASCII controls tab to carriage return, next-line, and every
# Unicode separator (spaces, line and paragraph separators).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def name_issue(name: Column | str) -> Column:
    """First problem that keeps a clean eight-character site code from being
    cut out of a cell name: ``'null'``, ``'short'`` (under 9 characters),
    ``'space'`` (white space in characters 1-9) or ``'case'`` (a lower-case
    letter in characters 2-9); NULL for a clean name."""
    n = F.col(name) if isinstance(name, str) else name
    return (
        F.when(n.isNull(), F.lit("null"))
        .when(F.char_length(n) < 9, F.lit("short"))
        .when(F.substring(n, 1, 9).rlike(WHITE_SPACE), F.lit("space"))
        .when(site_of(n).rlike(r"\p{Ll}"), F.lit("case"))
    )


def cell_names(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(tech, obj_gid, name, issue)``: the distinct names of LTE cells
    (configured LNCEL rows) and 3G cells (registry names of configured WCEL
    rows); ``issue`` is NULL where a clean site code can be cut."""
    lte = active(tables["c_lte_lncel"], conf_id).select(
        F.lit("LTE").alias("tech"), "obj_gid", F.col("lncel_cell_name").alias("name")
    )
    wcel = active(tables["c_rnc_wcel"], conf_id).select("obj_gid")
    reg = tables[REGISTRY].select("co_gid", "co_name")
    umts = wcel.join(reg, wcel["obj_gid"] == reg["co_gid"]).select(
        F.lit("3G").alias("tech"), "obj_gid", F.col("co_name").alias("name")
    )
    return lte.unionByName(umts).distinct().withColumn("issue", name_issue("name"))


def cell_name_site_anomalies(
    tables: Tables, conf_id: int = ACTIVE, quarantine: str | None = None
) -> DataFrame:
    """The ``cell_names`` with an issue, one row per distinct name of a cell.
    With a ``quarantine`` folder they are written there and read back."""
    out = cell_names(tables, conf_id).where(F.col("issue").isNotNull())
    if quarantine:
        out.write.parquet(quarantine)
        return out.sparkSession.read.schema(out.schema).parquet(quarantine)
    return out


def site_code_repair(tables: Tables, conf_id: int = ACTIVE) -> DataFrame:
    """``(tech, obj_gid, name, site, witnesses)``: a site for every cell name
    with an issue. It is the code that all clean names on the cell's node
    share, if they do; ``witnesses`` counts the cells with such names."""
    parents = tables[REGISTRY].select(F.col("co_gid").alias("obj_gid"), F.col("co_parent_gid").alias("node")).distinct()
    names = cell_names(tables, conf_id).join(parents, "obj_gid", "left")
    clean = names.where("issue is null and node is not null").withColumn("code", site_of("name"))
    nodes = clean.groupBy("tech", "node").agg(
        F.when(F.min("code") == F.max("code"), F.min("code")).alias("site"),
        F.count_distinct("obj_gid").alias("witnesses"),
    )
    found = names.where("issue is not null").join(nodes, ["tech", "node"], "left")
    return found.select("tech", "obj_gid", "name", "site", F.coalesce("witnesses", F.lit(0)).alias("witnesses"))


def plan_vs_actual_changes(tables: Tables, plan: int, base: int = ACTIVE) -> DataFrame:
    """Values a plan would change: ``(table_name, obj_gid, column_name,
    active_value, plan_value)`` per object present in both configurations and
    per column whose values differ (NULL against a value differs). Values are
    compared and shown as text; exact repeats count once. Active rows of objects
    that the plan leaves alone are put aside before repeats are looked for."""
    parts = []
    for name in PARAMETER_TABLES:
        cols = value_columns(name)
        df = tables[name]

        def side(rows: DataFrame, tag: str) -> DataFrame:
            return rows.select("obj_gid", *[F.col(c).cast("string").alias(f"{tag}{c}") for c in cols]).distinct()

        planned = active(df, plan)
        touched = active(df, base).join(planned.select("obj_gid"), "obj_gid", "left_semi")
        both = side(touched, "a_").join(side(planned, "p_"), "obj_gid")
        diffs = F.filter(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"a_{c}").alias("active_value"),
                        F.col(f"p_{c}").alias("plan_value"),
                    )
                    for c in cols
                ]
            ),
            lambda s: ~F.equal_null(s["active_value"], s["plan_value"]),
        )
        parts.append(
            both.select(F.lit(name).alias("table_name"), "obj_gid", F.inline(diffs))
        )
    return _stack(parts)


def planned_only_objects(tables: Tables, base: int = ACTIVE) -> DataFrame:
    """Objects with rows only in planned configurations: ``(table_name,
    obj_gid, confs, co_dn)``; ``co_dn`` is NULL without a registry row."""
    keys = tagged_keys(tables)
    per_object = (
        keys.groupBy("table_name", "obj_gid")
        .agg(
            F.array_sort(F.collect_set("conf_id")).alias("confs"),
            F.max((F.col("conf_id") == base).cast("int")).alias("has_base"),
        )
        .where(F.col("has_base") == 0)
        .drop("has_base")
    )
    reg = tables[REGISTRY].select("co_gid", "co_dn")
    out = per_object.join(reg, per_object["obj_gid"] == reg["co_gid"], "left")
    return out.select("table_name", "obj_gid", "confs", "co_dn")


def registry_dn_keys(registry: DataFrame) -> DataFrame:
    """Per registry object, the node, cell, local-cell and 3G-node numbers in
    its DN (text, leading zeros kept; NULL when absent)."""
    return registry.select(
        "co_gid",
        dn_id("co_dn", "MRBTS").alias("mrbts"),
        dn_id("co_dn", "LNCEL").alias("lncel"),
        dn_id("co_dn", "LCELL").alias("lcell"),
        dn_id("co_dn", "WBTS").alias("wbts"),
    )


def registry_parent_consistency(registry: DataFrame) -> DataFrame:
    """Objects whose parent is missing (``'missing parent'``) or whose DN is
    not the parent's DN plus one non-empty segment (``'dn mismatch'``).

    A self-join on the parent id: the child side may be skewed (a parent
    with very many children), the parent side has one row per id, which
    adaptive execution splits and replicates as needed.
    """
    child = registry.where(F.col("co_parent_gid").isNotNull()).select(
        "co_gid", "co_dn", "co_parent_gid"
    )
    parent = registry.select(
        F.col("co_gid").alias("p_gid"), F.col("co_dn").alias("parent_dn")
    )
    j = child.join(parent, child["co_parent_gid"] == parent["p_gid"], "left")
    last = F.element_at(F.split(F.col("co_dn"), "/"), -1)
    consistent = (last != "") & (
        F.col("co_dn") == F.concat(F.col("parent_dn"), F.lit("/"), last)
    )
    issue = F.when(F.col("p_gid").isNull(), F.lit("missing parent")).when(
        ~consistent, F.lit("dn mismatch")
    )
    return j.select("co_gid", "co_dn", "parent_dn", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def wbts_number_reuse(registry: DataFrame) -> DataFrame:
    """3G node numbers found under two or more RNCs: ``(wbts, rncs,
    rnc_list)``, from DNs ending in ``RNC-<n>/WBTS-<m>``."""
    pattern = r"(^|/)RNC-([0-9]+)/WBTS-([0-9]+)$"
    pairs = registry.select(
        F.regexp_extract("co_dn", pattern, 3).alias("wbts"),
        F.regexp_extract("co_dn", pattern, 2).alias("rnc"),
    ).where(F.col("co_dn").rlike(pattern))
    return (
        pairs.groupBy("wbts")
        .agg(F.count_distinct("rnc").alias("rncs"), sorted_set("rnc").alias("rnc_list"))
        .where(F.col("rncs") >= 2)
    )


def registry_class_counts(registry: DataFrame) -> DataFrame:
    """Objects per class, the class being the last DN segment up to its last
    ``'-'`` (the whole segment without one), kept exactly as written."""
    seg = F.element_at(F.split(F.col("co_dn"), "/"), -1)
    cls = F.when(seg.contains("-"), F.regexp_extract(seg, r"^(.*)-[^-]*$", 1)).otherwise(seg)
    return registry.groupBy(cls.alias("object_class")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count("co_parent_gid").alias("with_parent"),
    )


# Reference SQL (DuckDB dialect) over the source tables registered as views
# under their own names. Tests compare the audits with these statements.


def _keys_sql(conf_filter: str = "", extra: dict[str, str] | None = None, names=PARAMETER_TABLES) -> str:
    parts = []
    for name in names:
        cols = "".join(f", {expr.format(t=name)} AS {alias}" for alias, expr in (extra or {}).items())
        where = f" WHERE {conf_filter}" if conf_filter else ""
        parts.append(f"SELECT '{name}' AS table_name, obj_gid, conf_id{cols} FROM {name}{where}")
    return " UNION ALL ".join(parts)


_TABLE_LIST_SQL = ", ".join(f"('{n}')" for n in PARAMETER_TABLES)

ORPHAN_PARAMETER_ROWS_SQL = f"""
WITH k AS ({_keys_sql("conf_id = 1")}),
t AS (SELECT * FROM (VALUES {_TABLE_LIST_SQL}) AS v(table_name))
SELECT t.table_name, count(k.obj_gid) AS active_rows,
  count(k.obj_gid) FILTER (WHERE o.co_gid IS NULL) AS orphan_rows,
  count(DISTINCT k.obj_gid) FILTER (WHERE o.co_gid IS NULL) AS orphan_objects
FROM t LEFT JOIN k ON k.table_name = t.table_name
LEFT JOIN ctp_common_objects o ON o.co_gid = k.obj_gid
GROUP BY t.table_name
"""


def _missing_sql(tokens) -> str:
    items = ", ".join(
        f"CASE WHEN NOT regexp_matches(o.co_dn, '{t}-[0-9]') THEN '{t}' END" for t in tokens
    )
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


UNRESOLVABLE_DN_ROWS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, p.obj_gid, o.co_dn, {_missing_sql(tokens)} AS missing "
    f"FROM {name} p JOIN ctp_common_objects o ON p.obj_gid = o.co_gid WHERE p.conf_id = 1"
    for name, tokens in REQUIRED_TOKENS.items()
) + ") AS u WHERE len(missing) > 0"

INVENTORY_DROP_AUDIT_SQL = f"""
WITH cells AS ({inventory.LTE_CELLS_SQL}), txrx AS ({inventory.CELL_TXRX_SQL}),
  rmod AS ({inventory.NODE_RADIO_MODULES_SQL}), rf AS ({inventory.NODE_RF_SHARING_SQL}),
  ips AS ({inventory.NODE_IPS_SQL}),
c AS (SELECT DISTINCT CELLID, MRBTS FROM cells),
r AS (
  SELECT c.CELLID, c.MRBTS, list_filter([
    CASE WHEN c.CELLID NOT IN (SELECT CELLID FROM txrx) THEN 'no channels' END,
    CASE WHEN c.MRBTS NOT IN (SELECT MRBTS FROM rmod) THEN 'no radio module' END,
    CASE WHEN c.MRBTS NOT IN (SELECT MRBTS FROM rf) THEN 'no rf sharing' END,
    CASE WHEN c.MRBTS NOT IN (SELECT MRBTS FROM ips) THEN 'no ip' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT * FROM r WHERE len(reasons) > 0
"""

DUPLICATE_PARAMETER_ROWS_SQL = f"""
SELECT table_name, obj_gid, conf_id, count(*) AS copies FROM ({_keys_sql()}) AS k
GROUP BY table_name, obj_gid, conf_id HAVING count(*) >= 2
"""


def _nulls_sql(name: str) -> str:
    return " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in value_columns(name))


PARAMETER_TABLE_PROFILE_SQL = (
    "WITH k AS ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, obj_gid, conf_id, {_nulls_sql(n)} AS nulls FROM {n}"
        for n in PARAMETER_TABLES
    )
    + """)
SELECT k.table_name, k.conf_id, count(*) AS rows, count(DISTINCT k.obj_gid) AS objects,
  count(DISTINCT k.obj_gid) FILTER (WHERE o.co_gid IS NOT NULL) AS registered,
  CAST(sum(k.nulls) AS BIGINT) AS null_cells
FROM k LEFT JOIN ctp_common_objects o ON o.co_gid = k.obj_gid
GROUP BY k.table_name, k.conf_id"""
)

NODES_WITH_MULTIPLE_IPS_SQL = f"""
WITH ips AS ({inventory.NODE_IPS_SQL}), cells AS ({inventory.LTE_CELLS_SQL}),
m AS (SELECT MRBTS, count(*) AS ip_rows, list_sort(list_distinct(list(IP))) AS ips
      FROM ips GROUP BY MRBTS HAVING count(*) >= 2),
c AS (SELECT MRBTS, count(DISTINCT CELLID) AS cells FROM cells GROUP BY MRBTS)
SELECT m.MRBTS, m.ip_rows, m.ips, COALESCE(c.cells, 0) AS cells
FROM m LEFT JOIN c ON m.MRBTS = c.MRBTS
"""

CELL_NAME_SITE_ANOMALIES_SQL = r"""
WITH n AS (
  SELECT 'LTE' AS tech, obj_gid, lncel_cell_name AS name FROM c_lte_lncel WHERE conf_id = 1
  UNION
  SELECT '3G', w.obj_gid, o.co_name FROM c_rnc_wcel w
  JOIN ctp_common_objects o ON w.obj_gid = o.co_gid WHERE w.conf_id = 1
), i AS (
  SELECT tech, obj_gid, name, CASE
    WHEN name IS NULL THEN 'null'
    WHEN length(name) < 9 THEN 'short'
    WHEN regexp_matches(substring(name, 1, 9), '[\t\n\x0B\f\r\x{85}\p{Z}]') THEN 'space'
    WHEN regexp_matches(substring(name, 2, 8), '\p{Ll}') THEN 'case' END AS issue
  FROM n
)
SELECT * FROM i WHERE issue IS NOT NULL
"""


def plan_vs_actual_changes_sql(plan: int, base: int = 1) -> str:
    parts = []
    for name in PARAMETER_TABLES:
        cols = value_columns(name)
        sel = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in cols)
        side = lambda conf: f"(SELECT DISTINCT obj_gid, {sel} FROM {name} WHERE conf_id = {conf})"
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS table_name, a.obj_gid, '{c}' AS column_name, "
                f"a.{c} AS active_value, p.{c} AS plan_value "
                f"FROM {side(base)} a JOIN {side(plan)} p ON a.obj_gid = p.obj_gid "
                f"WHERE a.{c} IS DISTINCT FROM p.{c}"
            )
    return " UNION ALL ".join(parts)


PLANNED_ONLY_OBJECTS_SQL = f"""
WITH g AS (
  SELECT table_name, obj_gid, list_sort(list_distinct(list(conf_id))) AS confs
  FROM ({_keys_sql()}) AS k GROUP BY table_name, obj_gid
  HAVING max(CASE WHEN conf_id = 1 THEN 1 ELSE 0 END) = 0
)
SELECT g.table_name, g.obj_gid, g.confs, o.co_dn
FROM g LEFT JOIN ctp_common_objects o ON o.co_gid = g.obj_gid
"""

REGISTRY_DN_KEYS_SQL = "SELECT co_gid, " + ", ".join(
    f"NULLIF(regexp_extract(co_dn, '{t}-([0-9]+)', 1), '') AS {t.lower()}"
    for t in ("MRBTS", "LNCEL", "LCELL", "WBTS")
) + " FROM ctp_common_objects"

REGISTRY_PARENT_CONSISTENCY_SQL = """
SELECT c.co_gid, c.co_dn, p.co_dn AS parent_dn,
  CASE WHEN p.co_gid IS NULL THEN 'missing parent' ELSE 'dn mismatch' END AS issue
FROM ctp_common_objects c LEFT JOIN ctp_common_objects p ON c.co_parent_gid = p.co_gid
WHERE c.co_parent_gid IS NOT NULL AND (
  p.co_gid IS NULL OR NOT (
    starts_with(c.co_dn, p.co_dn || '/')
    AND length(c.co_dn) > length(p.co_dn) + 1
    AND strpos(substring(c.co_dn, length(p.co_dn) + 2), '/') = 0))
"""

_RNC_WBTS = "(^|/)RNC-([0-9]+)/WBTS-([0-9]+)$"

WBTS_NUMBER_REUSE_SQL = f"""
WITH p AS (
  SELECT regexp_extract(co_dn, '{_RNC_WBTS}', 3) AS wbts, regexp_extract(co_dn, '{_RNC_WBTS}', 2) AS rnc
  FROM ctp_common_objects WHERE regexp_matches(co_dn, '{_RNC_WBTS}')
)
SELECT wbts, count(DISTINCT rnc) AS rncs, list_sort(list_distinct(list(rnc))) AS rnc_list
FROM p GROUP BY wbts HAVING count(DISTINCT rnc) >= 2
"""

REGISTRY_CLASS_COUNTS_SQL = """
WITH s AS (SELECT string_split(co_dn, '/')[-1] AS seg, co_parent_gid FROM ctp_common_objects)
SELECT CASE WHEN contains(seg, '-') THEN regexp_extract(seg, '^(.*)-[^-]*$', 1) ELSE seg END
  AS object_class, count(*) AS objects, count(co_parent_gid) AS with_parent
FROM s GROUP BY 1
"""


def registry_ancestor_paths(registry: DataFrame) -> DataFrame:
    """Root, depth and status of every registry object's parent chain."""
    return graph.ancestor_paths(registry)


def node_objects(registry: DataFrame) -> DataFrame:
    """Registry rows whose last DN segment starts with ``MRBTS-`` or ``WBTS-``."""
    seg = F.element_at(F.split(F.col("co_dn"), "/"), -1)
    return registry.where(seg.startswith("MRBTS-") | seg.startswith("WBTS-")).select(
        "co_gid", "co_dn"
    )


def node_subtree_sizes(registry: DataFrame) -> DataFrame:
    """``(co_gid, co_dn, descendants, by_direct)`` per LTE or 3G node object."""
    nodes = node_objects(registry)
    sizes = graph.subtree_sizes(registry, nodes)
    return nodes.join(sizes, "co_gid").select("co_gid", "co_dn", "descendants", "by_direct")

# Recursive reference SQL for the two parent-chain walks. A walk longer than
# the registry has rows can only go round a cycle.
REGISTRY_ANCESTOR_PATHS_SQL = """
WITH RECURSIVE w(co_gid, cur, depth) AS (
  SELECT co_gid, co_gid, 0 FROM ctp_common_objects
  UNION ALL
  SELECT w.co_gid, o.co_parent_gid, w.depth + 1
  FROM w JOIN ctp_common_objects o ON o.co_gid = w.cur
  JOIN ctp_common_objects p ON p.co_gid = o.co_parent_gid
  WHERE w.depth <= (SELECT count(*) FROM ctp_common_objects)
), e AS (SELECT co_gid, arg_max(cur, depth) AS cur, max(depth) AS depth FROM w GROUP BY co_gid)
SELECT e.co_gid,
  CASE WHEN e.depth > (SELECT count(*) FROM ctp_common_objects) THEN NULL ELSE CAST(e.depth AS INTEGER) END AS depth,
  CASE WHEN e.depth > (SELECT count(*) FROM ctp_common_objects) THEN NULL ELSE e.cur END AS root_gid,
  CASE WHEN e.depth > (SELECT count(*) FROM ctp_common_objects) THEN 'cycle'
       WHEN o.co_parent_gid IS NULL THEN 'root' ELSE 'broken' END AS status
FROM e JOIN ctp_common_objects o ON o.co_gid = e.cur
"""

NODE_SUBTREE_SIZES_SQL = """
WITH RECURSIVE n AS (
  SELECT co_gid, co_dn FROM ctp_common_objects
  WHERE starts_with(string_split(co_dn, '/')[-1], 'MRBTS-') OR starts_with(string_split(co_dn, '/')[-1], 'WBTS-')
), d(top_gid, co_gid) AS (
  SELECT co_gid, co_gid FROM n
  UNION
  SELECT d.top_gid, o.co_gid FROM d JOIN ctp_common_objects o ON o.co_parent_gid = d.co_gid
  WHERE o.co_gid <> d.top_gid
), c AS (SELECT top_gid, count(*) - 1 AS descendants FROM d GROUP BY top_gid),
k AS (SELECT co_parent_gid, count(*) AS by_direct FROM ctp_common_objects GROUP BY co_parent_gid)
SELECT n.co_gid, n.co_dn, c.descendants, COALESCE(k.by_direct, 0) AS by_direct
FROM n JOIN c ON c.top_gid = n.co_gid LEFT JOIN k ON k.co_parent_gid = n.co_gid
"""
