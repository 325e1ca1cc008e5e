"""The configuration at a later moment, from change notices after the dump.

A notice creates, sets or deletes one object. What counts for an object is
what came after it was last created or deleted, and for each of its columns
the last notice that names it. Both are plain aggregates by object, so the
order in which notices arrive, and repeats of them, make no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancfg.operators.objects import ACTIVE, active
from rancfg.plans.inventory import LTE_INVENTORY_SQL
from rancfg.plans.rollout import CLASS_TABLES, typed_setting
from rancfg.plans.sqltext import with_views
from rancfg.sources.schemas import REGISTRY, SOURCE_SCHEMAS
from rancfg.sources.tables import Tables


def _named(column: str) -> Column:
    """Whether the settings of a notice name a column."""
    return F.coalesce(F.exists("settings", lambda s: s["name"] == column.upper()), F.lit(False))


def _later_rows(rows: DataFrame, table: str, notices: DataFrame, resets: DataFrame) -> DataFrame:
    """The configured ``rows`` of a parameter table after the ``notices``."""
    fields = [f for f in SOURCE_SCHEMAS[table].fields if f.name not in ("obj_gid", "conf_id")]
    # The last value of each column, in a struct that is NULL if no notice names it.
    last = [F.max(F.when(_named(f.name), F.struct("at", typed_setting(f).alias("v")))).alias(f"_{f.name}") for f in fields]
    mine = notices.where((F.col("table_name") == table) & F.col("op").isin("create", "set"))
    values = mine.groupBy("obj_gid").agg(*last)
    kept = rows.join(resets.select("obj_gid"), "obj_gid", "left_anti")
    made = resets.where((F.col("reset.op") == "create") & (F.col("reset.table_name") == table)).select(
        "obj_gid", F.lit(ACTIVE).alias("conf_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
    new = [F.when(F.col(f"_{f.name}").isNotNull(), F.col(f"_{f.name}.v")).otherwise(F.col(f.name)).alias(f.name) for f in fields]
    return kept.unionByName(made).join(values, "obj_gid", "left").select("obj_gid", "conf_id", *new)


def tables_as_of(tables: Tables, notices: DataFrame, moment: dt.datetime | None = None) -> Tables:
    """The registry and the LTE parameter tables of the active configuration
    with all ``notices`` up to ``moment`` applied (all there are by default).

    Per object they count in order of ``change_no``, then ``record_id``.
    ``create`` replaces the object and its settings, ``set`` overwrites the
    named columns of its rows, ``delete`` removes it but nothing below it.
    """
    if moment is not None:
        notices = notices.where(F.col("changed_at") <= F.lit(moment))
    notices = notices.withColumn("at", F.struct("change_no", "record_id"))
    anew = F.struct("at", "op", "table_name", "co_parent_gid", "co_dn")
    resets = notices.where(F.col("op").isin("create", "delete")).groupBy("obj_gid").agg(F.max(anew).alias("reset"))
    later = notices.join(resets.select("obj_gid", F.col("reset.at").alias("_from")), "obj_gid", "left").where("_from is null or at >= _from")

    registry = tables[REGISTRY]
    created = resets.where("reset.op = 'create'").select(
        F.col("obj_gid").alias("co_gid"), "reset.co_parent_gid", "reset.co_dn",
        F.lit(None).cast("string").alias("co_name"), F.lit(None).cast(T.TimestampType()).alias("co_modified"),
    )
    gone = resets.select(F.col("obj_gid").alias("co_gid"))
    frames = {REGISTRY: registry.join(gone, "co_gid", "left_anti").unionByName(created, allowMissingColumns=True)}
    for table in CLASS_TABLES.values():
        frames[table] = _later_rows(active(tables[table]), table, later, resets)
    return tables.with_tables(**frames)


def _table_sql(table: str) -> str:
    """The rows of a parameter table after all notices (see ``tables_as_of``)."""
    last, columns, blank = [], [], []
    for f in SOURCE_SCHEMAS[table].fields[2:]:
        named = f"list_filter(settings, lambda s: s.name = '{f.name.upper()}')"
        value = f"{named}[1].value"
        if not isinstance(f.dataType, T.StringType):
            kind = "BIGINT" if isinstance(f.dataType, T.LongType) else "INTEGER"
            value = f"CASE WHEN regexp_full_match({value}, '[0-9]+') THEN TRY_CAST({value} AS {kind}) END"
        last.append(f"arg_max(struct_pack(v := {value}), (change_no, record_id)) FILTER (len({named}) > 0) AS {f.name}")
        columns.append(f"CASE WHEN n.{f.name} IS NULL THEN p.{f.name} ELSE (n.{f.name}).v END AS {f.name}")
        blank.append(f"NULL AS {f.name}")
    return f"""SELECT p.obj_gid, 1 AS conf_id, {", ".join(columns)} FROM (
        SELECT * FROM main.{table} WHERE conf_id = 1 AND obj_gid NOT IN (SELECT obj_gid FROM resets)
        UNION ALL BY NAME SELECT obj_gid, 1 AS conf_id, {", ".join(blank)} FROM resets WHERE op = 'create' AND table_name = '{table}'
      ) AS p LEFT JOIN (
        SELECT obj_gid, {", ".join(last)} FROM later WHERE table_name = '{table}' AND op IN ('create', 'set') GROUP BY obj_gid
      ) AS n USING (obj_gid)"""


#: The tables of the LTE inventory after all notices, as named subqueries.
TABLES_AS_OF_SQL: dict[str, str] = {
    "resets": """SELECT * FROM config_changes WHERE op IN ('create', 'delete')
        QUALIFY row_number() OVER (PARTITION BY obj_gid ORDER BY change_no DESC, record_id DESC) = 1""",
    "later": """SELECT c.* FROM config_changes c LEFT JOIN resets r USING (obj_gid)
        WHERE r.obj_gid IS NULL OR (c.change_no, c.record_id) >= (r.change_no, r.record_id)""",
    REGISTRY: f"""SELECT co_gid, co_parent_gid, co_dn FROM main.{REGISTRY} WHERE co_gid NOT IN (SELECT obj_gid FROM resets)
        UNION ALL SELECT obj_gid, co_parent_gid, co_dn FROM resets WHERE op = 'create'""",
    **{t: _table_sql(t) for t in CLASS_TABLES.values()},
}

LTE_INVENTORY_AS_OF_SQL = with_views(LTE_INVENTORY_SQL, **TABLES_AS_OF_SQL)
