"""Checks before a change goes live: activated plans and planned new nodes.

Planned new nodes arrive as object records, ``(conf_id, object_class, co_dn,
settings)``, before the registry knows them. They are turned into the tables
that the inventory is built from, with the distinguished name as object id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancfg.functions.columns import sorted_set, value_set
from rancfg.operators.objects import ACTIVE, active
from rancfg.plans.inventory import lte_inventory
from rancfg.sources.schemas import LTE_INVENTORY, REGISTRY, SOURCE_SCHEMAS
from rancfg.sources.tables import Tables

#: The parameter table that holds the settings of each object class.
CLASS_TABLES = {
    "IPNO": "c_lte_ipno",
    "RMOD_R": "c_srer_rmod_r",
    "MNL_R": "c_srm_mnl_r",
    "CH": "c_srm_ch",
    "LNCEL": "c_lte_lncel",
    "LNCEL_FDD": "c_lte_lncel_fdd",
    "SIB": "c_lte_sib",
}


def setting(name: str) -> Column:
    """The value of the first setting called ``name``, else NULL."""
    return F.get(F.filter("settings", lambda s: s["name"] == name), F.lit(0))["value"]


def digits(value: Column) -> Column:
    """``value`` if it is digits alone, else NULL."""
    return F.when(value.rlike(r"\A[0-9]+\z"), value)


def typed_setting(field: T.StructField) -> Column:
    """The value set for a column of a parameter table, in the column's type;
    NULL if it is missing or no such value."""
    value = setting(field.name.upper())
    return value if isinstance(field.dataType, T.StringType) else digits(value).try_cast(field.dataType)


def rollout_tables(records: DataFrame, plan: int) -> Tables:
    """The registry and parameter tables of the objects planned in ``plan``."""
    mine = records.where(F.col("conf_id") == plan)
    parent = F.when(F.col("co_dn").contains("/"), F.regexp_replace("co_dn", r"/[^/]*\z", ""))
    registry = mine.select("co_dn").distinct().select(
        F.col("co_dn").alias("co_gid"), parent.alias("co_parent_gid"), "co_dn", F.lit(None).cast("string").alias("co_name")
    )
    frames = {REGISTRY: registry}
    for cls, table in CLASS_TABLES.items():
        cols = [typed_setting(f).alias(f.name) for f in SOURCE_SCHEMAS[table].fields if f.name not in ("obj_gid", "conf_id")]
        frames[table] = mine.where(F.col("object_class") == cls).select(F.col("co_dn").alias("obj_gid"), "conf_id", *cols)
    return Tables(records.sparkSession, "", overrides=frames)


def rollout_inventory(records: DataFrame, plan: int) -> DataFrame:
    """The 18-column LTE inventory of the new nodes planned in ``plan``."""
    return lte_inventory(rollout_tables(records, plan).with_keyed_objects(), plan)


def rollout_conflicts(records: DataFrame, tables: Tables, plan: int) -> DataFrame:
    """``(kind, value, planned, active)``: addresses (``ip``) and cell
    identities (``cell id``) that a planned object shares with another planned
    object or with an active one. Identities compare as numbers; outer white
    space of addresses is ignored."""

    def address(value: Column) -> Column:
        return F.nullif(F.regexp_replace(value, r"\A\s+|\s+\z", ""), F.lit(""))

    def identity(value: Column) -> Column:
        return F.regexp_replace(digits(value), r"\A0+(?=[0-9])", "")

    kinds = (
        ("ip", "IPNO", "ipno_mpia_8", address),
        ("cell id", "LNCEL", "lncel_eutra_cel_id", identity),
    )
    planned = used = None
    for kind, cls, column, clean in kinds:
        new = records.where((F.col("conf_id") == plan) & (F.col("object_class") == cls)).select(F.lit(kind).alias("kind"), clean(setting(column.upper())).alias("value"), "co_dn")
        old = active(tables[CLASS_TABLES[cls]]).select(F.lit(kind).alias("kind"), clean(F.col(column).cast("string")).alias("value"), "obj_gid")
        planned = new if planned is None else planned.unionByName(new)
        used = old if used is None else used.unionByName(old)
    wanted = planned.where("value is not null").groupBy("kind", "value").agg(sorted_set("co_dn").alias("planned"))
    holders = used.join(wanted, ["kind", "value"], "left_semi").groupBy("kind", "value").agg(sorted_set("obj_gid").alias("active"))
    out = wanted.join(holders, ["kind", "value"], "left").withColumn("active", F.coalesce("active", F.array().cast("array<bigint>")))
    return out.where((F.size("planned") > 1) | (F.size("active") > 0))


def activated(tables: Tables, plan: int) -> Tables:
    """The tables as they are once ``plan`` is active: an object with planned
    rows has those in place of its active ones."""
    frames = {}
    for name in CLASS_TABLES.values():
        new = active(tables[name], plan)
        kept = active(tables[name]).join(new.select("obj_gid"), "obj_gid", "left_anti")
        frames[name] = kept.unionByName(new.withColumn("conf_id", F.lit(ACTIVE)))
    return tables.with_tables(**frames)


def activation_impact(tables: Tables, plan: int) -> DataFrame:
    """``(CELLID, column_name, old_values, new_values)``: every inventory value
    of a cell that activating ``plan`` changes. A cell that comes or goes is
    listed with all its columns and an empty list on the other side.

    A cell's distinct rows are gathered once, and the values of each column are
    taken from them after the two inventories have met."""
    names = [f.name for f in LTE_INVENTORY.fields if f.name != "CELLID"]

    def cells(inventory: DataFrame, side: str) -> DataFrame:
        return inventory.groupBy("CELLID").agg(F.array_sort(F.collect_set(F.struct(*names))).alias(side))

    none = F.array().cast("array<string>")

    def values(side: str, column: str) -> Column:
        return F.coalesce(value_set(F.col(side)[column].cast("array<string>")), none).alias(f"{side}_values")

    both = cells(lte_inventory(tables), "old").join(cells(lte_inventory(activated(tables, plan)), "new"), "CELLID", "full").where("not (old <=> new)")
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), values("old", c), values("new", c)) for c in names])
    return both.select("CELLID", F.explode(rows).alias("r")).select("CELLID", "r.*").where("not (old_values <=> new_values)")
