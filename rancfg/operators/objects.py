"""Joining parameter rows to the object registry and to related objects.

A parameter table row names its object only by id. Its distinguished name
(DN), user label and parent come from the registry; a child's settings reach
its parent, or a parent's reach its child, through the registry's parent id.
All joins here are single-key equi-joins that Spark plans as shuffle or
broadcast joins on its own; nothing is forced to broadcast, because the
registry is the largest table of a dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.functions.columns import dn_id

ACTIVE = 1

# Id tokens read out of every DN once, into ``key_<class>`` columns.
KEY_CLASSES = ("MRBTS", "LNCEL", "LCELL", "WBTS", "RNC")


def key_col(cls: str) -> str:
    """Name of the keyed-registry column holding the id after ``<cls>-``."""
    return f"key_{cls.lower()}"


def object_keys(registry: DataFrame) -> DataFrame:
    """The registry with the ids its DNs carry: ``co_gid, co_parent_gid`` and
    one ``key_<class>`` column per class in ``KEY_CLASSES`` (text, NULL when
    absent; see ``dn_id``). ``co_name`` stays for 3G objects only, whose cells
    are named there; the long DNs themselves are left out, since every builder
    joins to this table."""
    return registry.select(
        "co_gid",
        "co_parent_gid",
        F.when(dn_id("co_dn", "WBTS").isNotNull(), F.col("co_name")).alias("co_name"),
        *[dn_id("co_dn", c).alias(key_col(c)) for c in KEY_CLASSES],
    )


def keyed_objects(tables) -> DataFrame:
    """The keyed registry of a set of tables: a materialized one when the
    tables carry it (``Tables.with_keyed_objects``), else computed lazily, in
    which case Spark keeps only the key columns a plan uses."""
    make = getattr(tables, "keyed_objects", None)
    if callable(make):
        return make()
    from rancfg.sources.schemas import REGISTRY

    return object_keys(tables[REGISTRY])


def active(params: DataFrame, conf_id: int = ACTIVE) -> DataFrame:
    """Rows of one configuration (1 is the active one); reaches the scan as a
    pushed filter."""
    return params.where(F.col("conf_id") == conf_id)


def objects(registry: DataFrame, *extra: str) -> DataFrame:
    """The registry columns a join needs: id, parent id and ``extra``."""
    return registry.select("co_gid", "co_parent_gid", *extra)


def with_object(
    params: DataFrame, registry: DataFrame, *extra: str, how: str = "inner"
) -> DataFrame:
    """Add the parent id and ``extra`` registry columns to parameter rows.

    ``how="left"`` keeps rows whose object has no registry row (their keys are
    NULL); the builders use ``"inner"`` because such rows carry no key.
    """
    reg = objects(registry, *extra)
    joined = params.join(reg, params["obj_gid"] == reg["co_gid"], how)
    return joined.drop("co_gid")


def with_parent(
    child: DataFrame,
    parent: DataFrame,
    prefix: str = "parent_",
) -> DataFrame:
    """Inner-join a child (carrying ``co_parent_gid``) to its parent's
    parameter rows; parent value columns keep their names, and the parent's
    ``obj_gid``/``conf_id`` are renamed with ``prefix``."""
    p = parent.withColumnsRenamed(
        {"obj_gid": f"{prefix}obj_gid", "conf_id": f"{prefix}conf_id"}
    )
    return child.join(p, child["co_parent_gid"] == p[f"{prefix}obj_gid"], "inner")


def child_rows(
    child_params: DataFrame, registry: DataFrame, key: str = "child_parent_gid"
) -> DataFrame:
    """Child parameter rows keyed by their registry parent id (``key``).

    A child row without a registry row has no parent and is dropped, since
    it can never match a parent.
    """
    reg = registry.select(
        F.col("co_gid").alias("_child_gid"), F.col("co_parent_gid").alias(key)
    ).where(F.col(key).isNotNull())
    joined = child_params.join(reg, child_params["obj_gid"] == reg["_child_gid"])
    return joined.drop("_child_gid", "obj_gid", "conf_id")

