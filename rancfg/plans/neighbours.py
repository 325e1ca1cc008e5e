"""Handover relations between LTE cells, and the physical cell ids they allow.

``relations`` has one row per relation: ``relation_id``, the cell that hands
over (``source_gid``) and the one that takes over (``target_gid``). Cells are
the objects configured in ``c_lte_lncel``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rancfg.operators.graph import written
from rancfg.operators.objects import ACTIVE, active

#: Physical cell ids run from 0 to one less than this.
CODES = 504


def marked(relations: DataFrame, cells: DataFrame) -> DataFrame:
    """``relations`` with ``usable``: whether they join two different cells."""
    ids = cells.select("obj_gid").distinct()
    source = ids.select(F.col("obj_gid").alias("source_gid"), F.lit(True).alias("from_cell"))
    target = ids.select(F.col("obj_gid").alias("target_gid"), F.lit(True).alias("to_cell"))
    joined = relations.join(source, "source_gid", "left").join(target, "target_gid", "left")
    usable = F.col("from_cell") & F.col("to_cell") & (F.col("source_gid") != F.col("target_gid"))
    return joined.select("relation_id", "source_gid", "target_gid", F.coalesce(usable, F.lit(False)).alias("usable"))


def neighbour_repair(lncel: DataFrame, relations: DataFrame, conf_id: int = ACTIVE) -> DataFrame:
    """``(action, relation_id, source_gid, target_gid)``: the changes after
    which every relation joins two different cells, none is there twice and
    each has its way back.

    ``remove`` names a relation to delete (of equal ones all but that with the
    least id), ``add`` a missing way back, without an id.
    """
    rows = marked(relations, active(lncel, conf_id))
    pair = Window.partitionBy("source_gid", "target_gid", "usable")
    ranked = rows.withColumn("least", F.min("relation_id").over(pair))
    removed = ranked.where(~F.col("usable") | (F.col("relation_id") > F.col("least")))
    low, high = F.least("source_gid", "target_gid"), F.greatest("source_gid", "target_gid")
    ways = rows.where("usable").groupBy(low.alias("low"), high.alias("high")).agg(
        F.bool_or(F.col("source_gid") == low).alias("up"), F.bool_or(F.col("source_gid") == high).alias("down")
    )
    missing = ways.where("not (up and down)").select(
        F.lit("add").alias("action"),
        F.lit(None).cast("long").alias("relation_id"),
        F.when(F.col("up"), F.col("high")).otherwise(F.col("low")).alias("source_gid"),
        F.when(F.col("up"), F.col("low")).otherwise(F.col("high")).alias("target_gid"),
    )
    return removed.select(F.lit("remove").alias("action"), "relation_id", "source_gid", "target_gid").unionByName(missing)


NEIGHBOUR_REPAIR_SQL = """
WITH c AS (SELECT DISTINCT obj_gid FROM c_lte_lncel WHERE conf_id = 1),
g AS (
  SELECT r.*, row_number() OVER (PARTITION BY source_gid, target_gid ORDER BY relation_id) AS k
  FROM lte_neighbours r
  WHERE source_gid <> target_gid AND source_gid IN (FROM c) AND target_gid IN (FROM c)
)
SELECT 'remove' AS action, relation_id, source_gid, target_gid FROM lte_neighbours
WHERE relation_id NOT IN (SELECT relation_id FROM g WHERE k = 1)
UNION ALL
SELECT 'add', NULL, target_gid, source_gid FROM g AS a
WHERE k = 1 AND NOT EXISTS (FROM g AS b WHERE b.source_gid = a.target_gid AND b.target_gid = a.source_gid)
"""


# New physical cell ids ---------------------------------------------------------
#
# A cell and the cells it hands over to must all have different codes. So the
# cells are coloured group by group, a group being a cell with its targets, and
# the links between all pairs of a group are never written out.


def _accepted(members: DataFrame, proposals: DataFrame) -> DataFrame:
    """The ``proposals`` ``(cell, code)`` that win: of the cells of a group
    that want the same code, the one that comes first by a hash of its id. A
    cell wins if it does in all its groups, so no two linked cells do."""
    rank = F.struct(F.xxhash64("cell").alias("h"), "cell")
    first = F.min(rank).over(Window.partitionBy("group", "code"))
    met = members.join(proposals, "cell").withColumn("wins", first == rank)
    return met.groupBy("cell", "code").agg(F.bool_and("wins").alias("wins")).where("wins").select("cell", "code")


def _kept_codes(members: DataFrame, clashing: DataFrame) -> DataFrame:
    """The cells of ``clashing (cell, code)`` that keep their code: as many as
    possible, so each of the others is linked to one that keeps the same."""
    kept, open_ = None, clashing
    while not open_.isEmpty():
        won = written(_accepted(members, open_))
        kept = won if kept is None else kept.unionByName(won)
        taken = members.join(won, "cell").select("group", "code").distinct()
        beaten = members.join(open_, "cell").join(taken, ["group", "code"]).select("cell").distinct()
        open_ = written(open_.join(beaten, "cell", "left_anti"))
    return clashing.limit(0) if kept is None else kept


def _free_codes(members: DataFrame, given: DataFrame, open_: DataFrame) -> DataFrame:
    """``(cell, free)``: for each open cell the codes that no linked cell has."""
    groups = members.join(open_, "cell").select("cell", "group")
    touched = groups.select("group").distinct()
    used = members.join(touched, "group").join(given, "cell").groupBy("group").agg(F.collect_set("code").alias("codes"))
    seen = groups.join(used, "group").select("cell", F.explode("codes").alias("code")).groupBy("cell").agg(F.collect_set("code").alias("codes"))
    every = F.sequence(F.lit(0), F.lit(CODES - 1))
    return open_.join(seen, "cell", "left").select("cell", F.array_except(every, F.coalesce("codes", F.array().cast("array<int>"))).alias("free"))


def physical_cell_id_plan(lncel: DataFrame, relations: DataFrame, conf_id: int = ACTIVE) -> DataFrame:
    """``(obj_gid, old_code, clash, new_code)`` for every configured cell.

    Two cells are linked if one hands over to the other, or a third one to
    both; linked cells need different codes. A cell without a ``clash`` keeps
    its valid code. Of clashing cells as many keep theirs as can. All others
    get a code that no linked cell has; only where the linked cells use up all
    codes is ``new_code`` NULL.

    Codes are given in rounds. In each, every open cell asks for a random one
    of its free codes, and of linked cells that ask for the same one, one gets
    it. Codes once given stay, so each round leaves fewer cells.
    """
    cells = active(lncel, conf_id).groupBy("obj_gid").agg(F.min("lncel_phy_cell_id").alias("old_code"))
    cells = written(cells.select(F.col("obj_gid").alias("cell"), "old_code"))
    links = marked(relations, cells.select(F.col("cell").alias("obj_gid"))).where("usable")
    own = cells.select(F.col("cell").alias("group"), "cell")
    members = written(own.unionByName(links.select(F.col("source_gid").alias("group"), F.col("target_gid").alias("cell")).distinct()))

    valid = cells.where(F.col("old_code").between(0, CODES - 1)).select("cell", F.col("old_code").alias("code"))
    shared = members.join(valid, "cell").groupBy("group", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    clashing = written(members.join(valid, "cell").join(shared, ["group", "code"]).select("cell", "code").distinct())

    given = written(valid.join(clashing, "cell", "left_anti").unionByName(_kept_codes(members, clashing)))
    open_ = written(cells.select("cell").join(given, "cell", "left_anti"))
    turn = 0
    while not open_.isEmpty():
        free = _free_codes(members, given, open_)
        pick = F.pmod(F.xxhash64("cell", F.lit(turn)), F.size("free")).cast("int")
        asked = written(free.select("cell", F.when(F.size("free") > 0, F.get("free", pick)).alias("code")))
        settled = _accepted(members, asked.where("code is not null")).unionByName(asked.where("code is null"))
        given = written(given.unionByName(settled))
        open_ = written(open_.join(given, "cell", "left_anti"))
        turn += 1
    return cells.join(given, "cell").join(clashing.select("cell", F.lit(True).alias("clash")), "cell", "left").select(
        F.col("cell").alias("obj_gid"), "old_code", F.coalesce("clash", F.lit(False)).alias("clash"), F.col("code").alias("new_code")
    )
