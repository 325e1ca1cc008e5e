"""Address blocks that cover the management addresses of the nodes."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rancfg.operators.objects import ACTIVE, active

_BYTE = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{_BYTE}(\.{_BYTE}){{3}}\z"
#: Addresses are looked at in two halves of this many bits, so that no group
#: exceeds 65,536 rows.
HALF = 16


def node_addresses(ipno: DataFrame, wbts: DataFrame, conf_id: int = ACTIVE) -> DataFrame:
    """``(obj_gid, address, number)``: the address texts of the configured LTE
    and 3G nodes without outer white space, NULL ones left out. ``number`` is
    the IPv4 address as a number, NULL for ``0.0.0.0`` and any other text."""
    rows = active(ipno, conf_id).select("obj_gid", F.col("ipno_mpia_8").alias("address")).unionByName(
        active(wbts, conf_id).select("obj_gid", F.col("wbts_btsip_address").alias("address"))
    )
    clean = rows.where("address is not null").select("obj_gid", F.regexp_replace("address", r"\A\s+|\s+\z", "").alias("address"))
    parts = F.split("address", r"\.")
    number = reduce(add, (F.get(parts, i).try_cast("long") * (1 << 8 * (3 - i)) for i in range(4)))
    return clean.withColumn("number", F.when(F.col("address").rlike(IPV4), F.nullif(number, F.lit(0).cast("long"))))


def _free_bits(first: Column, last: Column, x: Column) -> Column:
    """The most low bits of ``x`` that can take any value within the run of
    numbers from ``first`` to ``last``."""
    fits = [(F.floor(x / (1 << k)) * (1 << k) >= first) & (F.floor(x / (1 << k)) * (1 << k) + ((1 << k) - 1) <= last) for k in range(1, HALF + 1)]
    return reduce(add, (f.cast("int") for f in fits))


def _with_blocks(numbers: DataFrame, group: Column, x: Column, name: str) -> DataFrame:
    """Distinct ``numbers`` with ``name``: the free bits of the largest block
    of present numbers around each ``x`` of its ``group``."""
    # Within a run of neighbours, number and position rise together.
    place = Window.partitionBy(group).orderBy(x)
    runs = numbers.withColumn("_run", x - F.row_number().over(place))
    whole = Window.partitionBy(group, "_run")
    return runs.withColumn(name, _free_bits(F.min(x).over(whole), F.max(x).over(whole), x)).drop("_run")


def address_blocks(addresses: DataFrame) -> DataFrame:
    """``(block, addresses, nodes)``: the shortest list of blocks that hold
    every ``number`` of ``addresses`` and no other address.

    A block such as ``192.0.2.8/30`` is the largest aligned range around an
    address whose members are all there. Ranges are found among the last 16
    bits of each first half, then among the first halves that are complete.
    """
    valid = addresses.where("number is not null").select("obj_gid", "number")
    high, low = F.floor(F.col("number") / (1 << HALF)), F.pmod("number", F.lit(1 << HALF))
    numbers = valid.select("number").distinct().withColumn("high", high).withColumn("low", low)
    small = _with_blocks(numbers, F.col("high"), F.col("low"), "bits")
    # At most 65,536 rows reach the window over all complete halves.
    full = small.where(F.col("bits") == HALF).select("high").distinct()
    large = _with_blocks(full, F.lit(0), F.col("high"), "more")
    sized = small.join(large, "high", "left").select("number", (F.col("bits") + F.coalesce("more", F.lit(0))).alias("bits"))
    placed = valid.join(sized, "number")
    size = F.pow(F.lit(2), F.col("bits")).cast("long")
    blocks = placed.withColumn("size", size).withColumn("start", F.floor(F.col("number") / F.col("size")) * F.col("size"))
    found = blocks.groupBy("start", "bits", "size").agg(F.count_distinct("obj_gid").alias("nodes"))
    dotted = F.concat_ws(".", *[F.pmod(F.floor(F.col("start") / (1 << 8 * (3 - i))), F.lit(256)).cast("string") for i in range(4)])
    return found.select(F.concat(dotted, F.lit("/"), F.lit(32) - F.col("bits")).alias("block"), F.col("size").alias("addresses"), "nodes")


NODE_ADDRESS_BLOCKS_SQL = r"""
WITH t AS (
  SELECT obj_gid, regexp_replace(ipno_mpia_8, '^\s+|\s+$', '', 'g') AS a FROM c_lte_ipno WHERE conf_id = 1
  UNION ALL SELECT obj_gid, regexp_replace(wbts_btsip_address, '^\s+|\s+$', '', 'g') FROM c_rnc_wbts WHERE conf_id = 1
), v AS (
  SELECT obj_gid, list_reduce([CAST(p AS BIGINT) FOR p IN string_split(a, '.')], lambda x, y: x * 256 + y) AS n
  FROM t WHERE regexp_full_match(a, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}')
    AND NOT ends_with(a, '.') AND a <> '0.0.0.0'
), full_blocks AS (
  SELECT k, n >> k AS p FROM (SELECT DISTINCT n FROM v), range(33) AS r(k)
  GROUP BY ALL HAVING count(*) = (1 :: BIGINT) << k
), widest AS (SELECT n, max(k) AS k FROM (SELECT DISTINCT n FROM v) JOIN full_blocks ON p = n >> k GROUP BY n)
SELECT concat_ws('.', s >> 24, s >> 16 & 255, s >> 8 & 255, s & 255) || '/' || (32 - k) AS block,
  (1 :: BIGINT) << k AS addresses, nodes
FROM (SELECT (n >> k) << k AS s, k, count(DISTINCT obj_gid) AS nodes FROM v JOIN widest USING (n) GROUP BY ALL)
"""
