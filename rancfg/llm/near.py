"""Group near-duplicate texts: candidates by shared keys, then exact checks.

Operators hash every text to keys such that similar texts share one. Texts
that share keys and have like sketches, directly or through others, form a
candidate group. Inside a
group all pairs are compared exactly, in blocks of bounded size and by matrix
products over the shingles that occur more than once, and only a spanning
forest of the found links leaves a block. So a group of n copies costs n rows
of output, never n * n, and no link between two texts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.llm.shingles import mix
from rancfg.llm.storage import held, stored

#: Rows and bytes of the largest stored table that is sent whole to every executor.
SMALL_ROWS, SMALL_BYTES = 1_000_000, 32 << 20
#: Shingles compared in one block: 8 bytes each, a few times over.
BLOCK_SHINGLES = 2_000_000
#: Rows of one key that are compared in one place; more are dealt out.
CROWD = 5_000
#: Places of 128 in which the sketches of similar texts may differ, by the bits kept of each place.
FAR = {1: 36, 4: 52}


def small(table: DataFrame) -> DataFrame:
    """A stored ``table``, marked for broadcast if it has few rows and its
    files are small; joined by a shuffle otherwise."""
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= SMALL_BYTES and table.count() <= SMALL_ROWS else table


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], names=list(columns))


def sketch(least: np.ndarray, depth: int = 1) -> tuple[np.ndarray, ...]:
    """``depth`` bits of each of 128 MinHash values per row, as two numbers a
    bit. Two texts with a Jaccard index of J differ in (1 - J) / 2 of the
    places with one bit, and in 15 / 16 * (1 - J) of them with four."""
    mixed, out = mix(least), []
    for k in range(depth):
        bits = np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(bool), axis=1).view(np.uint64)
        out += [bits[:, 0].copy(), bits[:, 1].copy()]
    return tuple(out)


def keyed(texts: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]], depth: int = 1) -> DataFrame:
    """``(key, unit, a, b, ...)`` rows for a frame of texts: ``keys`` yields
    these arrays for parts of a batch of it; ``a``, ``b`` and so on are the
    unit's ``sketch`` of that ``depth``."""
    names = ["key", "unit", *"abcdefgh"[: 2 * depth]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in keys(batch):
                yield _batch(**dict(zip(names, found)))

    return texts.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _near(sketches: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    low, high = (reduce(np.bitwise_or, [s[i] ^ s[j] for s in half]) for half in (sketches[::2], sketches[1::2]))
    return np.bitwise_count(low).astype(np.int16) + np.bitwise_count(high) <= FAR[len(sketches) // 2]


def _near_heads(names: list[str]) -> Column:
    """``_near`` for the columns ``names`` and those with a 0 behind the name."""
    low, high = (reduce(Column.bitwiseOR, [F.col(c).bitwiseXOR(F.col(f"{c}0")) for c in half]) for half in (names[::2], names[1::2]))
    return F.bit_count(low) + F.bit_count(high) <= FAR[len(names) // 2]


def _ties(key: np.ndarray, sketches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` that connect all rows of a key whose sketches are
    near each other. ``key`` is sorted.

    Rows near the first one of their key are tied to it. Only the others are
    compared with all rows of the key.
    """
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(start, len(key)))
    every, first = np.arange(len(key)), np.repeat(start, sizes)
    near = _near(sketches, every, first)
    found = [(first[near], every[near])]
    apart = np.add.reduceat(~near, start)
    few = np.repeat((apart > 0) & (sizes <= 32), sizes)
    rows = every[few]
    for k in range(1, int(sizes[(apart > 0) & (sizes <= 32)].max(initial=1))):
        i, j = rows[:-k], rows[k:]
        same = first[i] == first[j]
        i, j = i[same], j[same]
        close = _near(sketches, i, j)
        found.append((i[close], j[close]))
    for at, size in zip(start[(apart > 0) & (sizes > 32)], sizes[(apart > 0) & (sizes > 32)]):
        label = np.where(near[at : at + size], 0, np.arange(size))
        inside = np.arange(at, at + size)
        for i in np.flatnonzero(~near[at : at + size]):
            old = np.unique(label[_near(sketches, np.full(size, at + i), inside)])
            if len(old) > 1:
                label[np.isin(label, old)] = old[0]
        found.append((at + label, inside))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _crowds(rows: DataFrame) -> DataFrame:
    """``(key, least)``: keys of more than ``CROWD`` rows, and their least unit.

    Keys are first counted by remainder, about a thousand rows each, which
    leaves few rows to count by key.
    """
    part = F.pmod("key", F.lit(rows.count() // 1000 + 1)).alias("part")
    full = stored(rows.groupBy(part).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("part"), "parts")
    counts = rows.select("key", "unit", part).join(small(full), "part").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("unit").alias("least"))
    return stored(counts.where(F.col("n") > CROWD).select("key", "least"), "crowds")


def _dealt(rows: DataFrame, crowds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ties ``(a, b)`` of the rows of ``crowds`` that are near their key's least
    unit, and rows like ``rows`` by which the others meet all rows of
    their key: these are dealt into blocks, and each pair of a block of far
    rows and a block of all rows has a key of its own."""
    names = rows.columns[2:]
    crowded = stored(rows.join(small(crowds), "key").dropDuplicates(["key", "unit"]), "crowded")
    heads = stored(crowded.where("unit = least").select("key", *[F.col(c).alias(f"{c}0") for c in names]), "heads")
    judged = crowded.join(small(heads), "key").withColumn("near", _near_heads(names))
    ties = judged.where("near and unit != least").select(F.col("least").alias("a"), F.col("unit").alias("b"))
    blocks = lambda n: F.ceil(n / CROWD).cast("int")
    sizes = judged.groupBy("key").agg(blocks(F.count(F.lit(1))).alias("every"), blocks(F.count_if(~F.col("near"))).alias("far")).where("far > 0")
    pairs = F.expr("""array_distinct(concat(
        transform(sequence(0, far - 1), i -> struct(i as i, cast(pmod(xxhash64(unit), every) as int) as j)),
        if(near, array(), transform(sequence(0, every - 1), j -> struct(cast(pmod(xxhash64(unit), far) as int) as i, j as j)))))""")
    met = judged.join(small(stored(sizes, "sizes")), "key").select("key", "unit", *names, F.explode(pairs).alias("p"))
    return ties, met.select(F.xxhash64("key", "p.i", "p.j").alias("key"), "unit", *names)


def candidate_edges(rows: DataFrame) -> DataFrame:
    """``(a, b)``: units that share a key and may be similar, tied so that any
    two of them are connected. A task holds four numbers for each row of its
    partition; the rows of a key that has very many are dealt over many tasks.

    Texts often share a key by a common passage only. Their sketches tell:
    at a Jaccard index of 0.8 or more, they differ in more than ``FAR``
    places with a probability below one in 10**8. The keys, by far the largest
    table here, are removed once the ties are found.
    """
    with held(rows, "keys") as rows:
        crowds = _crowds(rows)
        if crowds.isEmpty():
            return stored(_tied(rows).distinct(), "ties")
        ties, met = _dealt(rows, crowds)
        return stored(_tied(rows.join(small(crowds), "key", "left_anti").unionByName(met)).unionByName(ties).distinct(), "ties")


def _tied(rows: DataFrame) -> DataFrame:
    """The ties within each key of ``rows``, found in one task a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        key = np.concatenate([x[0] for x in parts])
        order = np.argsort(key)
        key = key[order]
        again = np.append(False, key[1:] == key[:-1])
        shared = again | np.append(again[1:], False)
        key, order = key[shared], order[shared]
        if not len(key):
            return
        unit, *sketches = (np.concatenate([x[i] for x in parts])[order] for i in range(1, len(parts[0])))
        # The least unit comes first in each key, so the keys of a group tie its rows to the same one.
        order = np.lexsort((unit, key))
        key, unit = key[order], unit[order]
        i, j = _ties(key, [x[order].view(np.uint64) for x in sketches])
        i, j = i[unit[i] != unit[j]], j[unit[i] != unit[j]]
        low, high = np.minimum(unit[i], unit[j]), np.maximum(unit[i], unit[j])
        # Equal pairs come together by their hash.
        order = np.argsort(mix(low.view(np.uint64)) + high.view(np.uint64))
        low, high = low[order], high[order]
        fresh = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(low)]
        low, high = low[fresh], high[fresh]
        for at in range(0, len(low), 100_000):
            yield _batch(a=low[at : at + 100_000], b=high[at : at + 100_000])

    return rows.repartition("key").mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``(unit, root)`` for every unit in ``edges (a, b)``: the least unit that
    can be reached from it.

    Each round ties all neighbours of a unit to the least of them, first the
    larger ones, then the smaller ones, until nothing changes. The number of
    rounds grows with the logarithm of a component's size. A unit with very
    many neighbours is one row of the aggregate; its join partners are split
    by adaptive execution.
    """
    tied = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges")
    state = None
    while True:
        both = tied.unionByName(tied.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(lower, "u")
        tied = stored(joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lower.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return tied.groupBy("u").agg(F.min("v").alias("root")).select(F.col("u").alias("unit"), "root").unionByName(
        tied.select(F.col("v").alias("unit"), F.col("v").alias("root")).distinct()
    )


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int, rows: slice) -> np.ndarray:
    """How many shingles each of ``rows`` shares with each of ``n`` texts.
    ``values`` are columns from 0, ``owner`` the text of each value."""
    out, width = np.zeros((rows.stop - rows.start, n), np.float32), 1024
    cuts = np.searchsorted(values, np.arange(0, values[-1] + 1 + width, width)) if len(values) else [0]
    for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], values[a:b] - c * width] = 1
        out += part[rows] @ part.T
    return out


def linked(sets: list[np.ndarray], copies: np.ndarray, percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct shingle arrays: the first text of each one's
    component, and how many documents it is linked to.

    Two texts link if 100 * shared >= percent * united. With ``side`` only
    pairs of different sides count as links here.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    label, links = np.arange(n), np.zeros(n, np.int64)
    if n < 2:
        return label, links
    if n == 2:
        both = np.sort(np.concatenate(sets))
        shared = np.count_nonzero(both[1:] == both[:-1])
        if (side is None or side[0] != side[1]) and shared and 100 * shared >= percent * (sizes.sum() - shared):
            return np.zeros(2, np.int64), copies[::-1].copy()
        return label, links
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.append(True, values[1:] != values[:-1])[: len(values)]
    often = np.repeat(np.diff(np.append(np.flatnonzero(start), len(values))) > 1, np.diff(np.append(np.flatnonzero(start), len(values))))
    columns, owner = np.cumsum(start[often]) - 1, owner[often]
    for at in range(0, n, 512):
        rows = slice(at, min(n, at + 512))
        shared = _overlaps(columns, owner, n, rows)
        near = (shared > 0) & (100 * shared.astype(np.float64) >= percent * (sizes[rows, None] + sizes[None, :] - shared.astype(np.float64)))
        near[np.arange(rows.stop - at), np.arange(at, rows.stop)] = False
        if side is not None:
            near &= side[rows, None] != side[None, :]
        links[rows] = near @ copies
        for i in np.flatnonzero(near.any(axis=1)):
            old = np.unique(label[np.append(np.flatnonzero(near[i]), at + i)])
            if len(old) > 1:
                label[np.isin(label, old)] = old[0]
    return label, links


def verify(members: DataFrame, sets: Callable[[pa.Array], list[np.ndarray]], percent: int = 80) -> DataFrame:
    """``(unit, other, links)`` from ``members (root, unit, copies, size, text)``:
    the exact links among the units of each root.

    A root whose texts together exceed a block is dealt into buckets, and each
    pair of buckets is a block. ``other`` is a unit of the same component, and
    ``links`` the documents that the unit links to, in this block.
    """
    totals = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("buckets")).where("buckets > 1")
    dealt = members.join(totals, "root", "left").withColumn("buckets", F.coalesce("buckets", F.lit(1)))
    mine = F.expr("cast(pmod(xxhash64(unit), buckets) as int)")
    blocks = dealt.withColumn("mine", mine).withColumn("other", F.explode(F.expr("sequence(0, buckets - 1)")))
    blocks = blocks.select("root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "unit", "copies", "text")

    def ids(table: pa.Table) -> np.ndarray:
        return np.stack([table[c].to_numpy() for c in ("root", "i", "j")], axis=1)

    def compare(table: pa.Table) -> pa.RecordBatch:
        block, (unit, copies, mine) = ids(table), (table[c].to_numpy() for c in ("unit", "copies", "mine"))
        text = table["text"].combine_chunks()
        # Arrays of a few hundred short texts stay in the processor's cache.
        own = [s for at in range(0, len(text), 256) for s in sets(text.slice(at, 256))]
        other, links = unit.copy(), np.zeros(len(unit), np.int64)
        cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1), len(unit)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            side = mine[a:b] if block[a, 1] != block[a, 2] else None
            label, links[a:b] = linked(own[a:b], copies[a:b], percent, side)
            other[a:b] = unit[a:b][label]
        return _batch(unit=unit, other=other, links=links)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # rows of the last block, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            block = ids(table)
            begin = int(np.append(np.flatnonzero((block != block[-1]).any(axis=1)), -1).max()) + 1
            if begin == 0 and held and (ids(held[0].slice(0, 1)) == block[-1]).all():
                held.append(table)
                continue
            if held or begin:
                yield compare(pa.concat_tables([*held, table.slice(0, begin)]))
            held = [table.slice(begin)]
        if held:
            yield compare(pa.concat_tables(held))

    return blocks.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "unit").mapInArrow(run, "unit long, other long, links long")
