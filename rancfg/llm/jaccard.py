"""Exact similarity join of documents by the Jaccard index of word shingles.

Sets are partitioned by a hash of their elements into as many segments as two
similar sets of a size band can differ in, and a few more. Then some segments
must agree, and their hashes are the keys by which candidates meet. Small sets
get half as many segments, each keyed by itself and by every subset with one
element less, because that leaves longer and so rarer segments at little cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import candidate_edges, components, keyed, sketch, small, verify
from rancfg.llm.shingles import buffer_of, distinct_sets, least_hashes, mix, word_hashes, word_shingles
from rancfg.llm.storage import stored

PERCENT = 80
#: Texts that are hashed at once.
SLICE = 256


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct five-word shingles of each text of a column."""
    return distinct_sets(*word_shingles(*word_hashes(*buffer_of(column))))


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for the empty set."""
    return np.array([mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], np.uint64)


@cache
def bands(least: int) -> tuple[tuple[int, int, int, bool, int], ...]:
    """``(low, high, segments, deletions, spare)`` of every size band up to the
    first above ``least``; low and high are the sizes of the larger set.

    Sets of up to ``high`` elements that are similar enough differ in at most
    ``2 * high * (1 - t) / (1 + t)`` elements. Without deletions, one more
    segment than that has an equal one; with them, half as many do. ``spare``
    more segments allow for those that are too short to tell sets apart.
    The way that makes fewer keys for the largest set is taken.
    """
    out, low = [], 5
    while not out or out[-1][0] <= least:
        high = max(low, int(low * 1.3))
        apart = 2 * high * (100 - PERCENT) // (100 + PERCENT)
        plans = []
        for deletions in (False, True):
            needed, smallest, spare = (apart // 2 if deletions else apart) + 1, max(4, low * PERCENT / 100), 0
            for _ in range(8):
                mean = smallest / (needed + spare)
                weak = (needed + spare) * math.exp(-mean) * (1 + mean * deletions)
                spare = 0 if needed == 1 else math.ceil(weak + 3 * math.sqrt(weak))
                if spare > 4 * needed:
                    break
            segments = needed + spare
            plans.append((segments + deletions * high, segments, deletions, spare))
        _, segments, deletions, spare = min(plans)
        out.append((low, high, segments, deletions, spare))
        low = high + 1
    return tuple(out)


def segment_keys(s: np.ndarray) -> np.ndarray:
    """The keys of a sorted distinct set in every band where it may find a partner.

    A segment without elements (or, with deletions, one left without) says
    nothing, so its key is used only by the rare sets that have more of them
    than the band can spare; every similar pair still shares a key.
    """
    n, out = len(s), []
    if n < 4:  # similar sets of so few elements are equal
        return np.zeros(0, np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(s), dtype=np.uint64)])
    for low, high, segments, deletions, spare in bands(n * 100 // PERCENT):
        if n > high or low * PERCENT > n * 100:
            continue
        edges = (np.arange(1, segments, dtype=np.float64) * (2.0**64 / segments)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(s, edges), [n]])
        sums, sizes = total[cuts[1:]] - total[cuts[:-1]], np.diff(cuts)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(low << 32))
        weak = sizes <= (1 if deletions else 0)
        keep = np.ones(segments, bool) if weak.sum() > spare else sizes > 0
        out.append(mix(sums[keep] + salt[keep]))
        if deletions:
            where = np.repeat(np.arange(segments), sizes)
            keep = np.ones(n, bool) if weak.sum() > spare else sizes[where] > 1
            out.append(mix(sums[where] - mix(s) + salt[where])[keep])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few texts, whose sets and keys fit into little memory."""
    return (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in _slices(batch)):
        sets = shingle_sets(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids(sets).view(np.int64))], names=["doc_id", "n_shingles", "unit"])


def _keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    seen: set[int] = set()  # copies within a batch give their keys once
    for part in _slices(batch):
        sets = shingle_sets(part.column("text"))
        new = {int(u): s for u, s in zip(set_ids(sets), sets) if len(s) and int(u) not in seen}
        if not new:
            continue
        seen |= new.keys()
        units, chosen = np.array(list(new), np.uint64), list(new.values())
        found = [segment_keys(s) for s in chosen]
        counts = [len(k) for k in found]
        a, b = sketch(least_hashes(np.concatenate(chosen), np.cumsum([0, *map(len, chosen)]), 128))
        yield np.concatenate(found), np.repeat(units, counts), np.repeat(a, counts), np.repeat(b, counts)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    A document's set holds its distinct runs of five words (A-Z in lower case),
    or its whole sequence if it has fewer. Two documents link if their sets
    share at least 80 % of what they hold together; ``component_id`` is the
    least id reachable over links. NULL and empty texts have no set and link
    with nothing. Repeated rows link with each other; a NULL id is never the
    least.
    """
    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInArrow(_describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, unit long"), "sets")
    full = described.where("n_shingles > 0")
    units = stored(full.groupBy("unit").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size")), "units")
    groups = components(candidate_edges(keyed(texts, _keys)))
    members = stored(groups.join(units.where("first is not null"), "unit"), "members")
    chosen = small(members.withColumnRenamed("first", "doc_id"))
    links = stored(verify(texts.join(chosen, "doc_id").dropDuplicates(["unit"]).select("root", "unit", "copies", "size", "text"), shingle_sets, PERCENT), "links")
    roots = components(links.select(F.col("unit").alias("a"), F.col("other").alias("b")))
    degree = links.groupBy("unit").agg(F.sum("links").alias("links"))
    known = units.join(roots, "unit", "left").withColumn("root", F.coalesce("root", "unit")).join(degree, "unit", "left")
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(known.join(least, "root").select("unit", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "components")
    return described.join(small(named), "unit", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
