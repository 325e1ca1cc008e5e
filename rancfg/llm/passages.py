"""Near-duplicate passages (lines, paragraphs) across and within documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import candidate_edges, components, keyed, sketch, small, verify
from rancfg.llm.shingles import mix
from rancfg.llm.storage import stored

#: Lines of a candidate group above which it is looked at more closely.
LARGE = 64


def bands_needed(rows: int, percent: int, recall: float) -> int:
    """Bands of ``rows`` hashes by which texts of a Jaccard index of
    ``percent`` % meet with the probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` columns of a signature matrix."""
    n, width = signature.shape
    salt = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(signature) * salt).reshape(n, width // rows, rows).sum(axis=2, dtype=np.uint64))


def duplicate_passages(
    docs: DataFrame,
    long_enough: Column,
    signature: Callable[[pa.Array], np.ndarray],
    rows: int,
    bands: int,
    sets: Callable[[pa.Array], list[np.ndarray]],
    percent: int,
) -> DataFrame:
    """``(doc_id, passage, first_doc, first_passage, kept)`` for each line of
    ``docs`` in a group of two or more similar lines.

    ``passage`` counts the lines of a text from 0. ``long_enough`` tells from
    the column ``line`` which ones take part. Equal lines are one unit from the
    start. Units whose ``signature``, of 128 MinHash values, agrees in one
    of ``bands`` bands of ``rows`` values are candidates; links are exact on ``sets``; groups are connected components.
    The line with the least ``(doc_id, passage)`` of each group is kept.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("passage", "line")).where(long_enough)
    lines = lines.withColumn("unit", F.xxhash64("line"))
    placed = stored(lines.select("doc_id", "passage", "unit", F.length("line").alias("size")), "passages")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "passage")
    units = stored(placed.groupBy("unit").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size")), "units")

    def keys(batch: pa.RecordBatch, depth: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
        unit, first = np.unique(batch.column("unit").to_numpy(), return_index=True)
        lines = batch.column("line")
        # ASCII lines, which hash faster, come first. Arrays of a few hundred lines stay in the processor's cache.
        order = np.argsort(~pc.string_is_ascii(lines).to_numpy(zero_copy_only=False)[first], kind="stable")
        unit, chosen = unit[order], lines.take(pa.array(first[order]))
        least = np.concatenate([signature(chosen.slice(at, 256)) for at in range(0, max(1, len(chosen)), 256)])
        found = band_keys(least[:, : rows * bands], rows)
        yield found.ravel(), *(np.repeat(x, bands) for x in (unit.view(np.uint64), *sketch(least, depth)))

    groups = components(candidate_edges(keyed(lines.select("unit", "line"), keys)))
    members = stored(groups.join(units, "unit").select("root", "unit", "copies", "size", "first.doc_id", "first.passage"), "members")
    texts = lines.select("doc_id", "passage", "line").join(small(members), ["doc_id", "passage"]).dropDuplicates(["unit"])
    texts = stored(texts.select("root", "unit", "copies", "size", "line"), "texts")
    # Short sketches also tie some lines that only share a common passage, and
    # the more lines there are, the more such ties chain them into one group.
    # Large groups are formed anew by longer sketches before all pairs of a group are compared.
    large = small(stored(members.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE).select("root"), "large"))
    if not large.isEmpty():
        mixed = texts.join(large, "root", "left_semi")
        closer = components(candidate_edges(keyed(mixed.select("unit", "line"), partial(keys, depth=4), depth=4)))
        texts = texts.join(large, "root", "left_anti").unionByName(mixed.drop("root").join(small(stored(closer, "closer")), "unit"))
    links = verify(texts.withColumnRenamed("line", "text"), sets, percent)
    roots = components(links.where("unit != other").select(F.col("unit").alias("a"), F.col("other").alias("b")))
    known = units.join(roots, "unit", "left").withColumn("root", F.coalesce("root", "unit"))
    least = known.groupBy("root").agg(F.min("first").alias("least"), F.sum("copies").alias("n")).where("n > 1")
    named = stored(known.join(least, "root").select("unit", F.col("least.doc_id").alias("first_doc"), F.col("least.passage").alias("first_passage")), "groups")
    found = placed.join(small(named), "unit")
    kept = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("passage") == F.col("first_passage"))
    return found.select("doc_id", "passage", "first_doc", "first_passage", kept.alias("kept"))


def remove_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``duplicate_passages`` doesn't keep, and
    without the documents of which nothing is left; all columns stay, and
    ``n_chars``, if there, is counted anew."""
    gone = stored(found.where("not kept").groupBy("doc_id").agg(F.collect_set("passage").alias("_gone")), "removed").withColumnRenamed("doc_id", "_id")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    out = docs.join(small(gone), docs["doc_id"] == F.col("_id"), "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
