"""Exact deduplication of texts by the byte strings themselves.

Every task first puts its own texts into a trie, so that a text that stands in
a third of all rows leaves it once. What is left of texts of equal length and
content hash meets in one partition, whose trie decides which are equal. Hashes
only bring texts together; no two are taken for equal because of one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import small
from rancfg.llm.storage import stored
from rancfg.llm.trie import Trie

#: Memory for the texts that a task holds at once; beyond it, whole subtrees move on.
TRIE_BYTES = 64 << 20
#: Rows and bytes of text in one Arrow batch.
BATCH_ROWS, BATCH_BYTES = 10_000, 8 << 20

PLACED = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("node", pa.int64()), ("copies", pa.int64()), ("length", pa.int64()), ("hash", pa.int64()), ("sha256", pa.string()), ("text", pa.binary())])
OWNED = pa.schema([("node", pa.int64()), ("owner_id", pa.int64()), ("owner_row", pa.int64()), ("total", pa.int64())])


class Copies:
    """What a trie stores where a text ends: the smallest identifier, how many
    rows have the text, and the nodes of other tries merged into it."""

    __slots__ = ("least", "count", "nodes")

    def __init__(self, node: int):
        self.least, self.count, self.nodes = (math.inf, math.inf, None), 0, [node]

    def add(self, identifier: tuple, count: int) -> None:
        self.least, self.count = min(self.least, identifier), self.count + count


def identifier(doc_id: int | None, row: int, largest: bool) -> tuple:
    """Sorts rows by id, the wanted end first, NULL last, then by ``row``."""
    return (math.inf if doc_id is None else -doc_id if largest else doc_id, row, doc_id)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(held) == BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _combined(docs: DataFrame, largest: bool) -> DataFrame:
    """One row for each document, with the ``node`` of its text, and one for
    each node, with its text, ``copies`` and the smallest identifier of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, row, node = Trie(), TaskContext.get().partitionId() << 40, TaskContext.get().partitionId() << 40

        def texts(found: Iterator[tuple[bytes, Copies]]) -> Iterator[tuple]:
            for text, own in found:
                digest = hashlib.sha256(text)
                key = int.from_bytes(digest.digest()[:8], "big", signed=True)
                yield own.least[2], own.least[1], own.nodes[0], own.count, len(text), key, digest.hexdigest(), text

        for batch in batches:
            placed = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                end = trie.node((text.as_py() or b"").lower())
                if end.value is None:
                    end.value, node = Copies(node), node + 1
                end.value.add(identifier(doc_id, row, largest), 1)
                placed.append((doc_id, row, end.value.nodes[0], None, None, None, None, None))
                row += 1
                if trie.size > TRIE_BYTES:
                    yield from _batches(texts(trie.largest_branch()), PLACED)
            yield from _batches(iter(placed), PLACED)
        yield from _batches(texts(trie.drain()), PLACED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, row long, node long, copies long, length long, hash long, sha256 string, text binary")


def _owners(texts: DataFrame, largest: bool) -> DataFrame:
    """``(node, owner_id, owner_row, total)``: for each node the smallest
    identifier of all equal texts, and how many rows have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            trie, last = Trie(), None
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("length", "hash", "node", "doc_id", "row", "copies")]
                for length, key, node, doc_id, row, copies, text in zip(*columns, batch.column("text")):
                    if (length, key) != last:  # the subtree of a length and hash is complete
                        yield from owned(trie)
                        last = (length, key)
                    end = trie.node(text.as_py())
                    if end.value is None:
                        end.value = Copies(node)
                    else:
                        end.value.nodes.append(node)
                    end.value.add(identifier(doc_id, row, largest), copies)
            yield from owned(trie)

        def owned(trie: Trie) -> Iterator[tuple]:
            for _, own in trie.drain():
                yield from ((node, own.least[2], own.least[1], own.count) for node in own.nodes)

        yield from _batches(rows(), OWNED)

    # By an expression of its own: Spark leaves out a repartition by the keys of
    # the join before it, and may then read that join's shuffle in other parts.
    together = texts.repartition(F.xxhash64("length", "hash")).sortWithinPartitions("length", "hash")
    return together.mapInArrow(run, "node long, owner_id long, owner_row long, total long")


def exact_copies(docs: DataFrame, largest: bool = True) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if their bytes are, with A-Z in lower case; NULL counts as
    empty. Of equal ones the row with the largest ``doc_id`` (else the smallest)
    is kept: its id is ``keep_id``. A NULL id is kept only where there is no
    other, and of rows that share the id too, exactly one is. ``text_sha256`` is
    the digest of the lower-cased text. Ids are whole numbers.
    """
    placed = stored(_combined(docs, largest), "texts")
    texts = placed.where("copies is not null")
    # A text whose length and hash no other task has met is alone; only the others move.
    shared = stored(texts.groupBy("length", "hash").agg(F.count(F.lit(1)).alias("_tasks")).where("_tasks > 1").drop("_tasks"), "shared")
    owners = stored(_owners(texts.join(small(shared), ["length", "hash"]), largest), "owners")
    named = texts.select("node", "sha256", "copies", F.col("doc_id").alias("own_id"), F.col("row").alias("own_row")).join(owners, "node", "left")
    merged = F.col("total").isNotNull()
    groups = named.select(
        "node", F.col("sha256").alias("text_sha256"),
        F.when(merged, F.col("owner_id")).otherwise(F.col("own_id")).alias("keep_id"),
        F.when(merged, F.col("owner_row")).otherwise(F.col("own_row")).alias("keep_row"),
        F.coalesce("total", "copies").alias("group_size"),
    )
    rows = placed.where("copies is null").select("doc_id", "row", "node")
    return rows.join(groups, "node").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
