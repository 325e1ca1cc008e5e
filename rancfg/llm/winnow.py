"""Passages that repeat word for word inside otherwise different paragraphs.

Comparing passages at every word would take as many rows as there are words.
Winnowing takes a few of them at places set by the words themselves: of every
``WINDOW`` neighbouring places the one with the least hash. Wherever a long
enough passage stands, the same places are taken in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import small
from rancfg.llm.shingles import buffer_of, mix, word_hashes
from rancfg.llm.storage import stored

#: Words of a compared passage, and neighbouring places of which one is taken:
#: a repeated run of 20 + 31 - 1 = 50 words or more always holds such a passage.
WORDS, WINDOW = 20, 31
#: Texts of a batch that are hashed at once.
SLICE = 256
_FACTORS = np.random.default_rng(7).integers(0, 2**63, (2, WORDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding(values: np.ndarray, pick: Callable[..., np.ndarray]) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``WINDOW`` consecutive values."""
    width, out = 1, values
    while 2 * width <= WINDOW:
        out, width = pick(out[:-width], out[width:]), 2 * width
    rest = WINDOW - width
    return pick(out[:-rest], out[rest:]) if rest else out


def chosen_places(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row, and the place among ``words``, of every passage to compare.
    ``rows`` are the n + 1 word offsets of the texts."""
    counts = np.maximum(np.diff(rows) - WORDS + 1, 0)  # places at which a passage can begin
    row = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]
    inside = np.arange(len(row)) - before[row]
    place = rows[row] + inside
    # Texts are set apart, so that no window reaches from one into the next.
    spread = np.arange(len(row)) + row * (WINDOW - 1)
    hashes = np.full(len(row) + len(counts) * (WINDOW - 1) + WINDOW, np.uint64(2**64 - 1))
    hashes[spread] = mix(words[place] * _FACTORS[0, 0] + words[place + 1] * _FACTORS[0, 1]) >> np.uint64(1)
    least = _sliding(hashes, np.minimum)
    whole = np.zeros(len(least), bool)
    whole[spread[inside < np.maximum(counts[row] - WINDOW + 1, 1)]] = True
    least[~whole] = 0
    # A place is taken if its hash is the least of some window that holds it.
    most = _sliding(np.concatenate([np.zeros(WINDOW - 1, np.uint64), least]), np.maximum)
    taken = most[spread] == hashes[spread]
    return row[taken], place[taken]


def passage_hashes(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the ``WORDS`` words from each place on."""
    found = np.zeros((2, len(places)), np.uint64)
    for k in range(WORDS):
        found += words[places + k] * _FACTORS[:, k : k + 1]
    return mix(found[0]), mix(found[1])


def verbatim_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, passage, first_doc, first_passage, kept)`` for each compared
    passage of 20 words that stands at two or more places.

    ``passage`` is the number of its first word in the text, from 0; words are
    separated by white space, A-Z count as a-z. Every run of 50 or more words
    that repeats anywhere, in whatever surroundings, holds at least one. The
    place with the least ``(doc_id, passage)`` is kept. NULL and empty texts have
    none; repeated rows repeat each other; NULL ids sort last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                words, rows = word_hashes(*buffer_of(part.column("text")))
                if len(words) < WORDS:
                    continue
                row, place = chosen_places(words, rows)
                a, b = passage_hashes(words, place)
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(place - rows[row]), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "passage", "a", "b"])

    key = docs.schema["doc_id"].dataType.simpleString()
    placed = stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, passage long, a long, b long"), "places")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "passage")
    groups = placed.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    named = stored(groups.select("a", "b", F.col("first.doc_id").alias("first_doc"), F.col("first.passage").alias("first_passage")), "groups")
    kept = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("passage") == F.col("first_passage"))
    return placed.join(small(named), ["a", "b"]).select("doc_id", "passage", "first_doc", "first_passage", kept.alias("kept"))
