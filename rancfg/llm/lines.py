"""Fuzzy line deduplication by MinHash over character shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.passages import bands_needed, duplicate_passages
from rancfg.llm.shingles import char_shingles, distinct_sets

PERCENT, ROWS = 80, 4
BANDS = bands_needed(ROWS, PERCENT, 0.995)


def line_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct five-character shingles of each line."""
    return distinct_sets(*char_shingles(column))


def line_signature(column: pa.Array) -> np.ndarray:
    """One-permutation MinHash: shingles are dealt into 128 bins by the first
    bits of their hash, and each bin gives its least. An empty bin takes the value of the next full
    one, marked with the distance."""
    values, rows = char_shingles(column)
    n, width = len(column), 128
    none = np.uint64(2**64 - 1)
    out = np.full(n * width, none)
    bins = (values >> np.uint64(57)).view(np.int64)
    bins += np.repeat(np.arange(n) * width, np.diff(rows))
    np.minimum.at(out, bins, values)
    out = out.reshape(n, width)
    # The next full bin of each, around the end to the first ones.
    places = np.where(out == none, 2 * width, np.arange(width))
    first = places.min(axis=1, keepdims=True, initial=2 * width)
    after = np.minimum(np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1], first + width)
    steps = np.where(first < width, after - np.arange(width), 0)
    return np.take_along_axis(out, (np.arange(width) + steps) % width, axis=1) + steps.astype(np.uint64)


def duplicate_lines(docs: DataFrame, least_chars: int = 30) -> DataFrame:
    """``(doc_id, passage, first_doc, first_passage, kept)`` for every line
    that has a near copy anywhere, the kept one of each group included.

    Lines are near copies if their sets of five-character shingles (A-Z as
    a-z) have a Jaccard index of at least 80 %, found with a probability of
    99.5 % or more at that limit. Blank lines and those of fewer than
    ``least_chars`` characters are left alone. NULL and empty texts have no
    other lines; repeated rows are copies of each other
    that share a place, so one of them doesn't remove the other; NULL ids sort
    last.
    """
    long_enough = (F.length("line") >= least_chars) & F.col("line").rlike(r"[^\x20\x09-\x0D]")
    return duplicate_passages(docs, long_enough, line_signature, ROWS, BANDS, line_sets, PERCENT)
