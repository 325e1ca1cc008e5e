"""Repeated passages by MinHash over the words of paragraphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.jaccard import shingle_sets
from rancfg.llm.passages import bands_needed, duplicate_passages
from rancfg.llm.shingles import buffer_of, least_hashes, word_hashes, word_shingles

PERCENT, ROWS = 80, 3
BANDS = bands_needed(ROWS, PERCENT, 0.999)


def paragraph_signature(column: pa.Array) -> np.ndarray:
    """128 MinHash values of each paragraph's five-word shingles."""
    return least_hashes(*word_shingles(*word_hashes(*buffer_of(column))), 128)


def duplicate_paragraphs(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``(doc_id, passage, first_doc, first_passage, kept)`` for every
    paragraph that has a near copy anywhere, the kept one of each group included.

    A paragraph is a line of the text. Two are near copies if their sets of
    five-word shingles have a Jaccard index of at least 80 %, found with a
    probability of 99.9 % or more at that limit. Paragraphs of fewer than
    ``least_words`` words are left alone. NULL and empty texts have none;
    repeated rows share their places, so one doesn't remove the other; NULL ids
    sort last.
    """
    words = rf"^(?:[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]|$)){{{least_words}}}"
    return duplicate_passages(docs, F.col("line").rlike(words), paragraph_signature, ROWS, BANDS, shingle_sets, PERCENT)
