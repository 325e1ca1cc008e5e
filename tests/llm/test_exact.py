"""Exact deduplication against a dictionary of texts, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from rancfg.llm import exact
from rancfg.llm.trie import Trie

SCHEMA = "doc_id long, text string, row string, length string, copies int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows, partitions=5):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, "x", "y", 3) for i, t in rows], SCHEMA).repartition(partitions)


def texts():
    rng = np.random.default_rng(3)
    made = ["".join(rng.choice(list("aAbé"), n)) for n in rng.integers(0, 6, 400)]
    return [None, "", "É", "é", "K", "k", "long " * 40_000, "LONG " * 40_000, *made, *["hot text"] * 300]


@pytest.mark.parametrize("largest", [True, False])
def test_groups_match_a_dictionary(spark, largest):
    groups = defaultdict(list)
    for i, t in enumerate(texts()):
        groups[(t or "").translate(LOWER)].append(i)
    keep = max if largest else min
    want = {(i, keep(ids), len(ids), i == keep(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact.exact_copies(documents(spark, enumerate(texts())), largest).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "b"), (None, "b"), (1, "c"), (None, None)]
    found = [tuple(r)[:4] for r in exact.exact_copies(documents(spark, rows)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, [
        (None, None, 2, True), (None, None, 2, False), (5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (1, 1, 1, True), (None, None, 1, True),
    ]))


def test_empty_table(spark):
    assert exact.exact_copies(documents(spark, [])).count() == 0


def test_trie_gives_back_its_strings_by_subtree():
    rng = np.random.default_rng(4)
    strings = [bytes(rng.choice(list(b"abc"), n).tolist()) for n in rng.integers(0, 9, 500)]
    trie, counts = Trie(), defaultdict(int)
    for s in strings:
        counts[s] += 1
        node = trie.node(s)
        node.value = (node.value or 0) + 1
    before, branch = trie.size, dict(trie.largest_branch())
    assert len({s[:1] for s in branch}) == 1 and trie.size < before
    rest = dict(trie.drain())
    assert not branch.keys() & rest.keys() and branch | rest == counts and trie.size == 0
