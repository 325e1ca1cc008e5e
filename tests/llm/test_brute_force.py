"""Whole results of corpus operators against plain versions of their rules, on
small random texts made up for the tests, with repeated and empty ones."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np

from rancfg.llm import lines, mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string"


def table(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)]) for i, t in enumerate(texts)], SCHEMA)


def test_line_groups_match_all_pairs(spark):
    rng = np.random.default_rng(21)
    letters = list("abcdefghijklmnopqrstuvwxyz     ")
    bases = ["x" + "".join(rng.choice(letters, 80)) + "x" for _ in range(12)]
    texts = []
    for _ in range(40):
        own = []
        for k in rng.integers(0, 12, 3):
            line = list(bases[k])
            for at in rng.integers(0, 82, rng.integers(0, 4)):
                line[at] = "Q"
            own.append("".join(line))
        texts.append("\n".join(own))
    texts += [texts[0], "", None, "\n \n"]
    places = [(i, k, line.lower()) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if len(line) >= 30]
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for _, _, line in places]
    root = list(range(len(places)))
    for i, j in combinations(range(len(places)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    members = Counter(root)
    expected = {(*places[i][:2], *places[r][:2], i == r) for i, r in enumerate(root) if members[r] > 1}
    found = lines.duplicate_lines(table(spark, texts)).collect()
    assert len(found) == len(expected) and {tuple(r[:5]) for r in found} == expected


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    with_word = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(with_word) - len(set(with_word)), len(repeated)


def test_text_statistics_match_plain_counts(spark):
    rng = np.random.default_rng(22)
    parts = ["a", "b", "é", "😀#", "c<d>", "\n", "\n", "\t", " ", "\r\n", "  "]
    texts = [" ".join(rng.choice(parts, int(n))) for n in rng.integers(0, 60, 150)] + ["", None, "\n\n", "a a a a", "a b"]
    found = quality.judge_quality(table(spark, texts, ("s", None, "t"))).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert len(found) == len(texts)
    for r in found:
        counts = counts_by_hand(texts[r["doc_id"]])
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert tuple(r[n] for n in names) == counts and r["base_failed"] == failed and not (failed and r["kept"])


def targets_by_hand(sizes, most=3.0):
    """Share by weight, stop sources at their limit, and share again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s] + 1e-9}
        if not above:
            return {s: share.get(s, most * sizes[s]) for s in names}
        full |= above


def test_source_targets_match_repeated_sharing(spark):
    rng = np.random.default_rng(23)
    for _ in range(6):
        names = list("Zabcdé")[: int(rng.integers(1, 7))] + [None]
        sizes = {s: int(n) for s, n in zip(names, rng.choice([1, 7, 40, 900, 20_000], len(names)))}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        expected = targets_by_hand(sizes)
        assert found.keys() == expected.keys() and all(abs(found[s] - expected[s]) < 1e-6 * sum(sizes.values()) for s in found)
