"""Find license notices in texts.

Exact names of licenses are counted where their words stand. Notices are found
by an exact set-similarity join: a text states a license if some run of its
words, hardly longer than a template, holds the given share of the template's
terms. Lines play no part, so a notice is found however it is wrapped.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.llm.storage import stored
from rancfg.llm.words import lower_ascii, terms

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: The sentences by which texts state the common licenses: label, words.
TEMPLATES = (
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc", "licensed under cc by 4 0"),
    ("cc", "licensed under cc by sa 4 0"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
)


def reach(words: int) -> int:
    """Words among which a template of so many must stand: a quarter more, for
    a name or comment signs in between."""
    return words + math.ceil(words / 4)


def _places(w: Column) -> Column:
    """``(at, label)`` wherever the words of a phrase stand in a row in ``w``."""

    def of(parts: list[str], label: str) -> Column:
        # The last word is the rarest, so it is compared first.
        same = lambda i: reduce(and_, [F.get(w, i + k) == parts[k] for k in reversed(range(len(parts)))])
        hits = F.filter(F.sequence(F.lit(0), F.size(w)), lambda i: F.coalesce(same(i), F.lit(False)))
        return F.transform(hits, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    return F.concat(*[of(phrase.split(), label) for phrase, label in PHRASES.items()])


def match_templates(blocks: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.9) -> DataFrame:
    """``(doc_id, label, share)`` for each pair of a row of ``blocks`` and a
    template of which some run of words holds at least the share ``containment``.

    ``blocks`` has ``doc_id`` and ``words``, the consecutive terms of a block of
    text, NULL for those that occur in no template. Terms are ordered from rare
    to frequent. A match must share a term of the template's prefix (all but the
    needed number, plus one), and what follows that term on either side must
    suffice for the rest; only pairs that pass are compared, run by run.
    Templates are a fixed small list, so they and the frequencies of their terms
    are plain literals.
    """
    spark = blocks.sparkSession
    distinct = F.array_distinct(F.array_compact("words"))
    counts = {r["t"]: r["n"] for r in blocks.select(F.explode(distinct).alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = lambda t: (counts.get(t, 0), t)
    known = sorted({t for _, words in templates for t in words.split()}, key=order)
    rank = F.create_map(*[F.lit(x) for i, t in enumerate(known) for x in (t, i)])
    prefixes = []
    for label, words in templates:
        own = sorted(set(words.split()), key=order)
        need = math.ceil(containment * len(own) - 1e-9)
        for i, t in enumerate(own[: len(own) - need + 1]):
            prefixes.append((known.index(t), i, need, len(own), reach(len(words.split())), own, label))
    index = spark.createDataFrame(prefixes, "term int, i int, need int, length int, reach int, own array<string>, label string")
    ranked = blocks.select("doc_id", "words", F.sort_array(F.transform(distinct, lambda t: F.element_at(rank, t))).alias("ranks"))
    probes = ranked.select("doc_id", "words", F.size("ranks").alias("terms"), F.posexplode("ranks").alias("j", "term"))
    # The index is the small side by its making; files of NULLs look smaller than they are.
    pairs = probes.join(F.broadcast(index), "term").where("terms >= need and 1 + least(length - i - 1, terms - j - 1) + least(i, j) >= need")
    whole = pairs.where(F.size(F.array_intersect("words", "own")) >= F.col("need"))
    # Of all runs, only those that begin with a term of the template can be the best.
    starts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda at: F.coalesce(F.array_contains("own", F.get("words", at - 1)), F.lit(False)))
    shared = F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(F.slice("words", at, F.col("reach")), "own"))))
    return whole.withColumn("shared", shared).where("shared >= need").select("doc_id", "label", (F.col("shared") / F.col("length")).alias("share"))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.9) -> DataFrame:
    """One row per document: ``n_words``, the places of license names
    (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all
    ``labels`` with those of matching notices, and ``score``: 1 for a name,
    else the highest share of a template found in a run of words, else 0.

    Labels are distinct, sorted and joined by commas. A NULL or empty text has
    none. Rows that share an id, NULL included, share the labels of notices.
    """
    vocabulary = sorted({t for _, words in templates for t in words.split()})
    least = min(math.ceil(containment * len(set(words.split())) - 1e-9) for _, words in templates)
    low = docs.select("doc_id", lower_ascii(F.col("text")).alias("low"))
    # Blocks of two strides overlap by one, so each run lies within a block.
    stride = max(reach(len(words.split())) for _, words in templates)
    known = F.create_map(*[F.lit(x) for t in vocabulary for x in (t, t)])
    one = low.select("doc_id", terms(F.col("low")).alias("w"), F.contains("low", F.lit("license")).alias("named"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w"), F.lit(1)), F.lit(stride))
    marked = lambda block: F.transform(block, lambda t: F.try_element_at(known, t))
    enough = lambda block: F.size(F.array_intersect(block, F.array(*map(F.lit, vocabulary)))) >= least
    blocks = F.transform(F.filter(F.transform(starts, lambda i: F.slice("w", i, 2 * stride)), enough), marked)
    none = F.expr("cast(array() as array<struct<at: int, label: string>>)")
    scanned = stored(one.select("doc_id", F.size("w").cast("long").alias("n_words"), F.when(F.col("named"), _places(F.col("w"))).otherwise(none).alias("places"), blocks.alias("blocks")), "licenses")
    matches = match_templates(scanned.select("doc_id", F.explode("blocks").alias("words")), templates, containment)
    notices = matches.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    at = F.transform("places", lambda p: p["at"].cast("long"))
    base = F.transform("places", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return scanned.join(notices, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("more", F.expr("cast(array() as array<string>)")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
