"""Find benchmark passages in training texts with a positional inverted index.

The index holds a posting ``(term, doc_id, pos)`` for every place in the
training texts where a term of the benchmark stands, and is written once. A
benchmark passage is looked up from its rarest term on: that term's postings
give possible starts, the second rarest term's postings, shifted by its place
in the passage, leave few of them, and all other terms must then agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancfg.llm.storage import stored
from rancfg.llm.words import lower_ascii, terms

#: Posted once per document, behind its last term: its position is the length.
END = ""


def benchmark_windows(items: DataFrame, width: int = 10) -> DataFrame:
    """``(item_id, window, words)``: every run of ``width`` consecutive terms
    of an item; a shorter item with any term is one window. Equal runs share
    their ``window`` id."""
    w = items.select("item_id", terms(lower_ascii(F.col("text"))).alias("w")).where("size(w) > 0")
    runs = w.select("item_id", F.explode(F.expr(f"transform(sequence(0, greatest(size(w) - {width}, 0)), i -> slice(w, i + 1, {width}))")).alias("words"))
    return runs.distinct().select("item_id", F.xxhash64("words").alias("window"), "words")


def index_terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, pos)`` of the terms in ``vocabulary (word,
    term)`` over the whole texts of ``docs``, written to the shared folder."""
    low = docs.select("doc_id", lower_ascii(F.col("text")).alias("low"))
    places = low.select("doc_id", F.posexplode(F.array_append(terms(F.col("low")), END)).alias("pos", "word"))
    return stored(places.join(vocabulary, "word").select("term", "doc_id", "pos"), "postings")


def find_windows(postings: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """``(window, doc_id, start, length)`` where a window's terms stand.

    ``windows`` has ``window`` and ``ranked``, its ``(n, off, term)`` from rare
    to frequent. With ``slop`` 0 these are exact phrases; else proximity
    matches, in which each term may stand up to ``slop`` places off its own.
    """
    off = lambda c: F.col("start") + c
    at = (lambda c: F.col("pos") == off(c)) if slop == 0 else (lambda c: F.col("pos").between(off(c) - slop, off(c) + slop))
    ordered = windows.select("window", F.size("ranked").alias("length"), F.get("ranked", F.lit(0)).alias("a"), F.coalesce(F.get("ranked", F.lit(1)), F.get("ranked", F.lit(0))).alias("b"), "ranked")
    first = postings.join(ordered.select("window", "length", F.col("a.term").alias("term"), F.col("a.off").alias("off"), "b", "ranked"), "term")
    starts = first.select("window", "length", "doc_id", (F.col("pos") - F.col("off")).alias("start"), F.col("b.term").alias("term"), F.col("b.off").alias("off"), F.expr("slice(ranked, 3, greatest(size(ranked), 3))").alias("rest")).where("start >= 0")
    seconds = postings.join(ordered.select(F.col("b.term").alias("term")).distinct(), "term", "left_semi")
    both = stored(starts.join(seconds, ["doc_id", "term"]).where(at(F.col("off"))).select("window", "length", "doc_id", "start", "rest").distinct(), "starts")

    needed = both.where("size(rest) > 0").select("window", "length", "doc_id", "start", F.size("rest").alias("need"), F.explode("rest").alias("r"))
    needed = needed.select("window", "length", "doc_id", "start", "need", "r.term", "r.off")
    nearby = postings.join(both.select("doc_id").distinct(), "doc_id", "left_semi")
    agree = needed.join(nearby, ["doc_id", "term"]).where(at(F.col("off"))) if slop else needed.withColumn("pos", off(F.col("off"))).join(nearby, ["doc_id", "term", "pos"])
    full = agree.groupBy("window", "length", "doc_id", "start", "need").agg(F.count_distinct("off").alias("n")).where("n = need")
    keep = ("window", "doc_id", "start", "length")
    return full.select(*keep).unionByName(both.where("size(rest) = 0").select(*keep))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``items`` (sorted ids, as text, of the
    items with occurring windows) and ``contaminated``.

    Words are runs of letters and digits, A-Z in lower case. NULL and empty
    texts have no words, and items without words find nothing. Documents
    sharing an id share their finds; a document without an id is reported as
    clean.
    """
    windows = stored(benchmark_windows(items, width), "windows")
    vocabulary = windows.select(F.explode("words").alias("word")).unionByName(items.sparkSession.createDataFrame([(END,)], "word string")).distinct()
    vocabulary = stored(vocabulary.coalesce(1).withColumn("term", F.monotonically_increasing_id().cast("int")), "vocabulary")
    postings = index_terms(docs, vocabulary)
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    known = vocabulary.join(counts, "term")
    spelled = windows.select("window", F.size("words").alias("length"), "words").distinct().select("window", "length", F.posexplode("words").alias("off", "word"))
    ranked = spelled.join(known, "word").groupBy("window", "length").agg(F.sort_array(F.collect_list(F.struct("n", "off", "term"))).alias("ranked"))
    found = stored(find_windows(postings, stored(ranked.where("size(ranked) = length"), "ranked")), "found")

    places = found.select("doc_id", "start", "length").distinct().select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos"))
    hits = places.distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    named = found.select("doc_id", "window").distinct().join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
    by_doc = named.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items")).join(hits, "doc_id")
    lengths = postings.join(vocabulary.where(F.col("word") == END), "term", "left_semi").select("doc_id", F.col("pos").cast("long").alias("n_words"))
    return lengths.join(by_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_contamination`` with the items as a count and a digest."""
    listed: Column = F.array_join("items", ",")
    return find_contamination(docs, items).select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), "contaminated")
