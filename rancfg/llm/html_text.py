"""The main text of web pages.

Boilerplate is what a host repeats: the token streams of its pages are compared
by their suffixes, long runs that occur on several pages are removed, and the
runs in between are kept. Markup then has the last word: menus and other side
parts go even if they occur once, and a marked article stays whole even where
other articles share its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.near import small
from rancfg.llm.shingles import PLACES, buffer_of, mix, word_hashes
from rancfg.llm.storage import stored

#: Tokens that count as a repeated run, and how many fewer the shorter runs have
#: that are counted first.
RUN, SPARE = 8, 3
#: Pages of a batch that are worked on at once.
SLICE = 256

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED = frozenset("aside button canvas datalist footer form head header iframe input label nav noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class or id, and roles, that name a part beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split()
)
SIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
OPTIONAL_END = frozenset("p li dt dd tr td th option".split())


class _Blocks(HTMLParser):
    """Collects a page's blocks: text, and whether it stands in an article or in main."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.inside = {"article": 0, "main": 0}
        self.side, self.depth = "", 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.found.append((text, 2 if self.inside["article"] else 1 if self.inside["main"] else 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.side in OPTIONAL_END and tag in BLOCKS:
            self.side = ""  # its end tag was left out
        if self.side:
            self.depth += tag == self.side
            return
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower().replace("-", " ").replace("_", " ").split() if attrs else ()
        if tag in SKIPPED or tag not in ("html", "body", "article", "main") and (SIDE_WORDS.intersection(names) or given.get("role") in SIDE_ROLES):
            self.side, self.depth = tag, 1
        elif tag in self.inside:
            self.inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.side:
            self.depth -= tag == self.side
            if self.depth == 0:
                self.side = ""
            return
        if tag in BLOCKS:
            self.flush()
        if tag in self.inside:
            self.inside[tag] = max(0, self.inside[tag] - 1)

    def handle_data(self, data: str) -> None:
        if not self.side:
            self.parts.append(data)


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The text blocks of a page without its markup and side parts, and
    whether the page marks its article. If so, they are the article's; if it
    has only a main part, that part's."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    best = max((kind for _, kind in parser.found), default=0)
    return [text for text, kind in parser.found if kind == best], best > 0


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        pages = [page_blocks(x) for x in batch.column("html").to_pylist()]
        text = pa.array([b for b, _ in pages], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text, pa.array([m for _, m in pages], pa.bool_())], names=["page_id", "url", "blocks", "marked"])


def _places(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Small batches, each with an entry for every place from which ``run`` tokens
    follow: the page's row, the place in its stream, the hash of these tokens, and
    the least hash of the shorter runs inside, which neighbouring places mostly
    share."""
    for batch in _sliced(batches):
        words, rows = word_hashes(*buffer_of(pc.binary_join(batch.column("blocks"), " ")), fold=False)
        counts = np.maximum(np.diff(rows) - run + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        if not len(row):
            continue
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        place, host = rows[row] + at, batch.column("host").to_numpy().view(np.uint64)[row]
        short, long = (sum(words[k : len(words) - n + 1 + k] * PLACES[k] for k in range(n)) for n in (run - SPARE, run))
        part = mix(np.minimum.reduce([mix(short)[place + k] for k in range(SPARE + 1)]) + host) >> np.uint64(24)
        yield batch, row, at, mix(long[place] + host), part


def _parts(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """The hashes of shorter runs, each once a page however often it stands there."""
    for _, row, at, _, part in _places(batches, run):
        changed = (at == 0) | (part != np.roll(part, 1))
        both = np.sort(part[changed] << np.uint64(24) | row[changed].astype(np.uint64))
        once = both[np.append(True, both[1:] != both[:-1])] >> np.uint64(24)
        yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64))], names=["part"])


def _runs(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Every run with its page and place, and the shorter run that stands for it."""
    for batch, row, at, whole, part in _places(batches, run):
        found = {"page": batch.column("page").take(pa.array(row)), "at": pa.array(at.astype(np.int32)), "run": pa.array(whole.view(np.int64)), "part": pa.array(part.view(np.int64))}
        yield pa.RecordBatch.from_arrays([*found.values()], names=[*found])


def _uncovered(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Count the tokens under ``run`` ones from each place in ``covered``, and
    take them out of the blocks of pages that don't mark their article."""
    for batch in _sliced(batches):
        left, repeated = [], []
        for blocks, marked, covered in zip(batch.column("blocks"), batch.column("marked").to_pylist(), batch.column("covered")):
            blocks, starts = blocks.as_py(), np.sort(np.array(covered.as_py() or [], dtype=np.int64))
            repeated.append(int(np.minimum(np.diff(starts, append=starts[-1:] + run), run).sum()))
            if repeated[-1] and not marked:
                words = [block.split(" ") for block in blocks]
                hidden = np.zeros(sum(map(len, words)) + 1, dtype=np.int64)
                np.add.at(hidden, starts, 1)
                np.add.at(hidden, starts + run, -1)
                own = iter((np.cumsum(hidden) == 0).tolist())
                kept = [" ".join([w for w, stays in zip(block, islice(own, len(block))) if stays]) for block in words]
                blocks = [block for block in kept if block]
            left.append(blocks)
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(left, pa.list_(pa.string())), pa.array(repeated, pa.int64())], names=["page", "blocks", "n_repeated"])


def repeated_runs(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``(page, covered)`` for the ``pages (page, host, blocks)`` that share
    text with another page of their host: the places in the page's token stream
    from which ``run`` tokens also stand on the other one.

    The suffixes of all token streams of a host, cut to ``run`` tokens, are
    brought together by their content as in a suffix array. To move few rows,
    shorter runs are counted first, once a page: only where several pages have one
    can they share a whole run. Rows with the same ``page`` are one page. Only the
    least and greatest page of each run are gathered, however many share it.
    """
    kind = pages.schema["page"].dataType.simpleString()
    streams = pages.select("page", F.xxhash64("host").alias("host"), "blocks")
    parts = streams.select("host", "blocks").mapInArrow(lambda batches: _parts(batches, run), "part long")
    runs = streams.mapInArrow(lambda batches: _runs(batches, run), f"page {kind}, at int, run long, part long")
    twice = stored(parts.groupBy("part").count().where("count > 1").select("part"), "parts")
    hits = runs.join(small(twice), "part").select("page", "at", "run")
    shared = hits.groupBy("run").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a != b").select("run")
    return hits.join(shared, "run").groupBy("page").agg(F.collect_set("at").alias("covered"))


def unique_runs(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``pages (page, host, blocks)`` with what its host repeats taken out of
    ``blocks``. Longer repeats are covered by their overlapping starts."""
    found = pages.withColumn("marked", F.lit(False)).join(repeated_runs(pages, run), "page", "left")
    kind = pages.schema["page"].dataType.simpleString()
    return found.select("page", "blocks", "marked", "covered").mapInArrow(lambda batches: _uncovered(batches, run), f"page {kind}, blocks array<string>, n_repeated long").drop("n_repeated")


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars, n_repeated)`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, each with single spaces,
    joined by an empty line. It is empty for NULL or empty html and for pages
    without an article of their own. ``n_repeated`` counts the page's words in
    runs that other pages of its host repeat. They are taken out as boilerplate,
    unless the page marks them as its article: articles may share text. Marked
    and unmarked pages are compared among themselves, so that a copy of an
    article doesn't make it boilerplate. Repeated rows count as one page.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(_parse, f"page_id {kind}, url string, blocks array<string>, marked boolean"), "blocks", compression="zstd")
    parsed = parsed.withColumn("page", F.xxhash64("page_id", "url", "blocks"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    covered = stored(repeated_runs(parsed.select("page", F.struct(host, "marked").alias("host"), "blocks")), "covered")
    found = parsed.join(small(covered), "page", "left").select(F.struct("page_id", "url").alias("page"), "blocks", "marked", "covered")
    own = found.mapInArrow(lambda batches: _uncovered(batches, RUN), f"page struct<page_id: {kind}, url: string>, blocks array<string>, n_repeated long")
    text = F.array_join("blocks", "\n\n")
    return own.select("page.page_id", "page.url", text.alias("text"), F.length(text).cast("long").alias("n_chars"), "n_repeated")
