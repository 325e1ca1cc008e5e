"""Fill-in-the-middle training texts: prefix and suffix first, then the middle.

The transformation works on compressed frames (see ``frames``): only those at
a cut are opened, all others are moved as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.frames import FRAME_ARROW, FRAME_TYPE, FrameCodec, Place, characters
from rancfg.llm.storage import stored

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def framed_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n, bytes, chars, marked, frames)`` for every row of ``docs``,
    written to the shared folder: the text in frames, its lines, size, and
    whether it holds a marker itself. NULL is an empty text, without frames."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for at in range(0, batch.num_rows, 256):
                rows = []
                for value in texts.slice(at, 256):
                    raw = value.as_py() or b""
                    lines = raw.count(b"\n") + (raw[-1:] not in (b"", b"\n"))
                    rows.append((lines, len(raw), characters(raw), any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)), codec.cut(raw)))
                n, size, chars, marked, frames = zip(*rows)
                columns = [batch.column("doc_id").slice(at, 256), pa.array(n, pa.int64()), pa.array(size, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked), pa.array(frames, pa.list_(FRAME_ARROW))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "bytes", "chars", "marked", "frames"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n long, bytes long, chars long, marked boolean, frames array<{FRAME_TYPE}>"), "frames")


def chosen_cuts(framed: DataFrame, percent: int, suffix_first: int, seed: int) -> DataFrame:
    """``framed`` with ``form`` and the lines before the middle (``first``) and
    before the suffix (``second``), drawn from a hash of seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    plain = (F.col("bytes") == 0) | F.col("marked") | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    one, two = (draw(i) % (F.col("n") + 1) for i in (0, 1))
    return framed.select("*", form.alias("form"), F.least(one, two).alias("first"), F.greatest(one, two).alias("second"))


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row.

    A text of ``n`` lines is cut after two numbers of lines drawn from its id.
    Its ``form`` is ``psm`` (prefix, suffix, middle, each behind its marker), in
    ``suffix_first`` of 100 cases ``spm``, and ``plain``, the text unchanged, if
    it is empty, holds a marker itself or isn't among the ``percent`` of 100
    that are transformed. ``output`` is the new text as a list of zstandard
    frames; joined, they are a stream that any zstandard reader opens. NULL
    counts as empty; a NULL id is drawn for like an empty one; repeated rows come out alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec()
        markers = {m: codec.pack(m) for m in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, part = [], batch.slice(at, 256)
                for r in part.select(["form", "first", "second", "bytes", "chars", "frames"]).to_pylist():
                    frames, end = r["frames"], Place(r["bytes"], r["chars"])
                    if r["form"] == "plain":
                        rows.append((None, None, [f["data"] for f in frames]))
                        continue
                    a, b = (codec.after_lines(frames, r[k], end) for k in ("first", "second"))
                    spans = {PREFIX: (0, a.bytes), MIDDLE: (a.bytes, b.bytes), SUFFIX: (b.bytes, end.bytes)}
                    output = [f for m in ORDERS[r["form"]] for f in (markers[m], *codec.between(frames, *spans[m], end.bytes))]
                    rows.append((a.chars, b.chars - a.chars, output))
                prefix, middle, output = zip(*rows)
                made = [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n"), part.column("form"), *made], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    key = docs.schema["doc_id"].dataType.simpleString()
    kind = f"doc_id {key}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    return chosen_cuts(framed_texts(docs), percent, suffix_first, seed).mapInArrow(run, kind)


def restored(frames: list[bytes], form: str, codec: FrameCodec) -> list[bytes]:
    """The frames of the original text, from those of a transformed one.

    Markers stand in frames of their own, which are short, and no original
    frame equals one, because texts that hold a marker stay plain.
    """
    if form == "plain":
        return frames
    parts, part = {}, None
    for frame in frames:
        if len(frame) <= 32 and (marker := codec.unpack(frame)) in (PREFIX, SUFFIX, MIDDLE):
            part = parts.setdefault(marker, [])
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def infill_report(docs: DataFrame) -> DataFrame:
    """What ``fill_in_middle`` makes of every row, with the SHA-256 of the new
    text and of the original as rebuilt from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec()
        for batch in batches:
            made, rebuilt = [], []
            for form, output in zip(batch.column("form"), batch.column("output")):
                frames = output.as_py()
                made.append(codec.digest(frames))
                rebuilt.append(codec.digest(restored(frames, form.as_py(), codec)))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "output"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(made, pa.string()), pa.array(rebuilt, pa.string())], names=[*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    key = docs.schema["doc_id"].dataType.simpleString()
    kind = f"doc_id {key}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return fill_in_middle(docs).mapInArrow(run, kind)
