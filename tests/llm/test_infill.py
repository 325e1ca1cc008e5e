"""Fill-in-the-middle texts against a plain version, and frame by frame."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import zstandard

from rancfg.llm import frames, infill

SCHEMA = "doc_id long, text string, n long, form string"


def documents(spark, rows):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = np.random.default_rng(2)
    letters = list("ab é\n\n漢😀")
    made = ["".join(rng.choice(letters, n)) for n in rng.integers(1, 400, 60)]
    return [None, "", "\n", "x", "no end", "a <M> in it\nb\n", *made, "é" * 50_000 + "\nend", *made[:2]]


def test_texts_match_the_plain_version(spark):
    rows = [(None, "a\nb\nc"), *enumerate(texts())]
    docs = documents(spark, rows)
    joined = {(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], unpacked(r["output"])) for r in infill.fill_in_middle(docs).collect()}
    assert joined == {(i, *plain_version(i, t)) for i, t in rows}
    report = infill.infill_report(docs).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert {(r["doc_id"], r["output_sha256"], r["restored_sha256"]) for r in report} == {(i, sha(plain_version(i, t)[-1]), sha(t)) for i, t in rows}


def unpacked(output):
    """The frames read as one stream, as any zstandard reader does."""
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(output), read_across_frames=True)
    return stream.read().decode() if output else ""


def test_cuts_and_ranges_over_many_small_frames(monkeypatch):
    monkeypatch.setattr(frames, "FRAME_BYTES", 7)
    codec = frames.FrameCodec()
    for text in filter(None, texts()[:40]):
        raw = text.encode()
        cut = codec.cut(raw)
        assert b"".join(codec.unpack(f["data"]) for f in cut) == raw
        assert all(codec.unpack(f["data"]).decode() is not None for f in cut)
        units, end = re.findall(r"[^\n]*\n|[^\n]+", text), frames.Place(len(raw), len(text))
        for n in range(len(units) + 1):
            before = "".join(units[:n])
            place = codec.after_lines(cut, n, end)
            assert place == (len(before.encode()), len(before))
            assert b"".join(map(codec.unpack, codec.between(cut, place.bytes, len(raw), len(raw)))) == raw[place.bytes :]


def test_empty_table(spark):
    assert infill.infill_report(documents(spark, [])).count() == 0
