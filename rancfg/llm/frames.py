"""Texts as independent compressed frames with running counts.

A long text is cut into frames of bounded size, each a zstandard frame of its
own, stored with the bytes, characters and line ends before it. So the place
after any number of lines is found by decompressing one frame, a range of the
text is copied without touching the frames inside it, and a digest reads the
frames in order, one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16

FRAME_TYPE = "struct<bytes: bigint, chars: bigint, ends: bigint, data: binary>"
FRAME_ARROW = pa.struct([("bytes", pa.int64()), ("chars", pa.int64()), ("ends", pa.int64()), ("data", pa.binary())])


class Place(NamedTuple):
    """A place between two characters of a text."""

    bytes: int
    chars: int


def characters(raw: bytes) -> int:
    """The code points of whole UTF-8 characters."""
    return len(raw) if raw.isascii() else len(raw.decode("utf-8"))


class FrameCodec:
    """Writes and reads frames with one compressor for many texts."""

    def __init__(self, level: int = 1):
        self._packer = zstandard.ZstdCompressor(level=level)
        self._opener = zstandard.ZstdDecompressor()

    def pack(self, raw: bytes) -> bytes:
        return self._packer.compress(raw)

    def unpack(self, frame: bytes) -> bytes:
        return self._opener.decompress(frame)

    def cut(self, raw: bytes) -> list[dict]:
        """The frames of a UTF-8 text, each with what comes before it."""
        frames, at, chars, ends = [], 0, 0, 0
        while at < len(raw):
            to = min(len(raw), at + FRAME_BYTES)
            while to < len(raw) and raw[to] & 0xC0 == 0x80:  # inside a character
                to -= 1
            piece = raw[at:to]
            frames.append({"bytes": at, "chars": chars, "ends": ends, "data": self.pack(piece)})
            at, chars, ends = to, chars + characters(piece), ends + piece.count(b"\n")
        return frames

    def after_lines(self, frames: list[dict], lines: int, end: Place) -> Place:
        """The place after so many lines of the text that ends at ``end``."""
        if lines == 0:
            return Place(0, 0)
        holder = next((i for i in range(len(frames) - 1, -1, -1) if frames[i]["ends"] < lines), 0)
        frame = frames[holder]
        piece, at = self.unpack(frame["data"]), 0
        for _ in range(lines - frame["ends"]):
            at = piece.find(b"\n", at) + 1
            if at == 0:  # the last line, which has no line end
                return end
        return Place(frame["bytes"] + at, frame["chars"] + characters(piece[:at]))

    def between(self, frames: list[dict], start: int, stop: int, size: int) -> Iterator[bytes]:
        """The frames of the bytes from ``start`` to ``stop`` of a text of
        ``size`` bytes. Whole ones are copied, those at a cut are packed anew."""
        for i, frame in enumerate(frames):
            begin, end = frame["bytes"], frames[i + 1]["bytes"] if i + 1 < len(frames) else size
            if start <= begin and end <= stop:
                yield frame["data"]
            elif begin < stop and start < end:
                yield self.pack(self.unpack(frame["data"])[max(0, start - begin) : stop - begin])

    def digest(self, frames: Iterable[bytes]) -> str:
        """The hexadecimal SHA-256 of the text in ``frames``."""
        found = hashlib.sha256()
        for frame in frames:
            found.update(self.unpack(frame))
        return found.hexdigest()
