"""Hashed shingles of many texts at once, with numpy.

A batch of texts is one byte buffer with offsets. Words and character runs are
hashed by differences of one running sum, so no Python code runs per word.
All hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
#: A random number for each byte value; A-Z count as a-z.
_BYTES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
#: Each byte value, A-Z as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random factor for each place in a run of words.
PLACES = _RNG.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _CHUNK = 0x9E3779B97F4A7C15 | 1, 1 << 22
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each white-space separated word, A-Z as a-z if ``fold``, and
    the n + 1 word offsets of the rows."""
    numbers = _FOLDED if fold else _BYTES
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.concatenate([[False], ~gap, [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A row's end also ends a word, and its start begins one.
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = np.unique(cuts)
    both = cuts[inside[cuts] & inside[cuts + 1]]
    begins[both] = ends[both] = True
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    out = np.empty(len(first), np.uint64)
    # Powers repeat in chunks; a word that crosses chunks is rare and hashed by its parts.
    forward, back = _powers(_BASE, min(len(data), _CHUNK) + 1), _powers(_INVERSE, min(len(data), _CHUNK) + 1)
    at = 0
    while at < len(first):
        origin = first[at]
        to = max(at + 1, int(np.searchsorted(last, origin + _CHUNK, side="right")))
        length = int(last[to - 1] - origin)
        if length > _CHUNK:  # one word longer than a chunk
            f = _powers(_BASE, length + 1)
            out[at] = np.sum(numbers[data[origin : origin + length]] * f[:-1], dtype=np.uint64)
        else:
            total = np.concatenate([[np.uint64(0)], np.cumsum(numbers[data[origin : origin + length]] * forward[:length], dtype=np.uint64)])
            a, b = first[at:to] - origin, last[at:to] - origin
            out[at:to] = (total[b] - total[a]) * back[a]
        at = to
    return mix(out), np.searchsorted(first, offsets)


def word_shingles(words: np.ndarray, rows: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words of each row, and row offsets. A row
    with fewer words, but not none, has its whole sequence as one shingle."""
    total = np.zeros(len(words), np.uint64)
    counts = np.diff(rows)
    for k in range(min(n, len(words))):
        total[: len(words) - k] += words[k:] * PLACES[k]
    # The last n - 1 places of a row reach into the next one.
    keep = np.ones(len(words), bool)
    for k in range(1, n):
        keep[(rows[1:] - k)[counts >= k]] = False
    few = (counts > 0) & (counts < n)
    short, size = rows[:-1][few], counts[few]
    keep[short] = True
    total[short] = size.astype(np.uint64)
    for k in range(n - 1):
        total[short[size > k]] += words[short[size > k] + k] * PLACES[k]
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[rows]


def char_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five characters of each row, and row offsets.
    A row with fewer characters, but not none, is one shingle.

    A run of ASCII characters is hashed from its bytes, put together in one
    number. Other characters stand for a random number each.
    """
    data, offsets = buffer_of(column)
    codes = _LOWER[data]
    if (data & 0x80).any():
        starts = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each code point
        ends = np.append(starts[1:], len(data))
        codes, there = codes[starts].astype(np.uint64), np.flatnonzero(data[starts] & 0x80)
        codes[there] = _BYTES[data[starts[there]]]
        for k in range(1, 4):
            there = there[(ends - starts)[there] > k]
            codes[there] = codes[there] * np.uint64(257) + _BYTES[data[starts[there] + k]]
        offsets = np.searchsorted(starts, offsets)
    wide = codes.dtype == np.uint64
    padded = np.concatenate([codes, np.zeros(4, codes.dtype)])
    two = padded[:-1].astype(np.uint64 if wide else np.uint16)
    two += padded[1:].astype(two.dtype) << two.dtype.type(8)
    four = two[:-2].astype(np.uint64 if wide else np.uint32)
    four += two[2:].astype(four.dtype) << four.dtype.type(16)
    runs = padded[4:].astype(np.uint64) << np.uint64(32)
    runs += four[: len(runs)]
    # The last four places of a row reach into the next one.
    counts, keep = np.diff(offsets), np.ones(len(runs), bool)
    for k in range(1, 5):
        keep[(offsets[1:] - k)[counts >= k]] = False
    few = (counts > 0) & (counts < 5)
    for at, size in zip(offsets[:-1][few], counts[few]):
        keep[at] = True
        runs[at] = np.sum(codes[at : at + size].astype(np.uint64) << (np.arange(size, dtype=np.uint64) * np.uint64(8)), dtype=np.uint64)
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(keep)])[offsets]


def distinct_sets(values: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each row."""
    out = []
    for a, b in zip(rows[:-1], rows[1:]):
        s = np.sort(values[a:b])
        fresh = np.ones(len(s), bool)
        np.not_equal(s[1:], s[:-1], out=fresh[1:])
        out.append(s[fresh])
    return out


def least_hashes(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """MinHash: for each row of ``word_shingles`` the least value of ``count``
    hash functions."""
    out = np.full((len(rows) - 1, count), np.uint64(2**64 - 1))
    some = np.flatnonzero(np.diff(rows) > 0)
    if len(some):
        for k, factor in enumerate(mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)):
            out[some, k] = np.minimum.reduceat(values * factor, rows[some])
    return out
