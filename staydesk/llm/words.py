"""Words, shingles and rolling hashes of a batch of texts, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. All six separators are ASCII, so the rule gives
the same words on UTF-8 bytes as on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, seed: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table of each base is kept."""
    have = _power_cache.get(base)
    if have is None or len(have) < n:
        have = _powers(base, max(n, SLICE_BYTES + 1))
        if n <= 4 * SLICE_BYTES:
            _power_cache[base] = have
    return have[:n]


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about slice_bytes each.

    A text is never split, so one longer than slice_bytes is a slice of its own.
    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offs, offs[row] + slice_bytes, "right")) - 1)
        yield row, raw[offs[row] : offs[end]], offs[row : end + 1] - offs[row]
        row = end


class SpanHash:
    """64-bit polynomial hashes of any byte ranges of one buffer, from prefix sums."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(seeds(256, seed)[data] * powers(_BASE, len(data)), out=self._prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end); equal bytes give equal hashes wherever they lie."""
        inverse = powers(_INVERSE, len(self._prefix))
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start])


@dataclass
class Words:
    """The words of several texts: byte ranges, 64-bit hashes and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # per text, and one more: index of its first word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, seed: int = 0) -> Words:
    """Split the texts data[offsets[i]:offsets[i+1]] into words and hash each one.

    With lower, A-Z are hashed as a-z.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = SpanHash(_LOWER[data] if lower else data, seed).of(start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hashes of all runs of size consecutive values, by their order and content.

    Runs that cross from one text into the next are included; callers drop them.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(base)
        out += hashes[i : i + n]
    return mix(out)
