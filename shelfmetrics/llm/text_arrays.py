"""Words and hashes of many texts at once, as NumPy arrays over an Arrow column.

Tasks that look at every word of a large collection work on the column's UTF-8
bytes instead of Python strings: word boundaries come from byte masks, and the
hash of any span (of bytes, or of words) is a difference of two entries of a
running sum, so n-gram hashes of every position cost a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A text column is worked on in slices of about this many bytes, which bounds
# the temporary arrays; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SLOT_BITS = 21
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the SplitMix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of spans of a sequence, equal for equal spans anywhere.

    The sequence's values are weighted by powers of an odd base and summed up;
    a span's sum is scaled back to position 0 with the base's inverse.
    """

    def __init__(self, seed: int):
        self.byte_values = mixed(np.arange(256, dtype=np.uint64) + np.uint64(seed * 1000 + 1))
        base = (int(mixed(np.array([seed + 77], np.uint64))[0]) & ~7) | 3
        self._bases = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self._powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._powers[0]) < n:
            size = max(n, 2 * len(self._powers[0]))
            made = []
            for base in self._bases:
                p = np.full(size, base, np.uint64)
                p[0] = 1
                made.append(np.cumprod(p, dtype=np.uint64))
            self._powers = made[0], made[1]
        return self._powers

    def running(self, values: np.ndarray) -> np.ndarray:
        """Running sums of the weighted values, with a leading 0."""
        if values.dtype == np.uint8:
            values = self.byte_values[values]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._upto(len(values) + 1)[0][: len(values)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end) of the sequence that ``sums`` describes."""
        return mixed((sums[ends] - sums[starts]) * self._upto(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


FIRST, SECOND = SpanHasher(1), SpanHasher(2)


class KnownHashes:
    """Hashes with their numbers; most are found with a single look at a table."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self.hashes >> np.uint64(64 - _SLOT_BITS)] = np.arange(len(hashes))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = self.slots[hashes >> np.uint64(64 - _SLOT_BITS)]
        other = np.flatnonzero(self.hashes[at] != hashes)
        at[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int


class Words(NamedTuple):
    """Words of consecutive texts; text i has the words firsts[i] to firsts[i+1]."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def texts(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``slice_bytes``; null counts as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
            yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], row + at)
            at = to
        row += len(chunk)


def words(of: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never across two texts."""
    inside = ~separators[of.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(of.offsets))
    begins[of.offsets[filled]] = inside[of.offsets[filled]]
    ends[of.offsets[filled + 1] - 1] = inside[of.offsets[filled + 1] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, of.offsets))
