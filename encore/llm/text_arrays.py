"""Words, hashes and counts of Arrow text columns, computed with numpy.

Operators that read every byte of a corpus run inside ``mapInArrow``.  Their
batches are cut into runs of a few megabytes (a longer text forms a run of its
own), so memory follows the longest text and not the batch.  All positions are
UTF-8 byte positions in the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Row numbers within a run fit in 12 bits, beside 52 bits of a hash.
SLICE_ROWS = 1 << 12
ROW_SHIFT = np.uint64(52)
HASH_MASK = np.uint64((1 << 52) - 1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Texts:
    """The texts of a run of rows as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string())
        if column.null_count:
            column = pc.fill_null(column, "")
        n = len(column)
        buffers = column.buffers()
        ends = np.frombuffer(buffers[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
        size = int(ends[-1] - ends[0])
        self.data = (np.frombuffer(buffers[2], np.uint8, size, int(ends[0])) if size else np.zeros(0, np.uint8))
        self.offsets = ends - ends[0]
        self.count = n

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes as starts and ends; no run crosses from one text into the next."""
        begins = np.concatenate(([True], ~inside[:-1])) if len(inside) else inside.copy()
        begins[self.offsets[:-1][self.sizes > 0]] = True
        starts = np.flatnonzero(begins & inside)
        lasts = np.concatenate((begins[1:] | ~inside[1:], [True])) if len(inside) else inside.copy()
        return starts, np.flatnonzero(lasts & inside) + 1

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """For ascending positions, the range that each text holds: text i has first[i]:first[i + 1]."""
        return np.searchsorted(starts, self.offsets)


class SpanHash:
    """Hashes of any spans of a byte array in constant time each, from prefix sums of a rolling hash."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverse_powers
        if len(_powers) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            powers, inverse = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
            powers[0] = inverse[0] = 1
            _powers, _inverse_powers = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse_powers[starts])


def runs(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows whose texts take a few megabytes together."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + SLICE_BYTES, "right"))
            stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
            part = batch.slice(start, stop - start)
            yield part, Texts(part.column(text_col))
            start = stop


def windows(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all k-word windows, with the text and the first word of each.

    ``first[i]:first[i + 1]`` are the words of text i.  A text of fewer than k
    words, but at least one, has its whole word sequence as its only window.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    keep = (at + k <= end) | ((at == np.repeat(first[:-1], counts)) & (end - at < k))
    at, text, end = at[keep], text[keep], end[keep]
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(mix(np.arange(1001, 1001 + k, dtype=np.uint64)) | np.uint64(1)):
        inside = at + j < end
        total += np.where(inside, hashes[np.minimum(at + j, len(hashes) - 1)] * factor, np.uint64(0))
    return mix(total), text, at


def with_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row of a run; sorting them sorts by row first."""
    return (rows.astype(np.uint64) << ROW_SHIFT) | (hashes & HASH_MASK)
