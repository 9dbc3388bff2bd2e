"""Whole Arrow text columns as numpy arrays.

The text operators read documents in Arrow batches.  These helpers cut a batch
into chunks of a few megabytes, so memory does not grow with the batch, and
find and hash the words of a chunk with array operations instead of a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made for a chunk take about forty times its size.
CHUNK_BYTES = 500_000
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, size) if size else np.zeros(0, np.uint8)
    return raw[int(offsets[0]):], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray,
                                                                        np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, end row, bytes, offsets.

    A text longer than ``size`` is a chunk of its own and is never cut.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = done = 0
    while first < len(column):
        end = max(int(np.searchsorted(ends, done + size, side="right")), first + 1)
        yield first, end, *text_bytes(column.slice(first, end - first))
        first, done = end, int(ends[end - 1])


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """Finds and hashes the words of a chunk.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return, with A-Z lower-cased.  Its hash is a
    polynomial over its bytes, taken from prefix sums over the whole chunk.
    """

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            self._powers, self._inverses = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64),
                                           np.full(size, base, np.uint64)]), dtype=np.uint64)
                for base in (_ODD, _INVERSE))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order, and for each row the position of its first word."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._grow(len(data) + 1)
        lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        sums[1:] = lower
        sums[1:] += np.uint64(1)
        sums[1:] *= self._powers[:len(data)]
        np.cumsum(sums[1:], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._inverses[starts])
        return hashes, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` words in a row, and each text's first position among them.

    A text of fewer than ``n`` words, but at least one, has one run of all its words.
    """
    counts = np.diff(firsts)
    out = np.maximum(counts - n + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(out)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - firsts[:-1], out)
    left = np.repeat(firsts[1:], out) - at
    joined = np.zeros(len(at), np.uint64)
    for i in range(n):
        there = left > i
        word = hashes[np.where(there, at + i, 0)] if len(hashes) else joined
        joined = mix(joined * np.uint64(_ODD) + np.where(there, word, np.uint64(i + 1)))
    return joined, begins
