"""Whole texts as flat UTF-8 byte buffers, for array operations inside tasks.

Arrow hands a task its texts as one byte buffer with offsets.  The functions
here keep that form: word boundaries and word hashes of thousands of texts come
from a few array operations, without a Python object per word.  Lower-casing
and splitting concern ASCII bytes only, so multi-byte characters stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 18

_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each; a row is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def joined(texts: pa.Array, separator: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by ``separator``, and the n + 1 starts.

    Null counts as an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + len(separator), out=starts[1:])
    data = np.frombuffer(separator.join(texts.to_pylist()) + separator, np.uint8)
    return data[: starts[-1]], starts


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 8 * SLICE_BYTES)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 32 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with well-spread bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _MIX1
    x = (x ^ (x >> np.uint64(33))) * _MIX2
    return x ^ (x >> np.uint64(33))


class SpanHasher:
    """Polynomial hashes mod 2^64 of any spans of a byte array, in O(1) each."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=self._sums[1:])
        self._shift = _power_table(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for each pair."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` bytes, by start."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._shift[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Words:
    """Words of several texts in order: hash, owner text, and the first word of each text."""

    hashes: np.ndarray
    owner: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_table(extra_breaks: bytes = b"", base: bytes = SPACE) -> np.ndarray:
    """For each byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(base + extra_breaks)] = False
    return table


def words(data: np.ndarray, text_starts: np.ndarray, table: np.ndarray) -> Words:
    """Words of texts that ``joined`` laid out with a separator that is no word byte."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    firsts = np.searchsorted(starts, text_starts)
    owner = np.repeat(np.arange(len(text_starts) - 1), np.diff(firsts))
    return Words(SpanHasher(data).of(starts, ends), owner, firsts, starts, ends)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
