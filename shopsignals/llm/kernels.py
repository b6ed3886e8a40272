"""Vectorised text kernels: words and rolling hashes over Arrow string columns.

Spark deals the rows out and these functions work on the raw UTF-8 bytes of a
few thousand texts at a time with NumPy, so no per-word Python objects exist.
Texts are taken in blocks of about ``BLOCK_BYTES`` to bound memory; a longer
text is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words split at white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words made of letters and digits once A-Z are lower-cased; non-ASCII bytes count as letters.
ALNUM = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows; NULL is empty."""
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def row_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Row that each byte position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def word_spans(data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of allowed bytes within a row."""
    inside = allowed[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[filled] = inside[filled]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> _U64(30))
    values = values * _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


#: A fixed random weight for each byte value.
_WEIGHT = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(size, _BASE, _U64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), _U64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RangeHasher:
    """Hashes any byte range of a block in constant time per range.

    A polynomial prefix sum modulo 2**64: equal byte strings hash alike
    wherever they stand.
    """

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES, 1 << max(0, len(data)).bit_length()) + 1
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_WEIGHT[data] * self._up[: len(data)], out=self._sums[1:])

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[begins]) * self._down[begins]
        return mix(raw + (ends - begins).astype(_U64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position that has as many."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, _U64)


class RunSums:
    """Polynomial sums over any run of hashes, as if it began at ``place``: those of runs that follow each other add up."""

    def __init__(self, values: np.ndarray):
        self._up, self._down = _powers(max(BLOCK_BYTES, 1 << len(values).bit_length()) + 1)
        self._sums = np.zeros(len(values) + 1, _U64)
        np.cumsum(values * self._up[: len(values)], out=self._sums[1:])

    def __call__(self, begins: np.ndarray, ends: np.ndarray, place: int = 0) -> np.ndarray:
        return (self._sums[ends] - self._sums[begins]) * self._down[begins] * self._up[place]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = np.full(n, size, _U64)
    factor = 1
    for k in range(size):
        factor = factor * _BASE & _MASK
        total += words[k : k + n] * _U64(factor)
    return mix(total)


def within_row(rows: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each word stays in one row."""
    n = len(rows) - size + 1
    return rows[:n] == rows[size - 1 :] if n > 0 else np.zeros(0, bool)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
