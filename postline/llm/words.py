"""Words of texts as numpy arrays, for use inside Arrow batches.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  Texts are read from Arrow's own buffers in
blocks of a quarter of a megabyte, so memory stays small whatever the batch holds; only a single longer text makes a
longer block.  Null texts have no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Polynomial hashing modulo 2**64: a random value per byte times a power of an odd base.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20210331).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


@dataclass
class Block:
    """Consecutive texts: their bytes and where each one starts (one more bound at the end)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes, none crossing two texts, and the first run of each
        text (one more bound at the end)."""
        padded = np.zeros(len(inside) + 2, dtype=bool)
        padded[1:-1] = inside
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
        ends = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; with ``fold_case`` A-Z count as a-z."""
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts] + lengths)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes per text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return what this process has freed to the system, as it may wait long for its next batch."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string array in blocks, in order."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1)
        last = min(last, len(texts))
        own = bounds[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last
    give_back_memory()


def owner_of(firsts: np.ndarray) -> np.ndarray:
    """For items grouped by text, the position of each item's text."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive items, one per start; callers leave out windows that cross texts."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(total)


def long_window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """As :func:`window_hashes` by other values, in a time that does not grow with ``size``."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=sums[1:])
    n = max(len(hashes) - size + 1, 0)
    return mix((sums[size : size + n] - sums[:n]) * _power_table(_BASE_INVERSE, n))
