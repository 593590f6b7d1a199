"""Whole text columns as byte arrays, for vectorised work inside Arrow tasks.

A column is cut into slices of whole texts of about a megabyte, so a task's
memory is bounded by its longest single text. Words are the longest runs of
bytes other than space and 0x09-0x0D; hashes are 64-bit polynomial hashes that
any span of a slice gets in constant time from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SOLID = np.ones(256, dtype=bool)
SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2^64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    x = hashes ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts[i]`` numbers from each ``starts[i]`` on, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums that ``span_hashes`` takes differences of; one longer than ``values``."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[0], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), the same wherever the span stands."""
    return mixed((total[ends] - total[starts]) * powers(len(total))[1][starts])


@dataclass
class TextSlice:
    """Texts ``first`` to ``first + len(bounds) - 1`` of a column; bounds are byte offsets in ``data``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _total: list = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def total(self) -> np.ndarray:
        if not self._total:
            self._total.append(running_sum(self.data))
        return self._total[0]

    def words(self, signs: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word (run of ``signs``), and the index of the first word of each text."""
        solid = signs[self.data]
        begins, closes = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inside = self.bounds[(self.bounds > 0) & (self.bounds < len(solid))]
        begins[inside] = solid[inside]
        closes[inside - 1] = solid[inside - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.bounds)


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """Cut a string column into slices; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        yield TextSlice(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
