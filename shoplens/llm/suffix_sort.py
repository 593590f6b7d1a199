"""Suffix array of a byte string by induced sorting, in numpy.

Suffixes are classed as smaller or larger than their successor. The leftmost
smaller ones split the string into short pieces; the order of those suffixes
induces that of all others in two linear passes over the 256 buckets of first
bytes. Each bucket is moved at once, so a pass is a few array operations per
pair of byte values rather than a step per suffix.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.textbytes import running_sum, span_hashes


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the last is not)."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    where = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(where[::-1])[::-1]] > 0


def _deal(buckets: list[list[np.ndarray]], at: np.ndarray, first: np.ndarray) -> None:
    """Append positions to the buckets of their first bytes, in order."""
    order = np.argsort(first, kind="stable")
    ends = np.cumsum(np.bincount(first, minlength=256))
    at = at[order]
    for byte in np.unique(first):
        buckets[byte].append(at[ends[byte - 1] if byte else 0:ends[byte]])


def _chain(text: np.ndarray, byte: int, placed: list[np.ndarray]) -> np.ndarray:
    """A bucket with what its own suffixes induce into it: runs of the same byte."""
    now = np.concatenate(placed) if placed else np.zeros(0, np.int32)
    all_of_them = [now]
    while len(now):
        now = now[now > 0] - 1
        now = now[text[now] == byte]
        all_of_them.append(now)
    return np.concatenate(all_of_them)


def _induce(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from ``seeds``, the leftmost smaller suffixes in order."""
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeded, seeds, text[seeds])
    larger[text[-1]].append(np.array([len(text) - 1], np.int32))
    fixed = []
    for byte in range(256):
        bucket = _chain(text, byte, larger[byte])
        fixed.append(bucket)
        before = np.concatenate([bucket, *seeded[byte]])
        before = before[before > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            _deal(larger, before, text[before])
    out = []
    for byte in range(255, -1, -1):
        bucket = _chain(text, byte, smaller[byte])
        out += [bucket, fixed[byte][::-1]]
        before = np.concatenate([bucket, fixed[byte][::-1]])
        before = before[before > 0] - 1
        before = before[text[before] < byte]
        if len(before):
            _deal(smaller, before, text[before])
    return np.concatenate(out)[::-1]


def _order(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a string of ranks by their first ``depth`` symbols, doubling the compared length."""
    length, rank = 1, names.astype(np.int64)
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        length *= 2
        if length >= min(depth, len(rank)) or new.all():
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in order of their first ``depth`` bytes.

    Suffixes that agree that far may come in any order, but stand together.
    """
    if not len(text):
        return np.zeros(0, np.int32)
    rises = _rises(text)
    leftmost = (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        induced = _induce(text, leftmost)
        marks = np.zeros(len(text), bool)
        marks[leftmost] = True
        pieces = induced[marks[induced]]
        ends = np.full(len(text), len(text), np.int32)
        ends[leftmost[:-1]] = leftmost[1:] + 1
        hashes = span_hashes(running_sum(text), pieces, ends[pieces])
        names = np.zeros(len(text), np.int32)
        names[pieces] = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
        leftmost = leftmost[_order(names[leftmost], depth // 2 + 2)]
    return _induce(text, leftmost)
