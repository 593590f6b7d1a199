"""Vector codes against plain k-means that measures every distance."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shoplens.llm.vector_codes import coded_vectors, loosened, measured, reassigned

SCHEMA = "id long, vector array<float>, label string, whole string, near int, sums string"


def plain(rows, positions, rounds, scale):
    """Codes and errors by id, and the codebooks."""
    usable = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    whole = np.array([[math.floor(scale * x) for x in np.float32(r[1]).astype(float)] for r in usable]).reshape(len(usable), positions, -1)
    books = whole[:16].swapaxes(0, 1).copy()

    def nearest():
        return np.array([[min(range(books.shape[1]), key=lambda e: (int(((part - books[at, e]) ** 2).sum()), e))
                          for at, part in enumerate(row)] for row in whole])
    for _ in range(rounds):
        codes = nearest()
        for at in range(positions):
            for entry in range(books.shape[1]):
                mine = whole[codes[:, at] == entry, at]
                if len(mine):
                    books[at, entry] = mine.sum(axis=0) // len(mine)
    codes = nearest()
    errors = [sum(int(((row[at] - books[at, code[at]]) ** 2).sum()) for at in range(positions)) for row, code in zip(whole, codes)]
    return sorted((r[0], list(map(int, code)), error) for r, code, error in zip(usable, codes, errors)), books


def vectors(count: int, width: int):
    """Made-up vectors in loose groups on a coarse grid, so that equal distances are common."""
    chance = random.Random(count)
    centres = [[chance.randint(-4, 4) for _ in range(width)] for _ in range(12)]
    rows = [(i, [(x + chance.randint(-2, 2)) / 8 for x in chance.choice(centres)], f"l{i % 3}", "clash", 1, "clash") for i in range(count)]
    rest = (None, None, None, None)
    return [*rows, *rows[:1], (1000, None, *rest), (1001, [], *rest), (1002, [float("nan")] * width, *rest),
            (1003, [None] * width, *rest), (1004, [float("inf")] + [0.0] * (width - 1), *rest), (1005, [0.0] * width, *rest)]


@pytest.mark.parametrize("count, width, positions", [(400, 16, 4), (5, 8, 8), (1, 8, 2)])
def test_codes_match_plain_kmeans(spark, count, width, positions):
    rows = vectors(count, width)
    codes, books = coded_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), positions, 5, 8)
    expected, centres = plain(rows, positions, 5, 8)
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == expected
    assert np.array_equal(books, centres)
    assert {r.id: r.label for r in codes.collect()}[1005] is None


def test_empty_table(spark):
    codes, books = coded_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and books.size == 0


@pytest.mark.parametrize("carried", [1, 2, 5, 15, 16])
def test_bounds_find_the_nearest_entry_after_any_moves(carried):
    chance = np.random.default_rng(carried)
    parts, book = chance.integers(-20, 20, (500, 3)), chance.integers(-20, 20, (16, 3))
    near, low = measured(parts, book, carried)
    for step in (1, 1, 10, 0, 1):
        new = book + chance.integers(-step, step + 1, book.shape)
        near, low = loosened(near, low, np.sqrt(((new - book) ** 2).sum(axis=1)), carried)
        near, low, book = near.copy(), low.copy(), new
        reassigned(parts, book, near, low)
        assert np.array_equal(near[:, 0], ((parts[:, None] - book) ** 2).sum(axis=2).argmin(axis=1))
