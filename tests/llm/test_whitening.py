"""Whitening against a dense eigenvalue solver, and its solver on matrices that are hard to decompose."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm.singular import right_singular
from shoplens.llm.whitening import whitened_vectors

SCHEMA = "id long, vector array<double>, whole string, deviation string"


def made_up(kind: str) -> np.ndarray:
    chance = np.random.default_rng(5)
    turn = np.linalg.qr(chance.normal(size=(20, 20)))[0]
    return {
        "random": chance.normal(size=(100, 20)),
        "scales": chance.normal(size=(100, 20)) * np.logspace(0, -8, 20),
        "close": np.diag(1 + 1e-10 * np.arange(20)) @ turn,
        "equal": np.eye(20),
        "half": np.diag([1.0] * 10 + [0.5] * 10) @ turn,
        "one": chance.normal(size=(9, 1)),
    }[kind]


@pytest.mark.parametrize("kind", ["random", "scales", "close", "equal", "half", "one"])
def test_singular_vectors(kind):
    r = np.linalg.qr(made_up(kind), mode="r")
    squares, v = right_singular(r)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(r, compute_uv=False), rtol=1e-10, atol=1e-14)
    assert np.abs(v.T @ v - np.eye(len(v))).max() < 1e-10
    assert np.abs(r.T @ (r @ v) - v * squares).max() < 1e-13 * squares[0]


def test_whitened_components_match_a_dense_solver(spark):
    chance = np.random.default_rng(8)
    data = chance.normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 1000
    data[7] = data[8]
    rows = [(i, [float(x) for x in v], "clash", None) for i, v in enumerate(data)]
    odd = [(900, None, None, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None, None), (902, [float("inf")] * 6, None, None), (903, [], None, None)]
    got = whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(40), 4, 16, 7).orderBy("id", "component").collect()
    whole = np.floor(data * 16).astype(np.int64) + 7
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = np.array([r.whitened for r in got]).reshape(300, 4)
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [r.component for r in got[:4]] == [1, 2, 3, 4] and {r.n for r in got} == {300}
    assert [r.deviation for r in got[::4]] == np.square(300 * whole - whole.sum(axis=0)).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:4]], values[:-5:-1] / values.sum()) and got[0].identity_error < 1e-10


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i % 5), float(i % 5), 3.0], None, None) for i in range(50)]
    found = whitened_vectors(spark.createDataFrame(flat, SCHEMA)).collect()
    assert {r.component for r in found} == {1} and len(found) == 50
    for few in (flat[:0], flat[:1], [flat[0], flat[5]]):
        assert whitened_vectors(spark.createDataFrame(few, SCHEMA)).collect() == []
