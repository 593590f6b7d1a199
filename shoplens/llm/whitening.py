"""Whitening vectors: uncorrelated components of variance one, the most telling first.

Components become whole numbers, so that means and deviations from them are
exact. Each task reduces its centred rows to a small triangle by QR; triangles
are stacked and reduced again, sixteen at a time, until one is left. Its right
singular vectors are the whitening directions (``singular``). No covariance is
multiplied out on the way, which would square the rounding errors.

Vectors that are null or empty, or hold a null or non-finite component, are left
out, as are null ids and vectors of another length than most. Repeated rows count
each time. Directions without any variance cannot be whitened and are left out;
so an empty table, a single vector or equal ones give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.singular import right_singular
from shoplens.llm.vectors import element_sums, usable

STACKED = 16  # triangles that one task reduces to one
NO_VARIANCE = 1e-13  # of a direction, against the largest: what rounding leaves of zero
WHITENED = "id long, deviation long, whitened array<double>"


def _whole(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["whole"].to_numpy()).astype(np.int64)


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's number of rows, then the sum of each dimension."""
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"sums": [np.concatenate([[len(batch)], _whole(batch).sum(axis=0)])]})


def _triangle(rows: np.ndarray) -> np.ndarray:
    """R of the rows' QR decomposition, always square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _triangles(n: int, sums: np.ndarray):
    """One triangle for all rows of a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, len(sums)))
        for batch in batches:
            if len(batch):
                r = _triangle(np.vstack([r, (n * _whole(batch) - sums) / n]))
        if len(r):
            yield pd.DataFrame({"r": [r.ravel()]})
    return run


def _stacked(group: pd.DataFrame) -> pd.DataFrame:
    triangles = np.stack(group["r"].to_numpy())
    width = int(np.sqrt(triangles.shape[1]))
    return pd.DataFrame({"at": [int(group["at"].iloc[0]) // STACKED], "r": [_triangle(triangles.reshape(-1, width)).ravel()]})


def _reduced(whole: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of all centred rows."""
    tasks = whole.rdd.getNumPartitions()
    triangles = whole.mapInPandas(_triangles(n, sums), "r array<double>").select(F.spark_partition_id().alias("at"), "r")
    while tasks > 1:
        triangles = triangles.groupBy(F.floor(F.col("at") / STACKED)).applyInPandas(_stacked, "at long, r array<double>")
        tasks = -(-tasks // STACKED)
    return np.array(triangles.first()["r"]).reshape(len(sums), -1)


def _projected(n: int, sums: np.ndarray, directions: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            centred = n * _whole(batch) - sums
            fits = np.square(centred.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pd.Series(np.square(centred).sum(axis=1)).astype("Int64").where(fits)
            yield pd.DataFrame({"id": batch["id"], "deviation": deviation, "whitened": list(centred / n @ directions)})
    return run


def whitened_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """Whitened components of every vector, numbered from 1 by falling variance, a row for each.

    ``vectors`` has columns id and vector, whose components become
    floor(scale * component) + offset. Columns: id, component, n (vectors),
    deviation (squared distance of n times the whole numbers from their sum;
    null if it exceeds a long), whitened, explained (share of all variance) and
    identity_error (how far the covariance of what is returned is from the identity).
    """
    spark = vectors.sparkSession
    whole = landed(usable(vectors).select("id", F.transform(
        "vector", lambda x: F.floor(x * scale).cast("long") + offset).alias("whole")), "whole-vectors")
    totals = element_sums(whole.select("whole").mapInPandas(_sums, "sums array<long>"), "sums")
    directions, shares = np.zeros((0, 0)), np.zeros(0)
    if len(totals):
        n, sums = int(totals[0]), totals[1:]
        squares, right = right_singular(_reduced(whole.select("whole"), n, sums))
        some = [i for i in range(min(components, len(squares))) if squares[i] > NO_VARIANCE * squares[0]]
        directions, shares = right[:, some] / np.sqrt(squares[some] / n), squares[some] / squares.sum() if some else shares
    if not len(shares):
        return spark.createDataFrame([], "id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = landed(whole.mapInPandas(_projected(n, sums, directions), WHITENED), "whitened-vectors")
    pairs = [(i, j) for i in range(len(shares)) for j in range(i + 1)]
    covariance = found.agg(*(F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for (i, j), value in zip(pairs, covariance))
    explained = F.array(*(F.lit(float(share)) for share in shares))
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
