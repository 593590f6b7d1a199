"""What both vector searches share: usable vectors, block numbers and the final ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F


def usable(vectors: DataFrame, drop_zero: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns id, vector (array of double) and ``keep`` of the rows that can take part.

    Null vectors, null ids, vectors with a null or non-finite component and
    those of another length than most are left out, and zero ones on request.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"),
                          *keep).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    if drop_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    return rows.where(F.size("vector") == length)


def element_sums(arrays: DataFrame, column: str) -> np.ndarray:
    """The arrays of long in ``column`` added up element by element; empty without any."""
    added = arrays.select(F.posexplode(column).alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum")).collect()
    return np.array([row["sum"] for row in sorted(added)], np.int64)


def one_per_id(queries: DataFrame) -> DataFrame:
    """A repeated query id is searched once, with its smallest vector."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))


def block(parts: int | Column) -> Column:
    """A stable number below ``parts`` for a row, spread evenly whatever its id."""
    return F.pmod(F.xxhash64("id", "vector"), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best_of_block(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None) -> pd.DataFrame:
    """The k best of each row of ``scores``, ties to smaller ids; only those of at least ``least`` if given."""
    out = []
    for i, row in enumerate(scores):
        floor = -np.inf if least is None else least[i]
        if len(row) > k:
            floor = max(floor, np.partition(row, -k)[-k])
        at = np.flatnonzero((row >= floor) & (row > -np.inf))
        at = at[np.lexsort([ids[at], -row[at]])][:k]
        out.append((np.full(len(at), queries[i]), ids[at], row[at]))
    query, found, score = (np.concatenate(x) for x in zip(*out))
    return pd.DataFrame({"query_id": query, "id": found, "score": score})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Number each query's results from 1, best first, ties to smaller ids; keep k."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
