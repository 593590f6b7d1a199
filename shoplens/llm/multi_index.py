"""Approximate nearest neighbours by inner product: an inverted multi-index.

The two halves of a vector are quantised separately, so two small codebooks
span a fine grid of cells. A query visits pairs of centroids from the nearest
on, taken from a heap, until their cells hold enough rows; those rows are
ranked again with the original vectors. Crowded cells are divided among tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.vectors import best_of_block, block, matrix, one_per_id, ranked, usable


def codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Centroids by k-means; fewer if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:size]
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, rows: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of the summed distance of their two centroids, until they hold ``wanted`` rows."""
    order = np.argsort(first), np.argsort(second)
    a, b = first[order[0]].tolist(), second[order[1]].tolist()
    heap, seen, cells, held = [(a[0] + b[0], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order[0][i]) * len(b) + int(order[1][j])
        if rows[cell]:
            cells.append(cell)
            held += rows[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (a[x] + b[y], x, y))
    return cells


def _assign(books: tuple[np.ndarray, np.ndarray]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                halves = np.split(matrix(frame["vector"]), [books[0].shape[1]], axis=1)
                first, second = (nearest_centre(points, book) for points, book in zip(halves, books))
                yield frame.assign(first=first, second=second)
    return run


def _visit_all(books: tuple[np.ndarray, np.ndarray], rows: np.ndarray, wanted: int):
    """A row for each query and first centroid it visits, with the second centroids it visits there."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                halves = np.split(matrix(frame["vector"]), [books[0].shape[1]], axis=1)
                far = [-points @ book.T for points, book in zip(halves, books)]
                out = []
                for id, vector, a, b in zip(frame["id"], frame["vector"], *far):
                    first, second = np.divmod(np.sort(visit(a, b, rows, wanted)), len(books[1]))
                    starts = np.flatnonzero(np.diff(first, prepend=-1))
                    out += [(id, vector, f, s) for f, s in zip(first[starts], np.split(second, starts[1:]))]
                yield pd.DataFrame(out, columns=["id", "vector", "first", "seconds"])
    return run


def _rerank(k: int, centres: int):
    def run(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        visited = np.zeros((len(queries), centres), bool)
        for row, seconds in zip(visited, queries["seconds"]):
            row[seconds] = True
        scores = matrix(queries["vector"]) @ matrix(items["vector"]).T
        scores[~visited[:, items["second"].to_numpy()]] = -np.inf
        scores[queries["id"].to_numpy()[:, None] == items["id"].to_numpy()] = -np.inf
        return best_of_block(scores, queries["id"].to_numpy(), items["id"].to_numpy(), k)
    return run


def nearest(items: DataFrame, queries: DataFrame, k: int = 20, centres: int = 64, share: float = 0.45,
            sample_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """About the k rows of ``items`` with the largest inner product for each query: query_id, rank, id, score.

    Codebooks are fitted on at most ``sample_rows`` rows, chosen by a hash;
    every row is indexed. A query ranks the rows of its nearest cells until
    they hold ``share`` of all (and at least 50 k). It skips items of its own
    id. Scores are exact.
    """
    items, queries = landed(usable(items, drop_zero=True), "items"), one_per_id(usable(queries, drop_zero=True))
    total = items.count()
    if not total:
        return ranked(items.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")), k)
    sample = matrix(items.orderBy(F.xxhash64("id", "vector")).limit(sample_rows).toPandas()["vector"])
    books = tuple(codebook(half, centres) for half in np.array_split(sample, 2, axis=1) if half.shape[1])
    if len(books) < 2:
        books = (books[0], np.zeros((1, 0)))
    indexed = landed(items.mapInPandas(_assign(books), "id long, vector array<double>, first int, second int"), "cells")
    rows = np.zeros((len(books[0]), len(books[1])), np.int64)
    for first, second, n in indexed.groupBy("first", "second").count().collect():  # at most centres squared
        rows[first, second] = n
    # The rows of a first centroid meet its visitors in tasks of a bounded size.
    parts = F.element_at(F.lit([max(1, -(-int(n) // block_rows)) for n in rows.sum(axis=1)]), F.col("first") + 1)
    # Few bytes, but much work for each row. The queries are already partitioned by id: another expression moves them.
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = (queries.repartition(tasks, F.xxhash64("id")).mapInPandas(_visit_all(books, rows.ravel(), max(int(share * total), 50 * k)),
                                  "id long, vector array<double>, first int, seconds array<int>")
              .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    found = (visits.groupBy("first", "part").cogroup(indexed.withColumn("part", block(parts)).groupBy("first", "part"))
             .applyInPandas(_rerank(k, len(books[1])), "query_id long, id long, score double"))
    return ranked(found, k)
