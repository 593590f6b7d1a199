"""Exact top-k search by inner product, by distributed histogram selection.

Queries and candidates are dealt into blocks, and every pair of blocks is
scored in a task of its own. A pass counts the scores of each query in equal
bins; the counts of all blocks together tell which bin holds the k-th best
score, and the next pass divides that bin alone, until it is one value. A last
pass returns what reaches it, and ties go to smaller ids. A block only reports
its bins from the top down to its own k-th score: the global one is no lower.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.vectors import best_of_block, block, matrix, one_per_id, ranked, usable

BINS = 256


def _scores(queries: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    scores = matrix(queries["vector"]) @ matrix(items["vector"]).T
    scores[queries["id"].to_numpy()[:, None] == items["id"].to_numpy()] = -np.inf
    return scores


def _histograms(k: int):
    def run(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"id": [], "bin": [], "n": []})
        low, width = (queries[c].to_numpy(np.float64)[:, None] for c in ("low", "width"))
        bins = np.clip(np.floor((_scores(queries, items) - low) / width), -1, BINS).astype(np.int64) + 1
        counts = np.bincount((bins + np.arange(len(bins))[:, None] * (BINS + 2)).ravel(), minlength=len(bins) * (BINS + 2))
        counts = counts.reshape(len(bins), -1)[:, 1:]  # scores below the range are of no interest
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, at = np.nonzero((counts > 0) & (above < k))
        return pd.DataFrame({"id": queries["id"].to_numpy()[row], "bin": at, "n": counts[row, at]})
    return run


def _select(k: int):
    def run(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or items.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_of_block(_scores(queries, items), queries["id"].to_numpy(), items["id"].to_numpy(), k, queries["low"].to_numpy())
    return run


def exact_top_k(items: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 2048) -> DataFrame:
    """The k rows of ``items`` with the largest inner product for each query: query_id, rank, id, score.

    Both inputs have columns id and vector, with whole numbers as components.
    A query skips items of its own id; with fewer than k candidates all are
    returned. Repeated items count one by one.
    """
    items, queries = landed(usable(items), "items"), landed(one_per_id(usable(queries)), "queries")
    item_blocks = -(-items.count() // block_rows) or 1
    query_blocks = -(-queries.count() // block_rows) or 1
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = items.agg(F.max(norm)).first()[0] or 0.0
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    at = ["item_block", "query_block"]
    dealt = items.select("id", "vector", block(item_blocks).alias(at[0]), every(query_blocks).alias(at[1])).groupBy(*at)
    # All scores of a query lie within its norm times the longest item's.
    state = queries.select("id", "vector", (-F.ceil(norm * longest) - 1).cast("double").alias("low")).withColumn(
        "width", F.ceil((1 - 2 * F.col("low")) / BINS).cast("double"))
    spread = lambda table: table.select("*", block(query_blocks).alias(at[1]), every(item_blocks).alias(at[0])).groupBy(*at)
    widest = state.agg(F.max("width")).first()[0]
    last = False
    while widest is not None and not last:
        last = widest <= 1
        counts = (spread(state).cogroup(dealt).applyInPandas(_histograms(k), "id long, bin long, n long")
                  .groupBy("id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("total", F.sum("n").over(down)).where(F.col("total") >= k)
                   .groupBy("id").agg(F.max("bin").alias("bin")))
        # Fewer than k candidates: the bottom of the range stays the limit.
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("width")
        state = landed(state.join(reached, "id", "left").select(
            "id", "vector", low.alias("low"), F.greatest(F.lit(1.0), F.ceil(F.col("width") / BINS)).alias("width")), "limits")
        widest = widest / BINS
    found = spread(state).cogroup(dealt).applyInPandas(_select(k), "query_id long, id long, score double")
    return ranked(found, k)
