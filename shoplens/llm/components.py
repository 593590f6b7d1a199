"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.operators.skew import splittable


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """One row (node, root) for every node that is not its component's smallest.

    ``edges`` has long columns ``node`` and ``root`` in any order and number.
    Each round links all larger neighbours of a node, then all smaller ones, to
    the smallest neighbour, until nothing changes; the number of rounds grows
    with the logarithm of the longest path. Every round is landed.
    """
    low, high = F.least("node", "root"), F.greatest("node", "root")
    edges = landed(edges.select(high.alias("node"), low.alias("root")).where("node > root").distinct(), "components")
    before, now = None, _mark(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(splittable(least, "node"), "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(splittable(least, "node"), "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                             F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
                   .select("col.*").where("node > root").distinct())
        edges = landed(smaller, "components")
        before, now = now, _mark(edges)
    return edges
