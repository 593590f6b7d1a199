"""Ranking items by clicks, then orders, then payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_ORDER = ("click_count", "order_count", "pay_count")


def _order(id_name: str, metrics=METRIC_ORDER):
    return [F.col(m).desc() for m in metrics] + [F.col(id_name).asc()]


def top_k(counts: DataFrame, k: int, id_name: str, metrics=METRIC_ORDER) -> DataFrame:
    """The first ``k`` rows by ``metrics`` descending, ties by id, with ``rank``.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort happens; the
    rank is then numbered over those ``k`` rows only.
    """
    head = counts.orderBy(*_order(id_name, metrics)).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*_order(id_name, metrics))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *counts.columns)


def rank_all(counts: DataFrame, id_name: str, metrics=METRIC_ORDER) -> DataFrame:
    """Every row with its position by ``metrics`` descending, ties by id.

    Numbering all rows needs one ordered pass, so use it on aggregated
    results of a bounded dimension (categories), not on raw rows.
    """
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*_order(id_name, metrics))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *counts.columns)


def top_k_per_group(counts: DataFrame, group: list[str], k: int, id_name: str,
                    metrics=METRIC_ORDER) -> DataFrame:
    """The first ``k`` rows of each group, with ``rank`` from 1.

    ``row_number() <= k`` lets Spark insert a partial window-group limit
    before the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_order(id_name, metrics))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    others = [c for c in counts.columns if c not in group]
    return ranked.select(*group, F.col("rank").cast("int").alias("rank"), *others)
