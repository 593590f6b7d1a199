"""Clustering rows by numeric columns, with k-means over their distinct weighted points."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

STARTS = 6
MOST_STARTS = 40
TASK_POINTS = 1_000_000


def clustered(rows: DataFrame, columns: list[str], k: int, seed: int = 1) -> DataFrame:
    """``rows`` plus ``cluster`` (0 to k - 1), equal points always in the same one.

    Rows with equal values are one point whose weight is their number; k-means
    runs over these points until its centres rest, from several starts, and the
    start with the least squared distance wins. A start only counts if each
    cluster has a point (as many as there are points, if fewer than ``k``).

    Each task reports to the driver in every round of k-means, so the points
    are first packed into one task per ``TASK_POINTS``.
    """
    assemble = VectorAssembler(inputCols=columns, outputCol="_point")
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")).persist(StorageLevel.MEMORY_AND_DISK)
    points = None
    try:
        number = counted.count()
        wanted = min(k, number)
        if wanted < 2:
            return rows.withColumn("cluster", F.lit(0))
        packed = counted.repartition(ceil(number / TASK_POINTS))
        points = assemble.transform(packed).select("_point", "_weight").persist(StorageLevel.MEMORY_AND_DISK)
        best = None
        for start in range(MOST_STARTS):
            # Random points as first centres are all different; the other way picks them far apart.
            means = KMeans(k=wanted, featuresCol="_point", predictionCol="cluster", weightCol="_weight", maxIter=300,
                           tol=1e-7, seed=seed + start, initMode="random" if start % 2 else "k-means||")
            model = means.fit(points)
            summary = model.summary
            if sum(size > 0 for size in summary.clusterSizes) == wanted and (best is None or summary.trainingCost < best[0]):
                best = summary.trainingCost, model
            if best and start + 1 >= STARTS:
                break
        if best is None:
            raise RuntimeError(f"no start of k-means filled {wanted} clusters")
        return best[1].transform(assemble.transform(rows)).drop("_point")
    finally:
        counted.unpersist()
        if points is not None:
            points.unpersist()
