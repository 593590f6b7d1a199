"""Joins on a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable(df: DataFrame, key: str) -> DataFrame:
    """Recompute ``key`` so that a join on it shuffles ``df`` again.

    Adaptive execution only splits a crowded partition if both sides of the
    join come straight from a shuffle. An aggregate on the join key would be
    joined in place, so its few rows are shuffled once more.
    """
    same = F.concat(F.col(key), F.lit("")) if dict(df.dtypes)[key] == "string" else F.col(key).bitwiseXOR(F.lit(0))
    return df.withColumn(key, same)
