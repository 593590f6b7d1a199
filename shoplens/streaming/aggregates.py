"""Generic running aggregates over a stream, the building blocks of the
running word counts and turnover: keys never expire, and the output mode of
the query decides whether every key or only changed keys are emitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_count(stream: DataFrame, key: str) -> DataFrame:
    """Occurrences per ``key`` since the stream started (``count``)."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def running_sum(stream: DataFrame, key: str, value: str, result_type: str = "decimal(28,2)") -> DataFrame:
    """Exact running sum of ``value`` per ``key`` (``total``); repeated rows add again."""
    return stream.groupBy(key).agg(F.sum(value).cast(result_type).alias("total"))
