"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.tokens import line_tokens, normalized_word, normalized_words

def tokens(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """One row per token (``word``) of each line, single-space rule."""
    return lines.select(*(keep or []), F.explode(line_tokens(F.col(value))).alias("word"))


def normalized_tokens(lines: DataFrame, keep: list[str] | None = None,
                      value: str = "value") -> DataFrame:
    """One row per normalised word of each line."""
    return lines.select(*(keep or []), F.explode(normalized_words(F.col(value))).alias("word"))


def stop_list(stop_words: DataFrame, normalize: bool = False) -> DataFrame:
    """Distinct stop words as ``word`` (normalised like the words when asked)."""
    word = normalized_word(F.col("word")) if normalize else F.col("word")
    return stop_words.select(word.alias("word")).where(F.col("word").isNotNull()).distinct()


def drop_stop_words(words: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens that are not exactly a stop word ('hi,' survives the stop word ',')."""
    return words.join(stop, "word", "left_anti")


def word_count(words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per ``keys + [word]`` (partial aggregation before the shuffle)."""
    return words.groupBy(*(keys or []), "word").agg(F.count(F.lit(1)).alias("count"))


# The stop list the plain-text word count has always used, in its original order.
DEFAULT_STOP_WORDS = [".", "?", "@", "#", "$", "!", ",", "=", "*", "%"]


def stop_list_from_words(spark, words: list[str] | None = None) -> DataFrame:
    """A stop-list table (``word``) from literal words; the default list when None."""
    chosen = DEFAULT_STOP_WORDS if words is None else words
    return spark.createDataFrame([(w,) for w in dict.fromkeys(chosen)], "word string")
