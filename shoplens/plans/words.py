"""Word statistics over the text feeds in batch form: top words, normalised
counts, stop-word hits, and one-pass sketches for distinct and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_k, top_k_per_group
from shoplens.functions.times import utc_date
from shoplens.functions.tokens import normalized_piece, white_space_pieces
from shoplens.operators.words import (drop_stop_words, stop_list, tokens,
                                      word_count)
from shoplens.sources.tables import read_table


def _lines(spark: SparkSession, root: str, channel: str | None = None) -> DataFrame:
    lines = read_table(spark, root, "text_lines", spread_rows=True)
    if channel:
        lines = lines.where(F.col("channel") == channel)
    return lines.select("value")


def _stop(spark: SparkSession, root: str, normalize: bool = False) -> DataFrame:
    return stop_list(read_table(spark, root, "stop_words"), normalize)


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of both feeds, stop words removed, ties by word."""
    words = drop_stop_words(tokens(_lines(spark, root)), _stop(spark, root))
    return top_k(word_count(words), k, "word", metrics=("count",))


def normalized_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of normalised words of both feeds, normalised stop words removed.

    Lines are split at white space and the raw pieces counted in the JVM
    first; only distinct pieces go through Unicode normalisation (the one
    Python step), and their counts are then merged per normalised word.
    """
    lines = _lines(spark, root).where(F.col("value").isNotNull())
    raw = word_count(lines.select(F.explode(white_space_pieces(F.col("value"))).alias("word")))
    normal = (raw.select(normalized_piece(F.col("word")).alias("word"), F.col("count"))
              .where(F.col("word") != ""))
    stop = _stop(spark, root, normalize=True).where(F.col("word") != "")
    return (drop_stop_words(normal, stop).groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("count")))


def stop_word_hits(spark: SparkSession, root: str, channel: str = "socket") -> DataFrame:
    """Per distinct stop word, the tokens of the feed exactly equal to it (0 if none)."""
    stop = _stop(spark, root)
    hits = (tokens(_lines(spark, root, channel)).join(stop, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("hits")))
    return (stop.join(hits, "word", "left")
            .select("word", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")))


def distinct_words_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Distinct tokens of both feeds, estimated in one pass with a mergeable HLL sketch.

    With 2^16 buckets the relative standard error is about 0.4%, so the
    estimate stays well within 3% of the exact count.
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return (tokens(_lines(spark, root))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_words")))


def frequent_words_approx(spark: SparkSession, root: str, report_share: float = 0.0015,
                          max_items: int = 10000) -> DataFrame:
    """Heavy-hitter tokens with estimated counts, from one pass of a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable frequent-items sketch per task (error
    at most about 3.5 N / ``max_items``), so with 10,000 tracked items every
    estimate is within 0.035% of the token total N. Tokens whose estimate
    reaches ``report_share`` of N are reported: every token with at least
    0.2% of N is, and none with less than 0.1% is.
    """
    sketch = (tokens(_lines(spark, root))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.expr(f"approx_top_k(word, {int(1 / report_share) + 1}, {max_items})").alias("top")))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * report_share)
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count")))


def trending_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day after the first, the ``k`` words of both feeds that rose most against the day before.

    Words are counted per day first; the day before is then looked up among a
    word's few daily counts. The score weighs the rise against what chance
    alone would make of counts of that size.
    """
    lines = read_table(spark, root, "text_lines", spread_rows=True)
    words = tokens(lines.select(utc_date(F.col("received_at")).alias("day"), "value"), ["day"])
    counts = word_count(drop_stop_words(words, _stop(spark, root)), ["day"])
    last = F.lag(F.struct("day", "count")).over(Window.partitionBy("word").orderBy("day"))
    before = F.when(last["day"] == F.date_sub("day", 1), last["count"]).otherwise(0)
    first = read_table(spark, root, "text_lines").agg(F.min("received_at").alias("first")).select(utc_date(F.col("first")))
    rising = (counts.withColumn("before", before).where((F.col("day") > first.scalar()) & (F.col("count") > F.col("before")))
              .withColumn("score", F.pow(F.col("count") - F.col("before"), F.lit(2)) / (F.col("count") + F.col("before"))))
    return top_k_per_group(rising, ["day"], k, "word", metrics=("score",)).select(
        "day", "rank", "word", "count", "before", "score")
