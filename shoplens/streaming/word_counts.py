"""Word counts over the text feeds as streams.

* running counts (``start_running_word_count``): one total per word; each batch
  prints ten of those it changed.
* per-batch counts (``start_batch_word_count``) start from zero in each
  5-second batch of ``received_at``.
* per-day counts (``start_daily_word_count``): late lines go to their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date
from shoplens.operators.words import drop_stop_words, stop_list, tokens, word_count
from shoplens.sources.streams import message_values, read_socket, read_table_stream, read_topics
from shoplens.sources.tables import read_table
from shoplens.streaming.aggregates import running_count
from shoplens.streaming.runner import StreamRun, await_all, start_running

COUNT_STATE = "word string, count bigint"
BATCH_STATE = "batch_start timestamp, word string, count bigint"
DAY_STATE = "day date, word string, count bigint"


def _shown(rows: int):
    """Print some of a batch's changed counts; None prints nothing."""
    return (lambda batch, batch_id: batch.show(rows, truncate=False)) if rows else None


def _without_stop_words(words: DataFrame, stop: DataFrame | None) -> DataFrame:
    if stop is None:
        return words
    return drop_stop_words(words, stop)


def start_running_word_count(lines: DataFrame, run: StreamRun, stop: DataFrame | None = None,
                             interval: str | None = "5 seconds", show: int = 10):
    """Running count per token over a stream of ``value`` lines; returns the query."""
    counts = running_count(_without_stop_words(tokens(lines), stop), "word")
    return start_running(counts, run.checkpoint("counts"), interval, publish=_shown(show))


def current_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Current running totals of a run."""
    return run.totals(spark, "counts", COUNT_STATE)


def _channel_lines(spark: SparkSession, root: str, channel: str | None) -> DataFrame:
    lines = read_table_stream(spark, root, "text_lines")
    if channel:
        lines = lines.where(F.col("channel") == channel)
    return lines


def running_word_count(spark: SparkSession, root: str, channel: str = "topic",
                       run: StreamRun | None = None) -> DataFrame:
    """Running counts over the message feed, no stop list (message key dropped)."""
    run = run or StreamRun.fresh(spark, "running_word_count")
    lines = _channel_lines(spark, root, channel).select("value")
    await_all([start_running_word_count(lines, run, interval=None)])
    return current_counts(spark, run)


def running_word_count_filtered(spark: SparkSession, root: str, channel: str = "socket",
                                run: StreamRun | None = None) -> DataFrame:
    """Running counts over the plain text feed without stop-list tokens."""
    run = run or StreamRun.fresh(spark, "running_word_count_filtered")
    lines = _channel_lines(spark, root, channel).select("value")
    stop = stop_list(read_table(spark, root, "stop_words"))
    await_all([start_running_word_count(lines, run, stop=stop, interval=None)])
    return current_counts(spark, run)


def start_batch_word_count(lines: DataFrame, run: StreamRun, interval: str | None = "5 seconds",
                           batch_length: str = "5 seconds", show: int = 10):
    """Counts per token and 5-second batch of ``received_at``, from zero each batch."""
    words = tokens(lines, keep=[F.window("received_at", batch_length).start.alias("batch_start")])
    return start_running(word_count(words, ["batch_start"]), run.checkpoint("batches"), interval, publish=_shown(show))


def batch_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The counts of every batch of a run."""
    return run.totals(spark, "batches", BATCH_STATE)


def batch_word_count(spark: SparkSession, root: str, channel: str = "socket",
                     run: StreamRun | None = None) -> DataFrame:
    """Word counts per 5-second batch of the plain text feed."""
    run = run or StreamRun.fresh(spark, "batch_word_count")
    await_all([start_batch_word_count(_channel_lines(spark, root, channel), run, interval=None)])
    return batch_counts(spark, run)


def start_daily_word_count(lines: DataFrame, stop: DataFrame, run: StreamRun,
                           interval: str | None = "1 minute"):
    """Per arrival day (UTC), counts of tokens not in the stop list; returns the query."""
    words = drop_stop_words(tokens(lines, keep=[utc_date(F.col("received_at")).alias("day")]), stop)
    return start_running(word_count(words, ["day"]), run.checkpoint("days"), interval)


def daily_word_count(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Word counts per day of arrival over both feeds, stop words removed."""
    run = run or StreamRun.fresh(spark, "daily_word_count")
    stop = stop_list(read_table(spark, root, "stop_words"))
    await_all([start_daily_word_count(_channel_lines(spark, root, None), stop, run, interval=None)])
    return run.totals(spark, "days", DAY_STATE)


def start_topic_word_count(spark: SparkSession, servers: str, topics: str | list[str], run: StreamRun,
                           starting_offsets: str = "latest", interval: str = "1 second",
                           min_partitions: int | None = None,
                           max_offsets_per_trigger: int | None = None):
    """Service: running counts over a Kafka text topic (newest offset first, 1 s batches)."""
    lines = message_values(read_topics(spark, servers, topics, starting_offsets, max_offsets_per_trigger,
                                       min_partitions))
    return start_running_word_count(lines, run, interval=interval)


def start_socket_word_count(spark: SparkSession, host: str, port: int, run: StreamRun,
                            stop: DataFrame | None = None, interval: str = "5 seconds"):
    """Service: running counts over a TCP text feed, optionally without stop-list tokens.

    A socket cannot be replayed, so after a restart the counts resume from
    the checkpointed state but lines sent while the job was down are lost.
    """
    return start_running_word_count(read_socket(spark, host, port), run, stop=stop, interval=interval)


def start_socket_batch_word_count(spark: SparkSession, host: str, port: int, run: StreamRun,
                                  interval: str = "5 seconds"):
    """Service: counts from zero in each 5-second batch of a TCP text feed."""
    return start_batch_word_count(read_socket(spark, host, port), run, interval=interval)
