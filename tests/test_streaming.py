"""Streaming jobs fed from files landed batch by batch, stopped and restarted
on the same checkpoint; inputs are small hand-made rows."""

from __future__ import annotations

import datetime
import decimal
import functools
import json
import os
from pyspark import cloudpickle

from shoplens.sources.sinks import hash_sink
from shoplens.sources.streams import read_files_stream
from shoplens.sources.tables import ORDER_MESSAGES, TEXT_LINES, VISIT_ACTIONS
from shoplens.streaming.category_counts import (current_category_counts, start_category_counts,
                                                start_cohort_category_counts)
from shoplens.streaming.runner import StreamRun, await_all
from shoplens.streaming.turnover import HASH_NAME, current_totals, quarantined, start_province_turnover
from shoplens.streaming.word_counts import (batch_counts, current_counts, start_batch_word_count,
                                            start_running_word_count)
from tests import fakes
from tests.helpers import bag

cloudpickle.register_pickle_by_value(fakes)

T0 = datetime.datetime(2017, 10, 15, 0, 0, 0, tzinfo=datetime.timezone.utc)


def land(spark, folder, rows, schema):
    """Append one batch of rows as a new file in the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def lines(batch_no, values):
    return [(batch_no * 100 + i, "socket", T0 + datetime.timedelta(seconds=10 * batch_no), v)
            for i, v in enumerate(values)]


def counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_running_word_count_with_stop_list_resumes(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")
    stop = spark.createDataFrame([(w,) for w in [".", "?", "@", "#", "$", "!", ",", "=", "*", "%"]], "word string")

    def consume():
        stream = read_files_stream(spark, landing, TEXT_LINES).select("value")
        await_all([start_running_word_count(stream, run, stop=stop, interval=None, show=0)])
        return counts(current_counts(spark, run))

    land(spark, landing, lines(1, ["a b a !", "hi, a"]), TEXT_LINES)
    assert consume() == {"a": 3, "b": 1, "hi,": 1}
    land(spark, landing, lines(2, ["b  c ?"]), TEXT_LINES)
    assert consume() == {"a": 3, "b": 2, "hi,": 1, "": 1, "c": 1}


def test_running_word_count_without_stop_list(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")
    land(spark, landing, lines(1, ["a b a !", "hi, a"]), TEXT_LINES)
    land(spark, landing, lines(2, ["b  c ?", None, ""]), TEXT_LINES)
    stream = read_files_stream(spark, landing, TEXT_LINES, max_files_per_trigger=1).select("value")
    await_all([start_running_word_count(stream, run, interval=None, show=0)])
    assert counts(current_counts(spark, run)) == {"a": 3, "b": 2, "!": 1, "hi,": 1, "": 2, "c": 1, "?": 1}


def test_batch_word_count_starts_from_zero_each_batch(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")
    land(spark, landing, lines(1, ["a b a !", "hi, a"]), TEXT_LINES)
    land(spark, landing, lines(2, ["b  c ?"]), TEXT_LINES)
    stream = read_files_stream(spark, landing, TEXT_LINES, max_files_per_trigger=1)
    await_all([start_batch_word_count(stream, run, interval=None, show=0)])
    got = batch_counts(spark, run)
    b1, b2 = (T0 + datetime.timedelta(seconds=10 * n) for n in (1, 2))
    expected = [(b1, "a", 3), (b1, "b", 1), (b1, "!", 1), (b1, "hi,", 1),
                (b2, "b", 1), (b2, "", 1), (b2, "c", 1), (b2, "?", 1)]
    assert bag(got.collect()) == bag(expected)


def order(key, province, price, offset, partition=0):
    value = json.dumps({"orderId": key, "provinceId": province, "price": price}).encode()
    return (key.encode(), value, "orders", partition, offset, T0 + datetime.timedelta(seconds=offset), 0)


def test_turnover_serves_hash_and_resumes_without_loss_or_double_count(spark, scratch):
    landing, run, hash_dir = f"{scratch}/in", StreamRun(f"{scratch}/run"), f"{scratch}/hash"
    factory = functools.partial(fakes.FileHash, hash_dir)

    def consume():
        stream = read_files_stream(spark, landing, ORDER_MESSAGES)
        await_all(start_province_turnover(stream, run, interval=None, client_factory=factory, report=False))
        return fakes.read_hash(hash_dir, HASH_NAME)

    land(spark, landing, [order("a", 1, 100.5, 0), order("b", 1, 100.5, 1), order("c", 2, 199.5, 2),
                          (b"x", b"ping", "orders", 0, 3, T0, 0)], ORDER_MESSAGES)
    assert consume() == {"1": "201", "2": "199.5"}
    land(spark, landing, [order("a", 1, 100.5, 4), order("d", 3, 1234.5, 5)], ORDER_MESSAGES)
    assert consume() == {"1": "301.5", "2": "199.5", "3": "1,234.5"}
    totals = {r.province_id: r.turnover for r in current_totals(spark, run).collect()}
    assert totals == {1: decimal.Decimal("301.50"), 2: decimal.Decimal("199.50"), 3: decimal.Decimal("1234.50")}
    assert [(r.offset, r.value) for r in quarantined(spark, run).collect()] == [(3, "ping")]


def test_hash_sink_writing_a_batch_twice_leaves_same_contents(spark, scratch):
    hash_dir = f"{scratch}/hash"
    factory = functools.partial(fakes.FileHash, hash_dir)
    df = spark.createDataFrame([("1", "201"), ("2", "199.5")], "f string, v string").repartition(2)
    hash_sink(df, "h", "f", "v", factory)
    first = fakes.read_hash(hash_dir, "h")
    hash_sink(df, "h", "f", "v", factory)
    assert fakes.read_hash(hash_dir, "h") == first == {"1": "201", "2": "199.5"}


ACTION_ROWS = [
    ("2017-10-15", 1, "s1", 1, "2017-10-15 00:00:01", None, 7, 70, None, None, None, None, 1),
    ("2017-10-15", 2, "s2", 1, "2017-10-15 00:00:02", None, 0, 0, "7,8,8", "70,80,80", "8", "80", 1),
    ("2017-10-16", 5, "s3", 1, "2017-10-16 00:00:02", None, 6, 60, "9,", "90,", " 0", "0", 1),
    ("2017-10-16", None, "s4", 1, "2017-10-16 00:00:02", None, 6, 60, None, None, None, None, 1),
]


def test_streaming_category_counts_equal_batch_however_split(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")
    for row in ACTION_ROWS:
        land(spark, landing, [row], VISIT_ACTIONS)
    stream = read_files_stream(spark, landing, VISIT_ACTIONS, max_files_per_trigger=1)
    await_all([start_category_counts(stream, run, interval=None)])
    got = current_category_counts(spark, run)
    assert bag(got.collect()) == bag([(7, 1, 1, 0), (8, 0, 2, 1), (6, 2, 0, 0), (9, 0, 1, 0), (0, 0, 0, 1)])


def test_streaming_cohort_counts_weight_duplicate_profiles(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")
    land(spark, landing, ACTION_ROWS[:2], VISIT_ACTIONS)
    land(spark, landing, ACTION_ROWS[2:], VISIT_ACTIONS)
    mult = spark.createDataFrame([(1, 1), (5, 2)], "user_id long, profiles long")
    stream = read_files_stream(spark, landing, VISIT_ACTIONS, max_files_per_trigger=1)
    await_all([start_cohort_category_counts(stream, mult, run, interval=None)])
    got = current_category_counts(spark, run)
    assert bag(got.collect()) == bag([(7, 1, 0, 0), (6, 2, 0, 0), (9, 0, 2, 0), (0, 0, 0, 2)])


def test_deduplicated_turnover_counts_each_order_once_across_restarts(spark, scratch):
    from shoplens.streaming.turnover import deduplicated_turnover, start_deduplicated_turnover
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")

    def consume():
        stream = read_files_stream(spark, landing, ORDER_MESSAGES)
        await_all([start_deduplicated_turnover(stream, run, interval=None)])
        return {r.province_id: (r.orders, r.turnover) for r in deduplicated_turnover(spark, run).collect()}

    land(spark, landing, [order("a", 1, 100.5, 5), order("b", 1, 100.5, 6)], ORDER_MESSAGES)
    assert consume() == {1: (2, decimal.Decimal("201.00"))}
    # A redelivery of "a" (later offset) and an earlier-stamped copy of "b" moved to province 2.
    land(spark, landing, [order("a", 1, 100.5, 7), order("b", 2, 100.5, 1), order("c", 3, 1.0, 8)],
         ORDER_MESSAGES)
    assert consume() == {1: (1, decimal.Decimal("100.50")), 2: (1, decimal.Decimal("100.50")),
                         3: (1, decimal.Decimal("1.00"))}


def test_more_batches_add_no_folders(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")

    def folders_after(batches):
        for i in range(batches):
            land(spark, landing, lines(i, ["a b"]), TEXT_LINES)
        stream = read_files_stream(spark, landing, TEXT_LINES, max_files_per_trigger=1).select("value")
        await_all([start_running_word_count(stream, run, interval=None, show=0)])
        return sum(len(folders) for _, folders, _ in os.walk(run.root))
    assert folders_after(2) == folders_after(8)
    assert counts(current_counts(spark, run)) == {"a": 10, "b": 10}


def test_turnover_in_update_mode_keeps_all_totals(spark, scratch):
    landing, run = f"{scratch}/in", StreamRun(f"{scratch}/run")

    def consume():
        stream = read_files_stream(spark, landing, ORDER_MESSAGES)
        await_all(start_province_turnover(stream, run, interval=None, report=False, all_keys=False))

    land(spark, landing, [order("a", 1, 100.5, 0), order("c", 2, 199.5, 1)], ORDER_MESSAGES)
    consume()
    land(spark, landing, [order("b", 1, 100.5, 2)], ORDER_MESSAGES)
    consume()
    assert {r.province_id: float(r.turnover) for r in current_totals(spark, run).collect()} == {1: 201.0, 2: 199.5}


def test_console_sink_runs_a_running_count(spark, scratch):
    from shoplens.sources.sinks import start_console
    from shoplens.streaming.aggregates import running_count
    landing = f"{scratch}/in"
    land(spark, landing, lines(1, ["a b a"]), TEXT_LINES)
    stream = read_files_stream(spark, landing, TEXT_LINES)
    query = start_console(running_count(stream.select("value"), "value"), f"{scratch}/ck", interval=None)
    query.awaitTermination()
    assert query.exception() is None
    assert query.lastProgress["numInputRows"] == 1


def test_a_stream_without_input_has_no_totals(spark, scratch):
    os.makedirs(f"{scratch}/in")
    run = StreamRun(f"{scratch}/run")
    await_all(start_province_turnover(read_files_stream(spark, f"{scratch}/in", ORDER_MESSAGES), run, interval=None))
    assert current_totals(spark, run).collect() == [] and current_totals(spark, run).columns == ["province_id", "turnover"]
