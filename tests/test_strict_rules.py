"""Edge cases of the column rules, reports and restarts, on small made-up rows."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ids import ids_valid
from shoplens.functions.records import unpack_long, update_field
from shoplens.functions.text import trim_list_commas
from shoplens.functions.times import parse_time
from shoplens.operators.orders import bad_messages, valid_orders
from shoplens.plans import categories, columns
from shoplens.plans.orders import per_batch_turnover_report
from shoplens.sources.sinks import print_report
from shoplens.sources.tables import ORDER_MESSAGES, VISIT_ACTIONS
from shoplens.streaming.category_counts import _frozen_cohort
from shoplens.streaming.runner import StreamRun


def results(spark, texts, rule):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(rule(F.col("t"))).collect()]


def actions(spark, rows):
    """Action rows from dicts; columns not named are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in VISIT_ACTIONS) for r in rows], VISIT_ACTIONS)


def messages(spark, values):
    at = datetime.datetime(2017, 10, 15, tzinfo=datetime.timezone.utc)
    rows = [(None, v.encode(), "orders", 0, i, at + datetime.timedelta(seconds=s), 0) for i, (s, v) in enumerate(values)]
    return spark.createDataFrame(rows, ORDER_MESSAGES)


def test_a_time_ends_with_its_seconds(spark):
    assert results(spark, ["2017-10-15 09:08:60", "2017-10-15 09:08:59\n"], parse_time) == [None, None]
    assert results(spark, ["2017-10-15 09:08:59"], parse_time) == [datetime.datetime(2017, 10, 15, 9, 8, 59)]


def test_a_final_line_break_is_part_of_the_text(spark):
    assert results(spark, ["1,\n"], trim_list_commas) == ["1,\n"]
    assert results(spark, ["a=1\n"], lambda c: unpack_long(c, "a")) == [None]
    assert results(spark, ["a=1|b=2|\n"], lambda c: update_field(c, "a", "5")) == ["a=5|b=2|\n"]


def test_long_id_lists_are_checked_token_by_token(spark):
    good = ",".join(map(str, range(100_000)))
    assert results(spark, [good, good + ",x"], ids_valid) == [True, False]


def test_text_after_the_object_makes_a_message_bad(spark):
    order = '{"orderId":"a","provinceId":1,"price":2.5}'
    extra = '{"orderId":"b","provinceId":1,"price":2.5,"more":{"k":1,"k":2}}'
    rows = messages(spark, [(0, order), (0, order + " junk"), (0, order + order), (0, order + "," + order), (0, extra)])
    assert sorted(r.order_id for r in valid_orders(rows).collect()) == ["a", "b"]
    assert sorted(r.offset for r in bad_messages(rows).collect()) == [1, 2, 3]


def test_every_report_line_is_printed(spark, capsys):
    lines = spark.range(1500).select(F.col("id").alias("province_id"), F.col("id").cast("string").alias("line"))
    print_report(lines, "2017-10-15 00:00:00")
    assert len(capsys.readouterr().out.splitlines()) == 1503


def test_each_second_reports_all_totals_so_far(spark, scratch):
    order = lambda p, x: json.dumps({"orderId": "o", "provinceId": p, "price": x})
    messages(spark, [(0, order(1, 5)), (0, order(2, 1)), (2, order(1, 7)), (9, order(2, 1.5))]).write.parquet(f"{scratch}/order_messages.parquet")
    got = per_batch_turnover_report(spark, scratch).collect()
    assert sorted((r.batch_time.second, r.line) for r in got) == [
        (0, "1--->5"), (0, "2--->1"), (2, "1--->12"), (2, "2--->1"), (9, "1--->12"), (9, "2--->2.5")]


def test_a_sparse_cohort_still_fills_the_preview(spark, scratch, capsys):
    day = {"date": "2017-10-15", "session_id": "s", "page_id": 1}
    actions(spark, [day | {"user_id": i % 997} for i in range(20_000)]).write.parquet(f"{scratch}/visit_actions.parquet")
    spark.createDataFrame([(996, "u", "n", 30, "p", "c", "male")], "user_id long, username string, name string, age int, "
                          "professional string, city string, sex string").write.parquet(f"{scratch}/user_profiles.parquet")
    categories.top_categories(spark, scratch)
    assert capsys.readouterr().out.count("2017-10-15") == 10


@pytest.fixture()
def tight_partitions(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_crowded_session_is_split(spark, scratch, tight_partitions):
    rows = [{"date": "2017-10-15", "user_id": i, "session_id": "crawler" if i % 3 else f"s{i}", "page_id": i,
             "action_time": "2017-10-15 00:00:00", "search_keyword": f"word {i * 7919}"} for i in range(30_000)]
    actions(spark, rows).repartition(12).write.parquet(f"{scratch}/visit_actions.parquet")
    assert "skew=true" in final_plan(columns.elapsed_seconds(spark, scratch))


def test_a_user_with_most_sessions_is_split(spark, scratch, tight_partitions):
    rows = [{"date": "2017-10-15", "user_id": 1 if i % 3 else i, "session_id": f"session {i * 7919}", "page_id": 1,
             "click_category_id": i % 5 + 1} for i in range(30_000)]
    actions(spark, rows).repartition(12).write.parquet(f"{scratch}/visit_actions.parquet")
    profiles = [(i, "u", "n", 30, "p", "c", "male") for i in range(30_000)]
    spark.createDataFrame(profiles, "user_id long, username string, name string, age int, professional string, "
                          "city string, sex string").write.parquet(f"{scratch}/user_profiles.parquet")
    assert "skew=true" in final_plan(categories.top_sessions_per_top_category(spark, scratch))


def test_an_interrupted_cohort_write_is_not_read(spark, scratch):
    run = StreamRun(scratch)
    spark.range(0).select(F.lit("x").alias("name")).write.parquet(f"{scratch}/finished_cohorts")  # begun, never finished
    cohort = spark.createDataFrame([(1, 2)], "user_id long, profiles long")
    assert _frozen_cohort(spark, cohort, run).collect() == cohort.collect()
    later = spark.createDataFrame([(9, 9)], "user_id long, profiles long")
    assert _frozen_cohort(spark, later, run).collect() == cohort.collect()
