"""Sources and sinks that need external services: the options they build and
the text they print, checked without a broker or a hash server."""

from __future__ import annotations

import decimal

import pytest

from shoplens.sources.sinks import print_report
from shoplens.sources.streams import message_values, topic_options
from shoplens.streaming.turnover import report_lines


def test_topic_options_start_from_newest_offset_by_default():
    opts = topic_options("broker:9092", ["orders", "text"])
    assert opts["subscribe"] == "orders,text"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert "maxOffsetsPerTrigger" not in opts
    assert topic_options("b", "t", "earliest", 10000)["maxOffsetsPerTrigger"] == "10000"
    assert topic_options("b", "t", min_partitions=2000)["minPartitions"] == "2000"


def test_message_values_drop_the_key(spark):
    msgs = spark.createDataFrame([(b"k", b"a b")], "key binary, value binary")
    assert [tuple(r) for r in message_values(msgs).collect()] == [("a b",)]


def test_report_prints_header_and_lines(spark, capsys):
    totals = spark.createDataFrame([(2, decimal.Decimal("199.50")), (1, decimal.Decimal("1234.50"))],
                                   "province_id int, turnover decimal(28,2)")
    print_report(report_lines(totals), "2017-10-29 00:00:01")
    out = capsys.readouterr().out.splitlines()
    assert out == ["-------------------------------------------", "Time: 2017-10-29 00:00:01",
                   "-------------------------------------------", "1--->1,234.5", "2--->199.5"]


def test_kafka_source_needs_the_connector(spark):
    from shoplens.sources.streams import read_topics
    try:
        read_topics(spark, "localhost:1", "orders")
    except Exception as error:
        assert "kafka" in str(error).lower()
    else:
        pytest.skip("the Kafka connector is on the classpath")


def test_spread_only_when_fewer_splits_than_slots(spark):
    from shoplens.sources.tables import spread
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many


def test_work_dir_reads_the_session_setting(spark):
    from shoplens.session import run_dir, work_dir
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert run_dir(spark, "x") != run_dir(spark, "x")


def test_command_line_lists_and_runs_jobs(spark, capsys, tmp_path):
    from shoplens.__main__ import main
    from tests.conftest import data_dir
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_categories" in listed and "province_turnover" in listed
    out = str(tmp_path / "out")
    assert main(["run", "top_provinces_by_turnover", data_dir("odd"), "--param", "k=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_command_line_starts_each_service(spark, monkeypatch, tmp_path):
    import shoplens.__main__ as command
    started = []
    for module, name in ((command.turnover, "start_turnover_service"), (command.word_counts, "start_topic_word_count"),
                         (command.word_counts, "start_socket_word_count"),
                         (command.word_counts, "start_socket_batch_word_count")):
        monkeypatch.setattr(module, name, lambda *args, _name=name, **options: started.append((_name, args[1:], options)))
    monkeypatch.setattr(command, "build_session", lambda master: type("Session", (), {
        "streams": type("Streams", (), {"awaitAnyTermination": staticmethod(lambda: None)})})())
    folder = str(tmp_path)
    command.main(["serve", "turnover", "broker:9092", folder, "--most-offsets", "500"])
    command.main(["serve", "topic-words", "broker:9092", folder, "--topic", "news"])
    command.main(["serve", "words", "feed:7777", folder])
    command.main(["serve", "batch-words", "feed:7777", folder])
    assert [name for name, _, _ in started] == ["start_turnover_service", "start_topic_word_count", "start_socket_word_count",
                                                "start_socket_batch_word_count"]
    assert started[0][1][0] == "broker:9092" and started[0][2]["max_offsets_per_trigger"] == 500
    assert started[1][1][1] == "news" and started[2][1][:2] == ("feed", 7777)
    assert all(folder in [getattr(x, "root", None) for x in args] for _, args, _ in started)


def test_jobs_read_tables_of_the_catalog(spark):
    from shoplens.plans.categories import table_preview
    spark.range(3).createOrReplaceTempView("own_table")
    try:
        assert table_preview(spark, None, "own_table", show=False).count() == 3
    finally:
        spark.catalog.dropTempView("own_table")
