"""Running turnover per province from the order topic.

``start_province_turnover`` is the long-running service: every batch (1 s by
default) it totals valid orders per province in Spark's checkpointed state,
prints all totals as ``province--->total`` under the batch time and upserts the
formatted totals into the hash ``order:turnover:province``. A second query on the
same source lands bad messages in a quarantine table. Both resume from their
checkpoints after a stop.

The event-time jobs (per second, sliding windows) total per window as well, so
late messages of any age are counted exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.orders import TURNOVER_TYPE
from shoplens.functions.text import format_amount
from shoplens.operators.orders import with_order
from shoplens.sources.sinks import hash_sink, print_report
from shoplens.sources.streams import read_table_stream, read_topics
from shoplens.streaming.runner import StreamRun, await_all, start_running, trigger_options

HASH_NAME = "order:turnover:province"

# What the state holds for a province: the key, the sum, and whether nothing was summed.
PROVINCE_STATE = "province_id int, turnover decimal(28,2), _empty boolean"
QUARANTINE_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                                  T.StructField("offset", T.LongType()),
                                  T.StructField("value", T.StringType())])


def running_totals(messages: DataFrame) -> DataFrame:
    """Streaming sum of valid order prices per province (redelivered orders count again)."""
    orders = with_order(messages).where(F.col("order.valid"))
    return (orders.groupBy(F.col("order.province_id").alias("province_id"))
            .agg(F.sum("order.price").cast(TURNOVER_TYPE).alias("turnover")))


def served_pairs(totals: DataFrame) -> DataFrame:
    """Hash field (province id text) and value (formatted total) of each total."""
    return totals.select(F.col("province_id").cast("string").alias("field"),
                         format_amount(F.col("turnover")).alias("value"))


def report_lines(totals: DataFrame) -> DataFrame:
    """Totals with their ``province--->total`` report line."""
    return totals.select("province_id", "turnover", F.concat(F.col("province_id").cast("string"), F.lit("--->"),
                                                             format_amount(F.col("turnover"))).alias("line"))


def start_province_turnover(messages: DataFrame, run: StreamRun, interval: str | None = "1 second",
                            client_factory=None, hash_name: str = HASH_NAME, report: bool = True,
                            all_keys: bool = True):
    """Start the turnover service and its quarantine; returns the two queries.

    ``messages`` is a stream with the topic message columns (a Kafka source
    or landed files). ``client_factory`` makes hash clients on executors;
    without it nothing is upserted. With ``all_keys`` every total is printed and
    upserted each batch; otherwise only the totals that changed, which suits
    large key sets. ``current_totals`` reads all of them at any time.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch_time = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        if report:
            print_report(report_lines(batch), batch_time)
        if client_factory is not None:
            hash_sink(served_pairs(batch), hash_name, "field", "value", client_factory)

    totals_query = start_running(running_totals(messages), run.checkpoint("totals"), interval,
                                 "complete" if all_keys else "update", publish)
    bad = (with_order(messages).where(~F.col("order.valid"))
           .select("partition", "offset", F.col("value").cast("string").alias("value")))
    quarantine_query = (bad.writeStream.format("parquet").option("path", f"{run.root}/quarantine")
                        .option("checkpointLocation", run.checkpoint("quarantine"))
                        .trigger(**trigger_options(interval)).start())
    return [totals_query, quarantine_query]


def current_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The running turnover of each province as of a run's last batch."""
    return run.totals(spark, "totals", PROVINCE_STATE)


def _consume(spark: SparkSession, root: str, run: StreamRun | None, client_factory=None,
             report: bool = True) -> StreamRun:
    run = run or StreamRun.fresh(spark, "province_turnover")
    messages = read_table_stream(spark, root, "order_messages")
    await_all(start_province_turnover(messages, run, interval=None, client_factory=client_factory,
                                      report=report))
    return run


def province_turnover(spark: SparkSession, root: str, run: StreamRun | None = None,
                      client_factory=None) -> DataFrame:
    """Consume the landed order topic as a stream; return the final totals."""
    run = _consume(spark, root, run, client_factory)
    return current_totals(spark, run)


def turnover_hash(spark: SparkSession, root: str, run: StreamRun | None = None,
                  client_factory=None) -> DataFrame:
    """Consume the landed order topic as a stream; return the served hash contents."""
    run = _consume(spark, root, run, client_factory, report=False)
    return served_pairs(current_totals(spark, run))


def quarantined(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Bad messages landed by a run's quarantine query."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{run.root}/quarantine")


WINDOW_STATE = ("window struct<start:timestamp,end:timestamp>, province_id int, orders bigint, "
                "turnover decimal(28,2), _empty boolean")


def windowed_turnover(spark: SparkSession, root: str, duration: str, slide: str | None = None,
                      run: StreamRun | None = None) -> DataFrame:
    """Orders and exact turnover per event-time window and province, late messages included."""
    run = run or StreamRun.fresh(spark, "windowed_turnover")
    window = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    orders = with_order(read_table_stream(spark, root, "order_messages")).where(F.col("order.valid"))
    totals = (orders.groupBy(window.alias("window"), F.col("order.province_id").alias("province_id"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("order.price").alias("turnover")))
    await_all([start_running(totals, run.checkpoint("windows"))])
    return run.totals(spark, "windows", WINDOW_STATE).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "province_id", "orders", "turnover")


def sliding_window_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Turnover per province in 5-second windows sliding every 3 seconds."""
    return windowed_turnover(spark, root, "5 seconds", "3 seconds")


def turnover_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Orders and turnover per province in each one-second interval of message time."""
    w = windowed_turnover(spark, root, "1 second")
    return w.select(F.col("window_start").alias("second"), "province_id", "orders", "turnover")


def start_turnover_service(spark: SparkSession, servers: str, run: StreamRun, topic: str = "orders",
                           client_factory=None, starting_offsets: str = "latest",
                           interval: str = "1 second", min_partitions: int | None = None,
                           max_offsets_per_trigger: int | None = None):
    """Service: running province turnover from a Kafka order topic, every second."""
    messages = read_topics(spark, servers, topic, starting_offsets, max_offsets_per_trigger, min_partitions)
    return start_province_turnover(messages, run, interval=interval, client_factory=client_factory)


FIRST_STATE = ("order_id string, first struct<timestamp:timestamp,partition:int,offset:bigint,"
               "province_id:int,price:decimal(18,2)>")


def start_deduplicated_turnover(messages: DataFrame, run: StreamRun, interval: str | None = "1 second"):
    """Stream job: the first delivery of each order id, by timestamp, partition and offset.

    The state keeps the least of them, so redeliveries in later batches, late
    or not, are never counted twice.
    """
    orders = with_order(messages).where(F.col("order.valid")).select("timestamp", "partition", "offset", "order.*")
    first = F.min(F.struct("timestamp", "partition", "offset", "province_id", "price"))
    return start_running(orders.groupBy("order_id").agg(first.alias("first")), run.checkpoint("firsts"), interval)


def deduplicated_turnover(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Orders and turnover per province of a deduplicating run, each order id once."""
    first = run.totals(spark, "firsts", FIRST_STATE)
    return (first.groupBy(F.col("first.province_id").alias("province_id"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("first.price").cast(TURNOVER_TYPE).alias("turnover")))
