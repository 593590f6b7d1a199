"""Order topic jobs in batch form: land, quarantine, totals, statistics, lag.

All take the raw topic messages (``key``, ``value``, ``partition``,
``offset``, ``timestamp`` ...) as landed in the ``order_messages`` table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.orders import PRICE_TYPE, TURNOVER_TYPE, encode_order
from shoplens.functions.text import format_amount
from shoplens.functions.times import utc_hour
from shoplens.operators.orders import (bad_messages, first_delivery, partition_lag, turnover,
                                       valid_orders, with_order)
from shoplens.operators.ranking import top_k
from shoplens.session import run_dir
from shoplens.sources.sinks import print_report, write_topic
from shoplens.sources.tables import read_table


def _messages(spark: SparkSession, root: str, spread_rows: bool = True) -> DataFrame:
    return read_table(spark, root, "order_messages", spread_rows=spread_rows)


def decoded_orders(spark: SparkSession, root: str, output: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Land valid orders as a typed table and bad messages in a quarantine table.

    Returns the written order table.
    """
    decoded = with_order(_messages(spark, root))
    base = run_dir(spark, "decoded_orders")
    output = output or f"{base}/orders"
    quarantine = quarantine or f"{base}/quarantine"
    good = decoded.where(F.col("order.valid")).select(
        "partition", "offset", "order.order_id", "order.province_id", "order.price",
        F.col("timestamp").alias("ts"))
    bad = decoded.where(~F.col("order.valid")).drop("order")
    good.write.parquet(output)
    bad.write.parquet(quarantine)
    return spark.read.schema(good.schema).parquet(output)


def order_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded into a valid order."""
    return bad_messages(_messages(spark, root))


def province_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per province: orders, exact turnover, smallest, largest and mean price."""
    orders = valid_orders(_messages(spark, root), keep=[])
    return (orders.groupBy("province_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("price").cast("decimal(28,2)").alias("turnover"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .withColumn("avg_price", (F.col("turnover") / F.col("orders")).cast("double")))


def batch_province_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Exact turnover per province over all valid messages (redeliveries count)."""
    orders = valid_orders(_messages(spark, root), keep=[])
    return turnover(orders, ["province_id"]).select("province_id", "turnover")


def top_provinces_by_turnover(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` provinces with the highest turnover, ties by province id."""
    return top_k(batch_province_turnover(spark, root), k, "province_id", metrics=("turnover",))


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids in two or more valid messages, with distinct (province, price) pairs."""
    orders = valid_orders(_messages(spark, root), keep=[])
    per_value = orders.groupBy("order_id", "province_id", "price").agg(F.count(F.lit(1)).alias("n"))
    per_id = (per_value.groupBy("order_id")
              .agg(F.sum("n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("values")))
    return per_id.where(F.col("messages") >= 2)


def province_turnover_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Orders and turnover per province, each order id counted once."""
    kept = first_delivery(valid_orders(_messages(spark, root)))
    return turnover(kept, ["province_id"])


def late_order_messages(spark: SparkSession, root: str, threshold_seconds: int = 60) -> DataFrame:
    """Messages whose timestamp lags more than ``threshold_seconds`` behind earlier ones."""
    # The lag is computed after a shuffle by (partition, block) anyway, so the
    # input is not spread first.
    lagged = partition_lag(_messages(spark, root, spread_rows=False))
    return lagged.where(F.col("lag_seconds") > threshold_seconds)


def order_price_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per province.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    province holding a large share of orders is summarised on the map side.
    Its rank error is at most 1/``accuracy`` of the group size.
    """
    orders = valid_orders(_messages(spark, root), keep=[])
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("province_id").agg(q.alias("q"))
            .select("province_id", *[F.get("q", i).cast(PRICE_TYPE).alias(n)
                                     for i, n in enumerate(["p50", "p90", "p99"])]))


def turnover_lines(totals: DataFrame) -> DataFrame:
    """``province--->total`` report lines for per-province totals."""
    return totals.select("province_id", F.concat(F.col("province_id").cast("string"), F.lit("--->"),
                                                 format_amount(F.col("turnover"))).alias("line"))


def turnover_report(spark: SparkSession, root: str, batch_time: str | None = None) -> DataFrame:
    """Report lines of the running totals, printed under a batch-time header."""
    lines = turnover_lines(batch_province_turnover(spark, root))
    print_report(lines, batch_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    return lines


def order_messages_out(orders: DataFrame) -> DataFrame:
    """``(key, value)`` messages: the order id and the order's JSON."""
    return orders.select(F.col("order_id").alias("key"),
                         encode_order(F.col("order_id"), F.col("province_id"), F.col("price"))
                         .alias("value"))


def publish_orders(spark: SparkSession, root: str, servers: str | None = None,
                   topic: str = "orders", output: str | None = None) -> DataFrame:
    """Publish each valid order as a JSON message keyed by order id.

    With ``servers`` the messages go to the Kafka topic; otherwise they are
    written to a Parquet folder (``output``) in the same key/value layout.
    Returns the messages written.
    """
    messages = order_messages_out(valid_orders(_messages(spark, root), keep=[]))
    if servers:
        write_topic(messages, servers, topic)
        return messages
    output = output or run_dir(spark, "published_orders")
    messages.write.parquet(output)
    return spark.read.schema(messages.schema).parquet(output)


def per_batch_turnover_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of every one-second batch: all provinces' totals so far, as the running job prints them.

    Messages belong to the second of their timestamp. Prices are totalled per
    second and province first, so the running sums and the repeated lines of
    provinces without new orders are made from those few rows.
    """
    orders = valid_orders(read_table(spark, root, "order_messages"), ["timestamp"])
    sums = (orders.groupBy(F.date_trunc("second", "timestamp").alias("batch_time"), "province_id")
            .agg(F.sum("price").alias("added")))
    seconds = (sums.select("batch_time").distinct()
               .withColumn("batch", F.row_number().over(Window.orderBy("batch_time")).cast("long")))
    last = seconds.agg(F.max("batch").alias("last")).first()["last"] or 0
    history = Window.partitionBy("province_id").orderBy("batch")
    totals = (sums.join(seconds, "batch_time")
              .select("province_id", "batch", F.sum("added").over(history).cast(TURNOVER_TYPE).alias("turnover"),
                      F.lead("batch", 1, last + 1).over(history).alias("next"))
              .select("province_id", "turnover", F.explode(F.sequence("batch", F.col("next") - 1)).alias("batch")))
    line = F.concat(F.col("province_id").cast("string"), F.lit("--->"), format_amount(F.col("turnover")))
    return totals.join(seconds, "batch").select("batch_time", "province_id", "turnover", line.alias("line"))


def turnover_spikes(spark: SparkSession, root: str, hours: int = 24, deviations: float = 3.0) -> DataFrame:
    """Hours in which a province's turnover exceeds the mean of the ``hours`` before by ``deviations`` deviations.

    Only an hour with orders can stand out, so hours without any are never made
    up as rows: those missing from a window count as zeros in its mean and
    deviation. An hour is judged if the whole window lies within the log.
    """
    sums = turnover(valid_orders(_messages(spark, root), ["timestamp"]).select(
        "province_id", "price", utc_hour(F.col("timestamp")).alias("hour")), ["province_id", "hour"])
    number = F.floor(F.unix_seconds("hour") / 3600)
    before = Window.partitionBy("province_id").orderBy(number).rangeBetween(-hours, -1)
    seen = sums.withColumn("seen", F.collect_list(F.col("turnover").cast("double")).over(before))
    total = F.aggregate("seen", F.lit(0.0), lambda acc, x: acc + x)
    mean = seen.withColumn("mean_before", total / hours)
    squares = F.aggregate("seen", F.lit(0.0), lambda acc, x: acc + F.pow(x - F.col("mean_before"), F.lit(2)))
    zeros = (hours - F.size("seen")) * F.pow("mean_before", F.lit(2))
    judged = mean.withColumn("sd_before", F.sqrt((squares + zeros) / hours))
    first = sums.agg(F.min("hour")).scalar()
    return (judged.where((F.unix_seconds("hour") >= F.unix_seconds(first) + hours * 3600)
                         & (F.col("turnover").cast("double") > F.col("mean_before") + deviations * F.col("sd_before")))
            .select("province_id", "hour", "turnover", "mean_before", "sd_before"))
