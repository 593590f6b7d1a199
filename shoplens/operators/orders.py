"""Order messages: decode, split good from bad, total and deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.orders import TURNOVER_TYPE, order_fields, parse_message


def with_order(messages: DataFrame) -> DataFrame:
    """Messages plus a decoded ``order`` struct (valid, order_id, province_id, price).

    The JSON is parsed in a projection and its fields are read by a
    generator (``inline`` of a one-element array) above it. Catalyst neither
    merges a projection into a generator nor pushes later filters below one,
    so each message is parsed once however many fields and filters read it.
    """
    # An extra field may repeat a key without making the order bad.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = [F.col(c) for c in messages.columns]
    text = F.col("value").cast("string")
    parsed = messages.select(*cols, text.alias("_text"), parse_message(text).alias("_json"))
    order = order_fields(F.col("_text"), F.col("_json")).alias("order")
    return parsed.select(*cols, F.inline(F.array(F.struct(order))))


def valid_orders(messages: DataFrame, keep: list[str] | None = None, on_bad: str = "drop") -> DataFrame:
    """Valid messages as ``keep`` columns plus order_id, province_id and price.

    ``on_bad="drop"`` leaves bad messages out (see ``bad_messages`` to land
    them); ``on_bad="fail"`` fails the job at the first bad message instead.
    """
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    decoded = with_order(messages)
    if on_bad == "fail":
        check = F.when(~F.col("order.valid"), F.raise_error(
            F.concat(F.lit("bad order message: "), F.col("value").cast("string"))))
        decoded = decoded.withColumn("_check", check).where(F.col("_check").isNull())
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'fail'")
    return (decoded.where(F.col("order.valid"))
            .select(*keep, "order.order_id", "order.province_id", "order.price"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode into a valid order, value as UTF-8 text."""
    decoded = with_order(messages)
    return (decoded.where(~F.col("order.valid"))
            .select("partition", "offset", F.col("value").cast("string").alias("value")))


def turnover(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Order count and exact turnover (DECIMAL(28,2)) per ``keys``."""
    return (orders.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("price").cast(TURNOVER_TYPE).alias("turnover")))


def first_delivery(orders: DataFrame) -> DataFrame:
    """One message per order id: earliest timestamp, then partition, then offset.

    ``min`` over a (timestamp, partition, offset, ...) struct is an algebraic
    aggregate, so redelivered copies collapse on the map side and a hot order
    id cannot skew a task.
    """
    pick = F.min(F.struct("timestamp", "partition", "offset", "province_id", "price"))
    return (orders.groupBy("order_id").agg(pick.alias("m"))
            .select("order_id", "m.timestamp", "m.partition", "m.offset", "m.province_id", "m.price"))


def partition_lag(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per message, greatest timestamp of earlier offsets in its partition minus its own.

    A plain running max over each topic partition would run one task per
    topic partition over its whole history. Instead offsets are cut into
    blocks of ``block_size``: the running max inside a block is a bounded
    window, block maxima are combined with a window over the (much smaller)
    block table, and the two are joined on (partition, block).
    """
    m = messages.select("partition", "offset", "timestamp",
                        F.floor(F.col("offset") / block_size).alias("block"))
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = m.withColumn("local_max", F.max("timestamp").over(in_block))
    blocks = m.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("partition", "block", F.max("block_max").over(before).alias("prior_max"))
    joined = local.join(prefix, ["partition", "block"], "left")
    greatest = F.greatest(F.col("local_max"), F.col("prior_max"))
    lag = F.floor((F.unix_micros(greatest) - F.unix_micros(F.col("timestamp"))) / 1_000_000)
    return joined.select("partition", "offset", "timestamp", lag.cast("bigint").alias("lag_seconds"))
