"""Expanding action rows into click, order and payment events and counting them.

A row gives a click for its clicked id unless NULL or 0, an order for each id
of its ordered-id list and a payment for each id of its paid-id list (tokens
trimmed, empty ones skipped, repeats kept, a non-integer failing the job). All
three kinds come out of one expansion, so the table is scanned once however
many kinds are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import INTEGER_TEXT, integer_id

CLICK, ORDER, PAY = 0, 1, 2

CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
PRODUCT_COLUMNS = ("click_product_id", "order_product_ids", "pay_product_ids")


def action_events(actions: DataFrame, keep: list[str], columns=CATEGORY_COLUMNS, strict: bool = True) -> DataFrame:
    """One row per event: the ``keep`` columns plus ``item_id`` and ``kind``.

    A token that is not an integer fails the job; unless ``strict``, it gives a
    NULL id and is kept as ``bad_token``, for the caller to judge.

    Each action first becomes three rows (clicked id as text, ordered-id list,
    paid-id list; the position is the kind), each of which is split at commas
    and exploded. Both steps are plain generators, so the whole expansion,
    trimming and integer check run inside one generated JVM stage.
    """
    click, orders, pays = (F.col(c) for c in columns)
    clicked = F.when(click.isNotNull() & (click != 0), click.cast("string"))
    lists = actions.select(*keep, F.posexplode(F.array(clicked, orders.cast("string"), pays.cast("string")))
                           .alias("kind", "ids"))
    pieces = lists.select(*keep, "kind", F.explode(F.split("ids", ",")).alias("piece"))
    tokens = pieces.select(*keep, "kind", F.trim("piece").alias("token")).where(F.col("token") != "")
    kind = F.col("kind").cast("int").alias("kind")
    if strict:
        return tokens.select(*keep, integer_id(F.col("token")).alias("item_id"), kind)
    item = F.when(F.col("token").rlike(INTEGER_TEXT), F.col("token").try_cast("bigint"))
    return (tokens.select(*keep, "token", item.alias("item_id"), kind)
            .select(*keep, "item_id", "kind", F.when(F.col("item_id").isNull(), F.col("token")).alias("bad_token")))


def listed_items(actions: DataFrame, column: str, keep: list[str], id_name: str = "item_id") -> DataFrame:
    """One row per id of the comma-separated ``column``: the ``keep`` columns plus ``id_name``."""
    pieces = actions.select(*keep, F.explode(F.split(column, ",")).alias("piece"))
    tokens = pieces.select(*keep, F.trim("piece").alias("token")).where(F.col("token") != "")
    return tokens.select(*keep, integer_id(F.col("token")).alias(id_name))


def count_events(events: DataFrame, keys: list[str], weight: Column | None = None,
                 id_name: str = "item_id") -> DataFrame:
    """Clicks, orders and payments per ``keys + [item_id]``, optionally weighted.

    Counts are algebraic, so Spark aggregates partially before the shuffle and
    a hot key costs no more than a cold one.
    """
    w = weight if weight is not None else F.lit(1).cast("bigint")
    def total(kind: int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, w).otherwise(F.lit(0).cast("bigint"))).cast("bigint")
    return (events.groupBy(*keys, "item_id")
            .agg(total(CLICK).alias("click_count"), total(ORDER).alias("order_count"),
                 total(PAY).alias("pay_count"))
            .withColumnRenamed("item_id", id_name))


def weighted_counts(per_user: DataFrame, multiplicity: DataFrame, keys: list[str],
                    id_name: str) -> DataFrame:
    """Join per-user counts to profile multiplicities and total them per ``keys + id``.

    ``per_user`` holds counts per ``(user_id, *keys, id)``; it is already
    aggregated, so a user with a huge share of the raw rows contributes at most
    one row per id here and the join by user cannot be skewed by it.
    """
    joined = per_user.join(multiplicity, "user_id", "inner")
    if "bad_token" in per_user.columns:
        joined = joined.withColumn(id_name, F.when(F.col("bad_token").isNull(), F.col(id_name))
                                   .otherwise(integer_id(F.col("bad_token"))))
    p = F.col("profiles")
    return (joined.groupBy(*keys, id_name)
            .agg(F.sum(F.col("click_count") * p).cast("bigint").alias("click_count"),
                 F.sum(F.col("order_count") * p).cast("bigint").alias("order_count"),
                 F.sum(F.col("pay_count") * p).cast("bigint").alias("pay_count")))


def cohort_item_counts(actions: DataFrame, multiplicity: DataFrame, keys: list[str] | None = None,
                       columns=CATEGORY_COLUMNS, id_name: str = "category_id") -> DataFrame:
    """Event counts per ``keys + id`` over actions joined to profile multiplicities.

    Events are first totalled per user (a map-side partial aggregate, then one
    shuffle of the partial counts), so no raw action row is shuffled. A bad id
    only fails the job if its user is in the join.
    """
    keys = list(keys or [])
    users = actions.where(F.col("user_id").isNotNull())
    events = action_events(users, ["user_id", *keys], columns, strict=False)
    per_user = count_events(events, ["user_id", *keys, "bad_token"], id_name=id_name)
    return weighted_counts(per_user, multiplicity, keys, id_name)


def clicks(actions: DataFrame, column: str = "click_category_id") -> DataFrame:
    """Actions that are real clicks: the clicked id is neither NULL nor 0."""
    return actions.where(F.col(column).isNotNull() & (F.col(column) != 0))


def kind_counts(actions: DataFrame, kind: int, columns=CATEGORY_COLUMNS,
                id_name: str = "category_id") -> DataFrame:
    """``(id, count)`` of one event kind (CLICK, ORDER or PAY) over the actions."""
    events = action_events(actions, [], columns).where(F.col("kind") == kind)
    return events.groupBy(F.col("item_id").alias(id_name)).agg(F.count(F.lit(1)).alias("count"))


def touched_items(actions: DataFrame, columns=CATEGORY_COLUMNS, id_name: str = "category_id") -> DataFrame:
    """Distinct ids that were clicked, ordered or paid for."""
    return action_events(actions, [], columns).select(F.col("item_id").alias(id_name)).distinct()
