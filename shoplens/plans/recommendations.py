"""What to offer users: similar products, products to order next, and orders never paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.times import parse_time
from shoplens.operators.baskets import similar_items
from shoplens.operators.events import ORDER, PAY, PRODUCT_COLUMNS, action_events, listed_items
from shoplens.sources.tables import read_table


def ordered_products(actions: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` of everything known users ordered."""
    known = actions.where(F.col("user_id").isNotNull())
    return listed_items(known, "order_product_ids", ["user_id"], "product_id").distinct()


def similar_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per product the ``k`` products most often ordered by the same users.

    Similarity is the share of users who ordered both among those who ordered
    either; two users in common are the least.
    """
    baskets = ordered_products(read_table(spark, root, "visit_actions")).select(
        F.col("user_id").alias("basket"), F.col("product_id").alias("item"))
    return similar_items(baskets, k).select(
        F.col("item").alias("product_id"), "rank", F.col("similar").alias("similar_id"),
        F.col("together").alias("common_users"), "similarity")


def product_recommendations(spark: SparkSession, root: str, until: str = "2017-10-21", k: int = 10) -> DataFrame:
    """Per user who has ordered by ``until``, ``k`` popular products that the user has not ordered yet.

    Products are numbered by how many users ordered them. The first ``k``
    numbers missing among a user's m products lie within the first m + ``k``,
    so only these are looked at: the work grows with the orders, not with users
    times products.
    """
    actions = read_table(spark, root, "visit_actions").where(F.col("date") <= until)
    ordered = ordered_products(actions)
    popular = (ordered.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.desc("users"), "product_id"))))
    taken = ordered.join(popular, "product_id").select("user_id", "place")
    sizes = ordered.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("products"))
    open_places = sizes.select("user_id", F.explode(F.sequence(F.lit(1), F.col("products") + k)).alias("place"))
    fresh = open_places.join(taken, ["user_id", "place"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("place")
    first = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # Places after the last product fall away here; they are the last ranks of their users.
    return first.join(popular, "place").select("user_id", "rank", "product_id")


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products that a user ordered and did not pay for at the time of the last order or later.

    Orders and payments reduce to their latest times per user and product, so
    neither is ever joined to the other.
    """
    actions = read_table(spark, root, "visit_actions").where(F.col("user_id").isNotNull())
    timed = actions.withColumn("time", parse_time(F.col("action_time"))).where(F.col("time").isNotNull())
    unclicked = timed.withColumn("click_product_id", F.lit(None).cast("bigint"))
    events = action_events(unclicked, ["user_id", "time"], PRODUCT_COLUMNS)
    latest = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("time")))
    return (events.groupBy("user_id", F.col("item_id").alias("product_id"))
            .agg(latest(ORDER).alias("last_ordered"), latest(PAY).alias("last_paid"))
            .where(F.col("last_ordered").isNotNull()
                   & (F.col("last_paid").isNull() | (F.col("last_paid") < F.col("last_ordered"))))
            .select("user_id", "product_id", "last_ordered"))
