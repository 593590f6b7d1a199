"""What is known of each user: portraits, retention, segments and likely buyers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.clusters import clustered
from shoplens.operators.sessions import has_list, is_click
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def _known_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_actions").where(F.col("user_id").isNotNull())


def user_activity(actions: DataFrame) -> DataFrame:
    """Per user: sessions, active_days, last_date, clicks, orders and pays.

    Rows are first totalled per user, session and date, so that counting the
    distinct ones moves a row for each of these and not for each action.
    """
    visits = (actions.groupBy("user_id", "session_id", "date")
              .agg(F.count_if(is_click()).alias("clicks"), F.count_if(has_list("order_category_ids")).alias("orders"),
                   F.count_if(has_list("pay_category_ids")).alias("pays")))
    return (visits.groupBy("user_id")
            .agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct("date").alias("active_days"),
                 F.max("date").alias("last_date"), *[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")]))


def favourite_categories(actions: DataFrame) -> DataFrame:
    """``(user_id, favourite_category)``: the category with most clicks, ties to the smallest id."""
    counts = (actions.where(is_click()).groupBy("user_id", "click_category_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    best = F.max_by("click_category_id", F.struct("clicks", -F.col("click_category_id")))
    return counts.groupBy("user_id").agg(best.alias("favourite_category"))


def agreed(column: str):
    """The one non-NULL value of a group; NULL if there is none or several differ."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def user_portraits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one row per profiled user with its age, city and behaviour over the whole log.

    All three inputs are totalled per user before they are joined, so repeated
    profiles never multiply actions. Returns the written table.
    """
    actions = _known_users(spark, root)
    users = read_table(spark, root, "user_profiles").groupBy("user_id").agg(agreed("age"), agreed("city"))
    joined = (users.join(user_activity(actions), "user_id", "left")
              .join(favourite_categories(actions), "user_id", "left"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    portraits = joined.select("user_id", "age", "city", count("sessions"), count("active_days"), "last_date",
                              count("clicks"), count("orders"), count("pays"), "favourite_category")
    output = output or run_dir(spark, "user_portraits")
    portraits.write.parquet(output)
    return spark.read.schema(portraits.schema).parquet(output)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first date and number of days later: how many of the users first seen then came back.

    The log is reduced to distinct users and dates; a user's first date is a
    window over at most one row per date. The result has one row per pair of dates.
    """
    dates = (_known_users(spark, root).select("user_id", F.try_to_date("date", "yyyy-MM-dd").alias("day"))
             .where(F.col("day").isNotNull()).distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    later = dates.select(first.alias("first_date"), F.date_diff("day", first).alias("days_later"))
    counts = later.groupBy("first_date", "days_later").agg(F.count(F.lit(1)).alias("returned"))
    # On the first date itself every new user is there.
    new = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_date"))
    return (counts.withColumn("new_users", new)
            .select("first_date", "days_later", "new_users", "returned",
                    (F.col("returned") / F.col("new_users")).alias("rate")))


def user_segments(spark: SparkSession, root: str, segments: int = 5) -> DataFrame:
    """Group all users of the log into segments of similar behaviour.

    Users are compared by the logarithms of their sessions, clicks, orders and
    payments; those with equal counts are one weighted point.
    """
    activity = (_known_users(spark, root).groupBy("user_id", "session_id")
                .agg(F.count_if(is_click()).alias("clicks"), F.count_if(has_list("order_category_ids")).alias("orders"),
                     F.count_if(has_list("pay_category_ids")).alias("pays"))
                .groupBy("user_id").agg(F.count("session_id").alias("sessions"),
                                        *[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")]))
    points = activity.select("user_id", *[F.log1p(c).alias(c) for c in ("sessions", "clicks", "orders", "pays")])
    return (clustered(points, ["sessions", "clicks", "orders", "pays"], segments)
            .select("user_id", F.col("cluster").alias("segment")))


BUYER_FEATURES = ["sessions", "active_days", "clicks", "orders", "pays", "idle_days"]


def buyer_features(actions: DataFrame, until: str) -> DataFrame:
    """Per user with a row up to ``until``: logarithms of its activity and of the days since its last."""
    seen = user_activity(actions.where(F.col("date") <= until))
    idle = F.date_diff(F.lit(until).cast("date"), F.to_date("last_date"))
    features = seen.withColumn("idle_days", idle).select("user_id", *[F.log1p(c).alias(c) for c in BUYER_FEATURES])
    return VectorAssembler(inputCols=BUYER_FEATURES, outputCol="features").transform(features)


def likely_buyers(spark: SparkSession, root: str, until: str = "2017-10-21", days: int = 7) -> DataFrame:
    """Per user seen by ``until`` the chance of an order within the ``days`` after it.

    A logistic regression learns from the ``days`` before ``until``: who had
    ordered in them, given the behaviour up to their beginning. It is then
    applied to the behaviour up to ``until``.
    """
    actions = _known_users(spark, root).where(F.col("date") <= until)
    learned = str(date.fromisoformat(until) - timedelta(days))
    buyers = (actions.where((F.col("date") > learned) & has_list("order_category_ids"))
              .select("user_id", F.lit(1.0).alias("label")).distinct())
    examples = (buyer_features(actions, learned).join(buyers, "user_id", "left")
                .select("features", F.coalesce("label", F.lit(0.0)).alias("label")))
    scored = buyer_features(actions, until)
    if examples.select("label").distinct().count() < 2:  # nothing to tell apart: everyone gets the same chance
        share = examples.agg(F.avg("label")).first()[0] or 0.0
        return scored.select("user_id", F.lit(float(share)).alias("chance"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    return model.transform(scored).select("user_id", F.get(vector_to_array("probability"), 1).alias("chance"))
