"""Activity reports over the action log: users per day, sessions, pages, hours,
keywords, late and orphan rows, and profile duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import normalized_keyword
from shoplens.functions.times import HOUR_FORMAT, parse_time
from shoplens.operators.sessions import (banded_histogram, consecutive_pairs, has_list, is_click,
                                        session_stats)
from shoplens.operators.profile import column_profile
from shoplens.operators.ranking import top_k
from shoplens.sources.tables import read_table

STEP_BANDS = [("1-3", 1, 3), ("4-6", 4, 6), ("7-9", 7, 9), ("10-30", 10, 30),
              ("31-60", 31, 60), ("61+", 61, None)]
DURATION_BANDS = [("0", 0, 0), ("1-3", 1, 3), ("4-6", 4, 6), ("7-9", 7, 9), ("10-30", 10, 30),
                  ("31-60", 31, 60), ("61-180", 61, 180), ("181-600", 181, 600),
                  ("601-1800", 601, 1800), ("1801+", 1801, None)]


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_actions")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per log date: distinct non-NULL users and all action rows."""
    return (_actions(spark, root).groupBy("date")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions")))


def approx_distinct(column: str, lg_k: int = 14):
    """Distinct non-NULL values estimated with a mergeable HLL sketch.

    2^14 buckets give a relative standard error of about 0.8%, so estimates
    stay within 5% of the exact count; the sketch is merged across tasks, so
    a group holding a large share of rows is summarised on the map side.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def daily_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per log date, distinct users estimated with an HLL sketch."""
    return _actions(spark, root).groupBy("date").agg(approx_distinct("user_id").alias("users"))


def category_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per clicked category, distinct clicking users estimated with an HLL sketch."""
    clicks = _actions(spark, root).where(F.col("user_id").isNotNull() & is_click())
    return (clicks.groupBy(F.col("click_category_id").alias("category_id"))
            .agg(approx_distinct("user_id").alias("users")))


def first_seen_users(spark: SparkSession, root: str) -> DataFrame:
    """Per log date: active users, and those whose first date in the log it is.

    The log is first reduced to distinct (user, date) pairs; a user's first
    date is then a window over at most one row per date of that user, so a
    heavy user costs no more than a light one.
    """
    pairs = (_actions(spark, root).where(F.col("user_id").isNotNull())
             .select("user_id", "date").distinct())
    first = F.min("date").over(Window.partitionBy("user_id"))
    flagged = pairs.withColumn("is_new", F.col("date") == first)
    return (flagged.groupBy("date")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("is_new").alias("new_users")))


def orphan_actions(spark: SparkSession, root: str) -> DataFrame:
    """Per log date: rows with a NULL user and rows whose user has no profile.

    Rows are first counted per (date, user) so the join to the profile ids
    moves one row per pair, not one per action.
    """
    per_user = _actions(spark, root).groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = (read_table(spark, root, "user_profiles").where(F.col("user_id").isNotNull())
             .select("user_id").distinct().withColumn("known", F.lit(True)))
    joined = per_user.join(known, "user_id", "left")
    return (joined.groupBy("date")
            .agg(F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).cast("bigint")
                 .alias("null_user"),
                 F.sum(F.when(F.col("user_id").isNotNull() & F.col("known").isNull(), F.col("n"))
                       .otherwise(0)).cast("bigint").alias("unknown_user")))


def late_actions(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under a log date other than the date of their parsed action time."""
    action_date = F.to_date(parse_time(F.col("action_time")))
    rows = _actions(spark, root).select("date", action_date.alias("action_date"))
    late = rows.where(F.col("action_date").isNotNull()
                      & (F.col("date") != F.date_format("action_date", "yyyy-MM-dd")))
    return late.groupBy("date", "action_date").agg(F.count(F.lit(1)).alias("rows"))


def hourly_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of parsed action time: actions, clicks, orders and payments."""
    t = parse_time(F.col("action_time"))
    rows = _actions(spark, root).select(
        F.date_format(t, HOUR_FORMAT).alias("hour"), is_click().alias("c"),
        has_list("order_category_ids").alias("o"), has_list("pay_category_ids").alias("p"))
    return (rows.where(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_if("c").alias("clicks"),
                 F.count_if("o").alias("orders"), F.count_if("p").alias("pays")))


def page_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: action rows and distinct sessions."""
    return (_actions(spark, root).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions")))


def top_users_by_actions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most action rows, ties by user id."""
    counts = (_actions(spark, root).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("actions")))
    return top_k(counts, k, "user_id", metrics=("actions",))


def search_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per keyword with case, padding, inner spacing and Unicode form ignored.

    Raw keywords are counted first (a partial aggregate in the JVM); only the
    distinct raw keywords then pass through Unicode normalisation, which is
    the one step that runs in Python, before counts are merged per keyword.
    """
    raw = (_actions(spark, root).where(F.col("search_keyword").isNotNull())
           .groupBy("search_keyword").agg(F.count(F.lit(1)).alias("n")))
    kw = raw.select(normalized_keyword(F.col("search_keyword")).alias("keyword"), "n")
    kept = kw.where(F.col("keyword").isNotNull() & ~F.col("keyword").isin("", "null"))
    return kept.groupBy("keyword").agg(F.sum("n").cast("bigint").alias("searches"))


def duplicate_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users with two or more profile rows: rows, and distinct versions among them."""
    users = read_table(spark, root, "user_profiles")
    versions = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("n"))
    per_user = (versions.groupBy("user_id")
                .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")))
    return per_user.where(F.col("rows") >= 2)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per session."""
    return session_stats(_actions(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per log date: sessions, and those that clicked, ordered and paid that date."""
    per_session = (_actions(spark, root).groupBy("date", "session_id")
                   .agg(F.max(is_click().cast("int")).alias("c"),
                        F.max(has_list("order_category_ids").cast("int")).alias("o"),
                        F.max(has_list("pay_category_ids").cast("int")).alias("p")))
    return (per_session.groupBy("date")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("c").cast("bigint").alias("clicked"),
                 F.sum("o").cast("bigint").alias("ordered"), F.sum("p").cast("bigint").alias("paid")))


def session_step_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per band of actions per session, with their share of all sessions."""
    steps = _actions(spark, root).groupBy("session_id").agg(F.count(F.lit(1)).alias("steps"))
    return banded_histogram(spark, steps, "steps", STEP_BANDS)


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per visit-length band, share of sessions with a known length."""
    t = parse_time(F.col("action_time"))
    spans = (_actions(spark, root).groupBy("session_id")
             .agg(F.timestamp_diff("SECOND", F.min(t), F.max(t)).alias("seconds"))
             .where(F.col("seconds").isNotNull()))
    return banded_histogram(spark, spans, "seconds", DURATION_BANDS)


def page_jump_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per page pair A -> B: how often a session's next action after A was on B.

    Actions are ordered by parsed action time (then page) within a session;
    rows whose time does not parse are left out. ``rate`` is the jumps from A
    to B over all views of A.
    """
    actions = _actions(spark, root).select(
        "session_id", "page_id", parse_time(F.col("action_time")).alias("t")).where(F.col("t").isNotNull())
    pairs = consecutive_pairs(actions, "session_id", "t", "page_id", "page_id")
    jumps = (pairs.groupBy(F.col("prev_value").alias("from_page"), F.col("page_id").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("jumps")))
    views = actions.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("from_views"))
    return (jumps.join(views, "from_page")
            .select("from_page", "to_page", "jumps", "from_views",
                    (F.col("jumps") / F.col("from_views")).cast("double").alias("rate")))


def action_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """What every column of the action log holds: rows, NULLs, blanks, distinct values, least and greatest."""
    return column_profile(_actions(spark, root))
