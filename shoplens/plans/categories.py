"""Category and product rankings over the action log.

The flagship job ranks product categories for a cohort (log dates in a range,
users in an age band) by clicks, then orders, then payments. The variants rank
per day, per city, per age band, rank products, or report conversion rates
and co-ordered pairs over the whole log.

Plan shape (category_metrics): scan the action columns with the date filter
pushed into Parquet -> expand events with two generators -> partial aggregate
per (user, category) -> shuffle partial counts -> join to one row per user with
its number of matching profiles (broadcast when the profile side is small,
sort-merge otherwise) -> weighted aggregate per category (tiny shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ids import id_list
from shoplens.functions.records import pack_fields
from shoplens.operators.cohort import cohort_actions, in_date_range, profile_multiplicity
from shoplens.operators.events import (PRODUCT_COLUMNS, action_events, cohort_item_counts,
                                       count_events, weighted_counts)
from shoplens.operators.ranking import rank_all, top_k, top_k_per_group
from shoplens.operators.skew import splittable
from shoplens.session import run_dir
from shoplens.sources.tables import ACTION_COLUMNS, catalog_table, preview, read_table, register_tables

COHORT_START, COHORT_END = "2017-10-15", "2017-10-18"
MIN_AGE, MAX_AGE = 20, 40


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "visit_actions"), read_table(spark, root, "user_profiles")


def cohort_category_counts(actions: DataFrame, users: DataFrame, start: str = COHORT_START,
                           end: str = COHORT_END, min_age: int = MIN_AGE, max_age: int = MAX_AGE,
                           columns=None, id_name: str = "category_id") -> DataFrame:
    """Clicks, orders and payments per category (or product) for the cohort."""
    kept = in_date_range(actions, start, end)
    mult = profile_multiplicity(users, min_age, max_age)
    kwargs = {"columns": columns} if columns else {}
    return cohort_item_counts(kept, mult, id_name=id_name, **kwargs)


def category_metrics(spark: SparkSession, root: str, start: str = COHORT_START,
                     end: str = COHORT_END, min_age: int = MIN_AGE,
                     max_age: int = MAX_AGE) -> DataFrame:
    """Every category of the cohort with its click, order and payment counts."""
    actions, users = _tables(spark, root)
    return cohort_category_counts(actions, users, start, end, min_age, max_age)


def ranked_categories(spark: SparkSession, root: str, **params) -> DataFrame:
    """All cohort categories with their rank (clicks, orders, payments desc; id asc)."""
    return rank_all(category_metrics(spark, root, **params), "category_id")


def top_categories(spark: SparkSession, root: str | None, start: str = COHORT_START,
                   end: str = COHORT_END, min_age: int = MIN_AGE, max_age: int = MAX_AGE,
                   k: int = 10, preview_rows: int = 10) -> DataFrame:
    """The ``k`` leading categories of the cohort.

    Both tables are read from the session catalog by name with named columns
    (they are registered as views over ``root`` first, if one is given). ``preview_rows`` of
    the kept action rows are printed as a check of the join (0 skips it).
    They come from the whole date range: as many active users of the cohort
    are found first, and then their rows are read with a pushed filter, so the
    log's rows are not shuffled for it.
    """
    register_tables(spark, root, ["visit_actions", "user_profiles"])
    actions = catalog_table(spark, "visit_actions", ACTION_COLUMNS)
    users = catalog_table(spark, "user_profiles", ["user_id", "age"])
    if preview_rows:
        active = in_date_range(actions, start, end).select("user_id").distinct()
        found = active.join(profile_multiplicity(users, min_age, max_age), "user_id").limit(preview_rows).collect()
        theirs = actions.where(F.col("user_id").isin([row["user_id"] for row in found]))
        cohort_actions(theirs, users, start, end, min_age, max_age).show(preview_rows, truncate=False)
    counts = cohort_category_counts(actions, users, start, end, min_age, max_age)
    return top_k(counts, k, "category_id")


def top_products(spark: SparkSession, root: str, start: str = COHORT_START,
                 end: str = COHORT_END, min_age: int = MIN_AGE, max_age: int = MAX_AGE,
                 k: int = 10) -> DataFrame:
    """The ``k`` leading products of the cohort, by the same rule as categories."""
    actions, users = _tables(spark, root)
    counts = cohort_category_counts(actions, users, start, end, min_age, max_age,
                                    columns=PRODUCT_COLUMNS, id_name="product_id")
    return top_k(counts, k, "product_id")


def top_categories_per_day(spark: SparkSession, root: str, min_age: int = MIN_AGE,
                           max_age: int = MAX_AGE, k: int = 10) -> DataFrame:
    """Per log date, the ``k`` leading categories of users in the age band."""
    actions, users = _tables(spark, root)
    counts = cohort_item_counts(actions, profile_multiplicity(users, min_age, max_age),
                                keys=["date"], id_name="category_id")
    return top_k_per_group(counts, ["date"], k, "category_id")


def top_categories_per_city(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per city, the ``k`` leading categories over the whole log, every user."""
    actions = read_table(spark, root, "visit_actions").where(F.col("city_id").isNotNull())
    counts = count_events(action_events(actions, ["city_id"]), ["city_id"], id_name="category_id")
    return top_k_per_group(counts, ["city_id"], k, "category_id")


def top_categories_per_age_band(spark: SparkSession, root: str, k: int = 5,
                                band_width: int = 10) -> DataFrame:
    """Per ten-year age band, the ``k`` leading categories over the whole log.

    A user whose profiles fall in several bands counts in each; NULL or 0 age
    is no band.
    """
    actions, users = _tables(spark, root)
    bands = (users.where(F.col("user_id").isNotNull() & F.col("age").isNotNull()
                         & (F.col("age") != 0))
             .withColumn("age_band", (F.floor(F.col("age") / band_width) * band_width).cast("int"))
             .groupBy("user_id", "age_band").agg(F.count(F.lit(1)).alias("profiles")))
    known = actions.where(F.col("user_id").isNotNull())
    per_user = count_events(action_events(known, ["user_id"]), ["user_id"], id_name="category_id")
    counts = weighted_counts(per_user, bands, ["age_band"], "category_id")
    return top_k_per_group(counts, ["age_band"], k, "category_id")


def category_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per category over the whole log: counts, orders per click, payments per order."""
    actions = read_table(spark, root, "visit_actions")
    counts = count_events(action_events(actions, []), [], id_name="category_id")
    def rate(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")
    return counts.select("category_id", "click_count", "order_count", "pay_count",
                         rate("order_count", "click_count").alias("order_rate"),
                         rate("pay_count", "order_count").alias("pay_rate"))


def category_co_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories ordered in the same action, with the number of such actions.

    Each row's distinct ids are sorted and paired (a < b) inside the row; the
    pairs are counted with a partial aggregate, so only distinct pairs per task
    are shuffled.
    """
    actions = read_table(spark, root, "visit_actions").select("order_category_ids")
    # The generator keeps the list from being parsed again for each of its ids.
    listed = F.array_sort(F.array_distinct(id_list(F.col("order_category_ids"))))
    actions = actions.select(listed.alias("ids")).select(F.inline(F.array(F.struct("ids"))))
    ids = F.col("ids")
    pairs = F.flatten(F.transform(ids, lambda a, i: F.transform(
        F.slice(ids, i + 2, F.greatest(F.size(ids) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    exploded = actions.select(F.inline(pairs))
    return exploded.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("rows"))


def packed_category_metrics(spark: SparkSession, root: str, **params) -> DataFrame:
    """Cohort category metrics exported as 'categoryid=C|clickCount=N|...' records."""
    m = category_metrics(spark, root, **params)
    record = pack_fields([("categoryid", F.col("category_id")), ("clickCount", F.col("click_count")),
                          ("orderCount", F.col("order_count")), ("payCount", F.col("pay_count"))])
    return m.select("category_id", record.alias("record"))


def write_cohort_actions(spark: SparkSession, root: str, output: str | None = None,
                         start: str = COHORT_START, end: str = COHORT_END,
                         min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Write the cohort's action rows as a Parquet table and return the written table."""
    actions, users = _tables(spark, root)
    rows = cohort_actions(actions, users, start, end, min_age, max_age)
    output = output or run_dir(spark, "cohort_actions")
    rows.write.parquet(output)
    return spark.read.parquet(output)


def table_preview(spark: SparkSession, root: str | None, table: str = "visit_actions",
                  n: int = 20, show: bool = True) -> DataFrame:
    """Up to ``n`` rows of a catalog table (registered over ``root``, if given), printed when ``show``.

    A connectivity and content check: which rows come back is left to Spark
    (the first splits it reads), so nothing beyond ``n`` rows is scanned.
    """
    register_tables(spark, root, [table])
    rows = preview(spark, table, n)
    if show:
        rows.show(n, truncate=False)
    return rows


def top_sessions_per_top_category(spark: SparkSession, root: str, start: str = COHORT_START,
                                  end: str = COHORT_END, min_age: int = MIN_AGE,
                                  max_age: int = MAX_AGE, k_categories: int = 10,
                                  k_sessions: int = 10) -> DataFrame:
    """For each of the cohort's leading categories, the sessions that clicked it most.

    The leading categories are at most ``k_categories`` rows, so they are
    broadcast; clicks are totalled per (session, user, category) before any
    join, and weighted by the user's matching profiles like the ranking.
    """
    actions, users = _tables(spark, root)
    kept = in_date_range(actions, start, end).where(F.col("user_id").isNotNull())
    mult = profile_multiplicity(users, min_age, max_age)
    leaders = (top_k(cohort_item_counts(kept, mult, id_name="category_id"), k_categories, "category_id")
               .select(F.col("rank").alias("category_rank"), "category_id"))
    clicks = (kept.where(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != 0))
              .groupBy("session_id", "user_id", F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    # A crawler's many sessions share one user: let its partition be split.
    joined = (splittable(clicks.join(F.broadcast(leaders), "category_id"), "user_id")
              .join(splittable(mult, "user_id"), "user_id"))
    per_session = (joined.groupBy("category_rank", "category_id", "session_id")
                   .agg(F.sum(F.col("n") * F.col("profiles")).cast("bigint").alias("clicks")))
    return top_k_per_group(per_session, ["category_rank", "category_id"], k_sessions, "session_id",
                           metrics=("clicks",))


METRIC_COLUMNS = {"click_count": "click_category_id", "order_count": "order_category_ids",
                  "pay_count": "pay_category_ids"}


def _kind_counts(spark: SparkSession, root: str, metric: str, start: str, end: str, min_age: int,
                 max_age: int) -> DataFrame:
    actions, users = _tables(spark, root)
    used = METRIC_COLUMNS[metric]
    others = {c: F.lit(None).cast(dict(actions.dtypes)[c]) for c in METRIC_COLUMNS.values() if c != used}
    counts = cohort_category_counts(actions.withColumns(others), users, start, end, min_age, max_age)
    return counts.where(F.col(metric) > 0).select("category_id", F.col(metric).alias("count"))


def click_counts(spark: SparkSession, root: str, start: str = COHORT_START, end: str = COHORT_END,
                 min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Clicks per category among the cohort's actions (one per matching profile)."""
    return _kind_counts(spark, root, "click_count", start, end, min_age, max_age)


def order_counts(spark: SparkSession, root: str, start: str = COHORT_START, end: str = COHORT_END,
                 min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Orders per category among the cohort's actions; an id listed twice counts twice."""
    return _kind_counts(spark, root, "order_count", start, end, min_age, max_age)


def pay_counts(spark: SparkSession, root: str, start: str = COHORT_START, end: str = COHORT_END,
               min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Payments per category among the cohort's actions."""
    return _kind_counts(spark, root, "pay_count", start, end, min_age, max_age)


def touched_categories(spark: SparkSession, root: str, start: str = COHORT_START, end: str = COHORT_END,
                       min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Distinct categories the cohort clicked, ordered or paid for."""
    return category_metrics(spark, root, start, end, min_age, max_age).select("category_id")
