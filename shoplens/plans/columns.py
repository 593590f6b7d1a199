"""Column jobs: add or clean columns of a table and keep every row.

Time columns are parsed strictly, id lists are typed, packed records are
unpacked or edited, and blank or badly padded text is flagged or fixed. Each
job is a single narrow projection (no shuffle), fused into one generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ids import id_list, ids_valid
from shoplens.functions.records import unpack_long, update_field
from shoplens.functions.text import is_empty, is_not_empty, pad_code, trim_list_commas as trim_commas
from shoplens.functions.times import DAY_KEY_FORMAT, TIME_FORMAT, hour_bucket_text, parse_time
from shoplens.operators.skew import splittable
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_actions")


def normalize_times(spark: SparkSession, root: str, column: str = "action_time") -> DataFrame:
    """Add the parsed time, its canonical text, its date and its yyyyMMdd key."""
    df = _actions(spark, root)
    t = parse_time(F.col(column))
    return df.select("*", t.alias("action_ts"),
                     F.date_format(t, TIME_FORMAT).alias("action_text"),
                     F.to_date(t).alias("action_day"),
                     F.date_format(t, DAY_KEY_FORMAT).alias("day_key"))


def between_times(df: DataFrame, column: str, after: str | None, before: str | None) -> DataFrame:
    """Rows whose parsed ``column`` is strictly after ``after`` and strictly before ``before``.

    Equal times and rows whose time does not parse are dropped; a bound of
    None is open.
    """
    t = parse_time(F.col(column))
    cond = t.isNotNull()
    # Exact times sort as text, so the same bounds on the raw column reach the scan.
    if after is not None:
        cond = cond & (F.col(column) > after) & (t > F.lit(after).cast("timestamp_ntz"))
    if before is not None:
        cond = cond & (F.col(column) < before) & (t < F.lit(before).cast("timestamp_ntz"))
    return df.where(cond)


def filter_by_time(spark: SparkSession, root: str, after: str | None = "2017-10-15 00:00:00",
                   before: str | None = "2017-10-16 00:00:00",
                   column: str = "action_time") -> DataFrame:
    """Actions strictly after ``after`` and strictly before ``before``."""
    return between_times(_actions(spark, root), column, after, before)


def elapsed_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Add signed seconds since the first parsed action time of the row's session.

    Session starts are a partial aggregate (one row per session) joined back
    to the rows. The join's right side is unique per session, so a session
    holding a large share of the log only makes one partition of the left
    side large, and adaptive execution splits that partition into pieces of
    the advisory size (each joined with the session's one start row). Rows
    whose time does not parse get NULL.
    """
    df = _actions(spark, root)
    t = parse_time(F.col("action_time"))
    starts = splittable(df.groupBy("session_id").agg(F.min(t).alias("_start")), "session_id")
    joined = df.join(starts, "session_id", "left")
    return joined.select(*df.columns, F.timestamp_diff("SECOND", F.col("_start"), t)
                         .alias("seconds_from_start"))


def hour_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Add 'yyyy-MM-dd_HH' cut from the action time text (no parsing)."""
    return _actions(spark, root).withColumn("hour_bucket", hour_bucket_text(F.col("action_time")))


def run_date_stamp(spark: SparkSession, root: str, as_of: str | None = "2017-10-29") -> DataFrame:
    """Stamp every exported record with the run date (today when ``as_of`` is None)."""
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return read_table(spark, root, "packed_metrics").withColumn("run_date", F.date_format(day, "yyyy-MM-dd"))


def unpack_packed_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed count columns from 'categoryid=C|clickCount=N|orderCount=N|payCount=N'."""
    rec = F.col("record")
    return read_table(spark, root, "packed_metrics").select(
        "rec_id", unpack_long(rec, "categoryid").alias("category_id"),
        unpack_long(rec, "clickCount").alias("click_count"),
        unpack_long(rec, "orderCount").alias("order_count"),
        unpack_long(rec, "payCount").alias("pay_count"))


def update_packed_field(spark: SparkSession, root: str, field: str = "orderCount",
                        value: str = "0") -> DataFrame:
    """Set the first ``field`` piece of every record to ``value``."""
    return read_table(spark, root, "packed_metrics").select(
        "rec_id", update_field(F.col("record"), field, value).alias("record"))


def blank_flags(spark: SparkSession, root: str, column: str = "search_keyword") -> DataFrame:
    """Add ``keyword_empty`` and ``keyword_not_empty`` (the text 'null' is neither)."""
    c = F.col(column)
    return _actions(spark, root).select("*", is_empty(c).alias("keyword_empty"),
                                        is_not_empty(c).alias("keyword_not_empty"))


def drop_blank_rows(spark: SparkSession, root: str, column: str = "search_keyword") -> DataFrame:
    """Rows whose keyword is not NULL, '' or 'null'."""
    return _actions(spark, root).where(is_not_empty(F.col(column)))


def trim_list_commas(spark: SparkSession, root: str) -> DataFrame:
    """Remove one leading and one trailing comma from each id-list column."""
    df = _actions(spark, root)
    return df.select(*[trim_commas(F.col(c)).alias(c) if c in LIST_COLUMNS else F.col(c)
                       for c in df.columns])


def pad_codes(spark: SparkSession, root: str) -> DataFrame:
    """Add ``city_code``: the city id with '0' in front unless it has two digits."""
    return _actions(spark, root).withColumn("city_code", pad_code(F.col("city_id")))


def clean_actions(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw actions into (typed clean rows, failing rows unchanged).

    A row is kept when its user is known, its log date is one, its action time
    parses strictly and every id-list token is empty or an integer.
    """
    ok = (F.col("user_id").isNotNull() & F.try_to_date("date", "yyyy-MM-dd").isNotNull()
          & parse_time(F.col("action_time")).isNotNull())
    for c in LIST_COLUMNS:
        ok = ok & ids_valid(F.col(c))
    return typed_actions(df.where(F.coalesce(ok, F.lit(False)))), df.where(~F.coalesce(ok, F.lit(False)))


def typed_actions(df: DataFrame) -> DataFrame:
    """Well-formed action rows with typed dates, times and id lists."""
    return df.select(
        F.to_date("date").alias("date"), "user_id", "session_id", "page_id",
        parse_time(F.col("action_time")).alias("action_time"), "search_keyword",
        F.when(F.col("click_category_id") != 0, F.col("click_category_id")).alias("click_category_id"),
        "click_product_id", *[id_list(F.col(c)).alias(c) for c in LIST_COLUMNS], "city_id")


def cleaned_visit_actions(spark: SparkSession, root: str, output: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Write the typed action table (partitioned by date) and a quarantine of failing rows.

    Returns the written clean table.
    """
    clean, bad = clean_actions(read_table(spark, root, "visit_actions", spread_rows=True))
    base = run_dir(spark, "cleaned_visit_actions")
    output = output or f"{base}/clean"
    quarantine = quarantine or f"{base}/quarantine"
    clean.write.partitionBy("date").parquet(output)
    bad.write.parquet(quarantine)
    return spark.read.schema(clean.schema).parquet(output).select(*clean.columns)
