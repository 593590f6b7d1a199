"""Session jobs: a random sample for review, what searches lead to, and the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import normalized_keyword
from shoplens.functions.times import HOUR_FORMAT, parse_time
from shoplens.operators.cohort import session_details
from shoplens.operators.sampling import sample_per_group
from shoplens.operators.sessions import has_list, is_click
from shoplens.operators.skew import splittable
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def sampled_sessions(spark: SparkSession, root: str, one_in: int = 100, seed: int = 1,
                     output: str | None = None) -> DataFrame:
    """Draw one in ``one_in`` sessions of each hour (rounded up) and write all their actions as a table.

    A session belongs to the hour of its first parsed time; sessions without
    one are never drawn. Returns the drawn sessions with their hour and number
    of actions, from the table written beside the actions.
    """
    actions = read_table(spark, root, "visit_actions")
    sessions = (actions.groupBy("session_id")
                .agg(F.date_format(F.min(parse_time(F.col("action_time"))), HOUR_FORMAT).alias("hour"),
                     F.count(F.lit(1)).alias("actions"))
                .where(F.col("hour").isNotNull()))
    base = output or run_dir(spark, "sampled_sessions")
    drawn = sample_per_group(sessions, "hour", "session_id", one_in, seed)
    drawn.select("session_id", "hour", "actions").write.parquet(f"{base}/sessions")
    drawn = spark.read.schema("session_id string, hour string, actions bigint").parquet(f"{base}/sessions")
    details = session_details(actions).join(splittable(drawn.select("session_id"), "session_id"), "session_id", "left_semi")
    details.select(*actions.columns).write.parquet(f"{base}/actions")
    return drawn


def search_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Per search keyword: sessions that searched it, and those that clicked, ordered or paid afterwards.

    A session went on to click if its latest click is later than its first
    search for the keyword, so one row of latest times per session is all that
    searches are compared with. Only distinct raw keywords are normalised.
    """
    t = parse_time(F.col("action_time"))
    actions = read_table(spark, root, "visit_actions").withColumn("t", t).where(F.col("t").isNotNull())
    latest = lambda kind, name: F.max(F.when(kind, F.col("t"))).alias(name)
    sessions = actions.groupBy("session_id").agg(
        latest(is_click(), "clicked"), latest(has_list("order_category_ids"), "ordered"),
        latest(has_list("pay_category_ids"), "paid"))
    searches = (actions.where(F.col("search_keyword").isNotNull()).groupBy("session_id", "search_keyword")
                .agg(F.min("t").alias("searched")))
    raw = actions.where(F.col("search_keyword").isNotNull()).select("search_keyword").distinct()
    keywords = (raw.select("search_keyword", normalized_keyword(F.col("search_keyword")).alias("keyword"))
                .where(~F.col("keyword").isin("", "null")))
    per_session = (searches.join(splittable(keywords, "search_keyword"), "search_keyword")
                   .groupBy("session_id", "keyword").agg(F.min("searched").alias("searched")))
    later = lambda name: F.count_if(F.col(name) > F.col("searched")).alias(name)
    return (per_session.join(sessions, "session_id").groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("sessions"), later("clicked"), later("ordered"), later("paid")))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the greatest number of sessions open in the same second and the first such second.

    A session is cut at midnight; each piece adds one at its first second and
    takes it away after its last. These changes are totalled per second, so the
    running sum of a date has at most one row per second of the day.
    """
    t = parse_time(F.col("action_time"))
    spans = (read_table(spark, root, "visit_actions").groupBy("session_id")
             .agg(F.min(t).alias("first"), F.max(t).alias("last")).where(F.col("first").isNotNull()))
    second = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    days = spans.select("first", "last", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("date"))
    starts = F.when(F.to_date("first") == F.col("date"), second("first")).otherwise(0)
    ends = F.when(F.to_date("last") == F.col("date"), second("last")).otherwise(86_399)
    changes = days.select("date", F.explode(F.array(F.struct(starts.alias("second"), F.lit(1).alias("change")),
                                                    F.struct((ends + 1).alias("second"), F.lit(-1).alias("change")))).alias("c"))
    totals = changes.groupBy("date", "c.second").agg(F.sum("c.change").alias("change"))
    running = totals.select("date", "second", F.sum("change").over(
        Window.partitionBy("date").orderBy("second")).alias("open"))
    peak = running.groupBy("date").agg(F.max(F.struct("open", (-F.col("second")).alias("before"))).alias("peak"))
    time = F.timestamp_add("SECOND", -F.col("peak.before"), F.col("date").cast("timestamp_ntz"))
    return peak.select("date", F.col("peak.open").alias("open_sessions"), time.alias("peak_time"))
