"""Per-session summaries and banded histograms.

All session statistics are algebraic (count, min, max, flags), so they are
computed with partial aggregation: a crawler session holding a large share of
the log is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.times import parse_time, seconds_between


def is_click(df_col: str = "click_category_id") -> Column:
    c = F.col(df_col)
    return c.isNotNull() & (c != 0)


def has_list(df_col: str) -> Column:
    c = F.col(df_col)
    return c.isNotNull() & (c != "")


def session_stats(actions: DataFrame) -> DataFrame:
    """One row per session: user, actions, first/last parsed time, duration, kinds."""
    t = parse_time(F.col("action_time"))
    return (actions.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.count(F.lit(1)).alias("actions"),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time"),
                 F.count_if(is_click()).alias("clicks"),
                 F.count_if(has_list("order_category_ids")).alias("orders"),
                 F.count_if(has_list("pay_category_ids")).alias("pays"))
            .select("session_id", "user_id", "actions", "first_time", "last_time",
                    seconds_between(F.col("last_time"), F.col("first_time")).alias("duration_seconds"),
                    "clicks", "orders", "pays"))


def band_label(value: Column, bands: list[tuple[str, int, int | None]]) -> Column:
    """Label of the band ``(label, low, high)`` holding ``value`` (high None = open)."""
    expr = None
    for label, low, high in bands:
        cond = value >= low if high is None else value.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def banded_histogram(spark: SparkSession, values: DataFrame, column: str,
                     bands: list[tuple[str, int, int | None]]) -> DataFrame:
    """``(band, sessions, share)`` for every band, empty ones included.

    The per-band counts come from a partial aggregate; the band list is a
    fixed handful of labels, broadcast to the join that keeps empty bands.
    """
    counted = (values.select(band_label(F.col(column), bands).alias("band"))
               .groupBy("band").agg(F.count(F.lit(1)).alias("sessions")))
    labels = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(bands)],
                                   "band string, band_order int")
    joined = (F.broadcast(labels).join(counted, "band", "left")
              .select("band", "band_order", F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint")
                      .alias("sessions")))
    total = F.sum("sessions").over(Window.partitionBy())
    return (joined.select("band", "sessions",
                          F.when(total > 0, F.col("sessions") / total).cast("double").alias("share"),
                          "band_order")
            .orderBy("band_order").drop("band_order"))


# Largest number of a group's rows one task orders by itself.
MAX_ROWS_PER_CHUNK = 1_000_000


def with_time_chunks(rows: DataFrame, group: str, time: str,
                     max_rows: int = MAX_ROWS_PER_CHUNK) -> DataFrame:
    """``rows`` plus ``_chunk``: a slice of its group's time line holding about ``max_rows`` rows.

    Ordinary groups are one chunk (0). A group with more than ``max_rows``
    timed rows has its time span cut into equal slices, as many as it has
    multiples of ``max_rows``, so its rows spread over many keys. Only such
    hot groups are looked up, and there can be at most (rows / ``max_rows``)
    of them, so their table is broadcast. Rows without a time get no chunk.
    """
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    stats = (rows.where(F.col(time).isNotNull()).groupBy(group)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_t0"), F.max(micros).alias("_t1")))
    slices = F.ceil(F.col("_n") / max_rows)
    hot = (stats.where(F.col("_n") > max_rows)
           .select(group, "_t0", F.greatest(F.lit(1), F.ceil((F.col("_t1") - F.col("_t0") + 1) / slices))
                   .alias("_len")))
    joined = rows.join(F.broadcast(hot), group, "left")
    chunk = (F.when(F.col(time).isNull(), F.lit(None))
             .when(F.col("_len").isNull(), F.lit(0))
             .otherwise(F.floor((micros - F.col("_t0")) / F.col("_len"))))
    return joined.withColumn("_chunk", chunk.cast("bigint")).drop("_t0", "_len")


def consecutive_pairs(rows: DataFrame, group: str, time: str, tiebreak: str, value: str,
                      max_rows: int = MAX_ROWS_PER_CHUNK) -> DataFrame:
    """``(group, prev_value, value)`` for every row and the row just before it in its group.

    Rows are ordered by ``time`` then ``tiebreak`` inside each group, and
    ``lag`` runs per (group, chunk) (see ``with_time_chunks``), so a session
    far larger than the others is ordered by many tasks instead of one. The
    same window pass marks each chunk's first and last row; the pair that
    straddles two chunks is stitched from those edge rows (at most two per
    chunk) with a second, much smaller window.
    """
    chunked = with_time_chunks(rows.select(group, time, tiebreak, value), group, time, max_rows)
    keyed = chunked.select(F.col(group).alias("_g"), F.col(time).alias("_t"), F.col(tiebreak).alias("_k"),
                           F.col(value).alias("_v"), "_chunk")
    inner = Window.partitionBy("_g", "_chunk").orderBy("_t", "_k")
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = keyed.select("_g", "_chunk", "_v",
                          F.lag(F.struct(F.col("_v").alias("v")), 1).over(inner).alias("_prev"),
                          F.row_number().over(inner).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_n"))
    interior = (marked.where(F.col("_prev").isNotNull())
                .select(F.col("_g").alias(group), F.col("_prev.v").alias("prev_value"),
                        F.col("_v").alias(value)))
    edges = marked.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_n")))
    across = Window.partitionBy("_g").orderBy("_chunk", "_rn")
    stitched = (edges.select("_g", "_rn", "_v", F.lag("_v").over(across).alias("_before"),
                             F.lag("_chunk").over(across).alias("_before_chunk"), "_chunk")
                .where((F.col("_rn") == 1) & F.col("_before_chunk").isNotNull())
                .select(F.col("_g").alias(group), F.col("_before").alias("prev_value"),
                        F.col("_v").alias(value)))
    return interior.unionByName(stitched)
