"""Table schemas and batch readers.

Each table is stored as Parquet under a folder, one ``<name>.parquet`` path per
table (a file or a folder of part files). Jobs read only the columns they use,
so Catalyst prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VISIT_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

# The layout of a message read from a topic (the Kafka source's own columns).
ORDER_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

PACKED_METRICS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("record", T.StringType()),
])

SCHEMAS = {
    "visit_actions": VISIT_ACTIONS,
    "user_profiles": USER_PROFILES,
    "order_messages": ORDER_MESSAGES,
    "text_lines": TEXT_LINES,
    "stop_words": STOP_WORDS,
    "packed_metrics": PACKED_METRICS,
}

ACTION_COLUMNS = [f.name for f in VISIT_ACTIONS.fields]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all task slots when it arrives in fewer splits.

    A large table is read in many more splits than there are cores, and this
    is a no-op; a small one stored as a single Parquet row group would
    otherwise be processed by one task. Column pruning and filters still
    reach the scan below the round-robin exchange.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def read_table(spark: SparkSession, root: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    With ``spread_rows`` a table read in fewer splits than task slots is
    spread over all of them (see ``spread``); jobs with heavy per-row work
    (JSON decoding, tokenising long lines) ask for it.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return spread(df) if spread_rows else df


def register_tables(spark: SparkSession, root: str | None, names: list[str]) -> None:
    """Expose the tables under ``root`` in the session catalog as temporary views.

    Without a ``root`` the catalog's own tables of these names are used as they are.
    """
    for name in names if root else []:
        read_table(spark, root, name).createOrReplaceTempView(name)


def catalog_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table by name, optionally keeping only named columns."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def preview(spark: SparkSession, name: str, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a catalog table, as a connectivity and content check."""
    return spark.table(name).limit(n)
