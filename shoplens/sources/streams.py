"""Stream readers: landed files, TCP sockets and Kafka topics.

Every job in ``shoplens.streaming`` takes a streaming DataFrame, so the same
job runs on a live topic or socket and on files landing in a folder (which,
unlike a socket, can be replayed after a restart).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.tables import SCHEMAS, table_path


def read_files_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of a folder (or one file) as they land.

    ``path`` may be a folder of files or a single file; for a single file the
    parent folder is watched with a filter on the file name.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root`` with its declared schema."""
    return read_files_stream(spark, table_path(root, name), SCHEMAS[name], max_files_per_trigger)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of text from a TCP socket with their arrival time: value, received_at (cannot be replayed)."""
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .option("includeTimestamp", "true").load())
    return lines.withColumnRenamed("timestamp", "received_at")


def topic_options(servers: str, topics: str | list[str], starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Kafka source options: subscribe to topics from the newest offset by default.

    ``max_offsets_per_trigger`` caps a batch (a total across topic
    partitions). ``min_partitions`` splits the offset ranges of a topic with
    few partitions over more tasks, so decoding is not limited to one task
    per topic partition.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    options = {"kafka.bootstrap.servers": servers, "subscribe": names,
               "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topics(spark: SparkSession, servers: str, topics: str | list[str],
                starting_offsets: str = "latest",
                max_offsets_per_trigger: int | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Messages of Kafka topics (key, value, topic, partition, offset, timestamp, ...).

    Needs the Spark Kafka connector on the classpath.
    """
    options = topic_options(servers, topics, starting_offsets, max_offsets_per_trigger, min_partitions)
    return spark.readStream.format("kafka").options(**options).load()


def message_values(messages: DataFrame) -> DataFrame:
    """Drop the message key and keep the value as text (``value STRING``)."""
    return messages.select(F.col("value").cast("string").alias("value"))
