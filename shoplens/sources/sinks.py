"""Sinks: console report, Kafka topic, and an upserting key-value hash.

The hash sink writes absolute values (not increments), so replaying a batch
after a failure leaves the same contents. Each partition opens one client,
pipelines its writes and closes the client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_report(lines: DataFrame, batch_time: str, column: str = "line",
                 order_by: str = "province_id") -> None:
    """Print report lines under a batch-time header, like a console stream sink."""
    print("-------------------------------------------")
    print(f"Time: {batch_time}")
    print("-------------------------------------------")
    for row in lines.orderBy(order_by).select(column).toLocalIterator():
        print(row[0])


def console_sink(df: DataFrame, n: int = 10) -> None:
    """Print ``n`` rows of a batch result."""
    df.show(n, truncate=False)


def start_console(stream: DataFrame, checkpoint: str, n: int = 10, output_mode: str = "update",
                  interval: str | None = "5 seconds"):
    """Print ``n`` rows of every micro-batch of a streaming result; returns the query.

    ``interval=None`` processes what is available and stops.
    """
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    return (stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
            .outputMode(output_mode).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def write_topic(messages: DataFrame, servers: str, topic: str,
                checkpoint: str | None = None, trigger: dict | None = None):
    """Write ``(key, value)`` string messages to a Kafka topic (batch or stream).

    Needs the Spark Kafka connector on the classpath. A streaming input needs
    ``checkpoint``; the started query is returned.
    """
    out = messages.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    if out.isStreaming:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def redis_client_factory(host: str = "localhost", port: int = 6379, db: int = 0) -> Callable[[], Any]:
    """A picklable factory of Redis clients (the ``redis`` package is imported on executors)."""
    def make():
        import redis  # imported lazily: only executors writing the hash need it
        return redis.Redis(host=host, port=port, db=db)
    return make


def _write_partition(rows: Iterable, name: str, client_factory: Callable[[], Any],
                     chunk: int = 1000) -> None:
    client = None
    try:
        mapping: dict[str, str] = {}
        for field, value in rows:
            mapping[str(field)] = str(value)
            if len(mapping) >= chunk:
                client = client or client_factory()
                _send(client, name, mapping)
                mapping = {}
        if mapping:
            client = client or client_factory()
            _send(client, name, mapping)
    finally:
        close = getattr(client, "close", None)
        if close:
            close()


def _send(client: Any, name: str, mapping: dict[str, str]) -> None:
    pipe = client.pipeline() if hasattr(client, "pipeline") else client
    pipe.hset(name, mapping=mapping)
    if pipe is not client:
        pipe.execute()


def hash_sink(df: DataFrame, name: str, field_col: str, value_col: str,
              client_factory: Callable[[], Any]) -> None:
    """Upsert ``field -> value`` pairs of ``df`` into hash ``name``, one client per partition."""
    pairs = df.select(F.col(field_col).cast("string"), F.col(value_col).cast("string"))
    pairs.foreachPartition(lambda rows: _write_partition(rows, name, client_factory))
