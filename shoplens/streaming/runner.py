"""Running streams and reading the totals they keep.

A stream's running totals live in Spark's own state store under its checkpoint.
Spark cleans up old versions of it, so a run that has processed any number of
batches keeps a bounded number of files, and readers see the totals of the last
finished batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.session import run_dir


@dataclass
class StreamRun:
    """Where one run of a stream job keeps its checkpoints and outputs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamRun":
        return cls(run_dir(spark, job))

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.root, "checkpoints", name)

    def totals(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        """The state of the running aggregate ``name``, as of its last finished batch.

        ``columns`` (names and types) lists the aggregate's keys and then what
        its functions keep, in order; those whose name starts with ``_`` are
        left out of the result. A stream that has had no input yet has no rows.
        """
        schema = StructType.fromDDL(columns)
        wanted = [c for c in schema.names if not c.startswith("_")]
        try:
            state = spark.read.format("statestore").load(self.checkpoint(name))
        except PySparkException as error:
            if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
                raise
            return spark.createDataFrame([], schema).select(*wanted)
        # Functions of one kind keep values of one name, so fields are told apart by their places.
        keys = len(state.schema["key"].dataType)
        named = state.select(F.col("key").cast(StructType(schema.fields[:keys])).alias("key"),
                             F.col("value").cast(StructType(schema.fields[keys:])).alias("value"))
        return named.select("key.*", "value.*").select(*wanted)


def trigger_options(interval: str | None) -> dict:
    """``None`` processes what is available and stops; else a processing-time interval."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


def start_running(totals: DataFrame, checkpoint: str, interval: str | None = None, output_mode: str = "update",
                  publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a running aggregate whose totals stay in the state store.

    ``publish`` gets each batch's changed totals (all of them in complete
    mode) and the batch's number. The batch is computed whole before, even if
    ``publish`` only looks at some rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.format("noop").mode("overwrite").save()
            publish(batch, batch_id)
        finally:
            batch.unpersist()
    writer = totals.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.format("noop") if publish is None else writer.foreachBatch(run)
    return writer.trigger(**trigger_options(interval)).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
