"""Running click, order and payment counts per category over the action stream.

The state holds one row per category.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cohort import profile_multiplicity
from shoplens.operators.events import action_events, count_events
from shoplens.sources.streams import read_table_stream
from shoplens.sources.tables import read_table
from shoplens.streaming.runner import StreamRun, await_all, start_running

CATEGORY_STATE = "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"


def start_category_counts(actions: DataFrame, run: StreamRun, interval: str | None = "5 seconds"):
    """Start running category counts over every action row; returns the query."""
    counts = count_events(action_events(actions, []), [], id_name="category_id")
    return start_running(counts, run.checkpoint("counts"), interval)


def current_category_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The running counts as of a run's last batch."""
    return run.totals(spark, "counts", CATEGORY_STATE)


def streaming_category_counts(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Consume the landed action log as a stream; return the final category counts."""
    run = run or StreamRun.fresh(spark, "streaming_category_counts")
    await_all([start_category_counts(read_table_stream(spark, root, "visit_actions"), run,
                                     interval=None)])
    return current_category_counts(spark, run)


def _frozen_cohort(spark: SparkSession, multiplicity: DataFrame, run: StreamRun) -> DataFrame:
    """The run's cohort, written at its first start.

    A list of finished copies is appended to only after a copy is complete, so
    a start that was interrupted leaves nothing that a later one would read.
    """
    finished = f"{run.root}/finished_cohorts"
    try:
        name = spark.read.schema("name string").parquet(finished).agg({"name": "min"}).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        name = None
    if name is None:
        name = f"cohort-{uuid.uuid4().hex}"
        multiplicity.write.parquet(f"{run.root}/{name}")
        spark.range(1).select(F.lit(name).alias("name")).write.mode("append").parquet(finished)
    return spark.read.schema(multiplicity.schema).parquet(f"{run.root}/{name}")


def start_cohort_category_counts(actions: DataFrame, multiplicity: DataFrame, run: StreamRun,
                                 interval: str | None = "5 seconds"):
    """Start running category counts of the cohort's actions; an action counts once per profile of its user.

    The multiplicities are written once into the run's folder when the job
    first starts and read from there (after a restart too), so all batches see
    the same cohort. Profiles added later count from the next run on. Rows are
    joined before they are expanded into events: ids of users outside the
    cohort are never read.
    """
    cohort = _frozen_cohort(actions.sparkSession, multiplicity, run)
    events = action_events(actions.join(cohort, "user_id"), ["profiles"])
    counts = count_events(events, [], F.col("profiles"), id_name="category_id")
    return start_running(counts, run.checkpoint("counts"), interval)


def streaming_cohort_category_counts(spark: SparkSession, root: str, min_age: int = 20,
                                     max_age: int = 40, run: StreamRun | None = None) -> DataFrame:
    """Running category counts of users aged ``min_age``..``max_age`` over the action stream."""
    run = run or StreamRun.fresh(spark, "streaming_cohort_category_counts")
    mult = profile_multiplicity(read_table(spark, root, "user_profiles"), min_age, max_age)
    await_all([start_cohort_category_counts(read_table_stream(spark, root, "visit_actions"), mult, run,
                                            interval=None)])
    return current_category_counts(spark, run)
