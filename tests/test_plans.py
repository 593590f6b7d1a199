"""Physical plans: the flagship job scans the action table once with its date
filter pushed into Parquet, reads only the columns it uses, and runs no Python."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from shoplens.plans import categories, words
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_category_metrics_plan(spark):
    plan = plan_text(categories.category_metrics(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    assert len(scans) == 2, plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2017-10-15)" in plan
    action_schema = [line for line in plan.splitlines() if "ReadSchema: struct<date" in line][0]
    assert "session_id" not in action_schema and "search_keyword" not in action_schema
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_categories_is_a_top_k_not_a_sort(spark):
    plan = plan_text(categories.top_categories(spark, data_dir("sf0.01"), preview_rows=0))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_shuffle(spark):
    plan = plan_text(categories.top_categories_per_city(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_word_counts_stay_in_the_jvm(spark):
    plan = plan_text(words.top_words(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_without_broadcast_the_cohort_join_still_avoids_raw_row_shuffles(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(categories.category_metrics(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # The join's left input is the per-user partial counts, not the action rows.
    join_inputs = plan.split("SortMergeJoin")[1]
    assert "HashAggregate" in join_inputs
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_adaptive_execution_splits_a_hot_join_key(spark):
    from pyspark.sql import functions as F
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # One key holds a tenth of the left side's rows.
        left = spark.range(400000).select(F.when(F.col("id") % 10 == 0, F.lit(7)).otherwise(F.col("id"))
                                          .alias("k"), F.col("id").alias("v"))
        right = spark.range(400000).select(F.col("id").alias("k"))
        joined = left.join(right, "k")
        assert joined.count() == 400000
        joined.collect()
        plan = plan_text(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
