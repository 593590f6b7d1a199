"""Profiling every column of a table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: row_count, nulls, blanks, distinct_values, least and greatest.

    Works on text and whole-number columns. Text that is '' or only spaces is
    blank; text is compared by code point, numbers by value. Every row becomes
    one (column, value) pair per column, and equal pairs are counted before the
    shuffle, so a value that fills a column costs no more than a rare one.
    """
    def pair(field: T.StructField):
        number = isinstance(field.dataType, T.IntegralType)
        value = F.col(f"`{field.name}`")
        return F.struct(F.lit(field.name).alias("column_name"),
                        (value if number else F.lit(None)).cast("bigint").alias("number"),
                        (F.lit(None) if number else value).cast("string").alias("text"))
    pairs = df.select(F.explode(F.array(*[pair(f) for f in df.schema.fields])).alias("pair")).select("pair.*")
    values = pairs.groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    held = F.col("number").isNotNull() | F.col("text").isNotNull()
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")
    either = lambda pick: F.coalesce(pick("number").cast("string"), pick("text"))
    return (values.groupBy("column_name")
            .agg(F.sum("n").cast("bigint").alias("row_count"), total(~held).alias("nulls"),
                 total(F.rtrim("text") == "").alias("blanks"), F.count_if(held).alias("distinct_values"),
                 either(F.min).alias("least"), either(F.max).alias("greatest")))
