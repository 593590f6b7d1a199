"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.session import run_dir


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor does not take earlier results with it.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Columns row (all of ``docs``), row_id and text_hash; the last two tell rows apart and are never null."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), row_id("doc_id").alias("row_id"),
                       F.xxhash64("text").alias("text_hash"))


def row_id(doc_id: str) -> Column:
    """The doc_id as a join key: a null one gets the smallest number."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
