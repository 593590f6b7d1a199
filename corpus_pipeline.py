"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, is written as Parquet and read
again, so a stage can be repeated alone. All but the last return documents.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.line_dedup import without_repeated_lines
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.ngram_join import one_of_each
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.quality import quality_scores

LEAST_QUALITY = 0.3


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_scores(docs, labels).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has too, and drop documents made of nothing else."""
    return _counted(without_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources to their target weights."""
    return _counted(mixed_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all token pieces in as few sequences of 2048 tokens as possible."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
