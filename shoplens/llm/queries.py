"""The operators applied to whole tables; each query takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.exact_dedup import exact_copies
from shoplens.llm.exact_search import exact_top_k
from shoplens.llm.line_dedup import line_classes
from shoplens.llm.mixing import placed, taken
from shoplens.llm.multi_index import nearest
from shoplens.llm.ngram_join import ngram_classes
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.quality import quality_scores
from shoplens.llm.repeated_text import remove_repeats
from shoplens.llm.toxicity import toxicity_scores
from shoplens.llm.url_filter import judge_urls
from shoplens.llm.vector_codes import coded_vectors
from shoplens.llm.whitening import whitened_vectors
from shoplens.operators.skew import splittable


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    return taken(placed(_table(spark, folder, "documents"))).select("doc_id", "size", "source_size", "target", "taken", "source")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages four host and path rules block or allow."""
    rules = spark.sql("""SELECT * FROM VALUES ('net/', 'block'), ('example.net/en/', 'allow'),
                         ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(rule, verdict)""")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with the first line it equals but for one edit or, if long, a few words."""
    return line_classes(_table(spark, folder, "documents")).drop("text_hash")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return pack(token_pieces(_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur more than once."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of each document: five-word runs, similarity of 0.8 or more."""
    return ngram_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "links")


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every twentieth vector among all others."""
    whole = _vectors(spark, folder).withColumn(
        "vector", F.transform("vector", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))))
    return exact_top_k(whole, whole.where("id % 20 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest, by inner product, of every twentieth vector among all others."""
    vectors = _vectors(spark, folder)
    return nearest(vectors, vectors.where("id % 20 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 or more counts as good."""
    return quality_scores(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 0.5 or more counts as toxic."""
    return toxicity_scores(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 4-bit code for each eighth of every vector, and how far the coded vectors are from the real ones."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codes, books = coded_vectors(vectors)
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    label = F.coalesce(F.concat(F.lit("="), "label"), F.lit("none")).alias("label")
    codes = codes.withColumn("label", label)
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return codes.join(splittable(errors, "label"), "label").select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight whitened components of every vector that explain most."""
    return whitened_vectors(_vectors(spark, folder), 8, 1024, 100_000).withColumnRenamed("id", "vec_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_copies(_table(spark, folder, "documents"))
