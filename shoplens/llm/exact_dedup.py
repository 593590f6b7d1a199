"""Exact duplicates, with the texts that very many documents share settled apart from the rest.

A frequent-items sketch (Misra-Gries counters, mergeable over tasks) names the
digests that may hold a thousandth of all rows each. An exact count verifies
them and finds the row of each that stays; there are at most a thousand, so
they are broadcast and their copies are decided where they lie. Digests of all
other texts are shuffled, in groups that are small by then.

A null text counts as empty. Of equal texts the row with the largest id stays
(a null id is the smallest); among rows that share this id too, exactly one.
An empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.operators.skew import splittable

FREQUENT = 1_000  # a digest is frequent if it holds more than one row in this many
COUNTERS = 16_384  # of the sketch, whose error is at most 3.5 rows in this many


def _groups(rows: DataFrame, *also: str) -> DataFrame:
    """Digest, rows of it and the one that stays."""
    return rows.groupBy("digest", *also).agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays"))


def frequent_groups(rows: DataFrame) -> DataFrame:
    """``_groups`` of the digests with more than one row in ``FREQUENT``: fewer than ``FREQUENT`` rows."""
    sketch = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"), F.count("*").alias("total"))
    named = sketch.select(F.explode("top").alias("top"), "total").select("top.item", "total")
    counted = _groups(rows.join(F.broadcast(named), F.col("digest") == F.col("item")), "total")
    return counted.where(F.col("group_size") * FREQUENT > F.col("total")).drop("total")


def exact_copies(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept and text_sha256, one row for each of ``docs``.

    ``text`` is what has to be equal, for example a normalised form; the column ``text`` as it is by default.
    """
    whole = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = landed(docs.select("doc_id", F.sha2(whole.cast("binary"), 256).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    frequent = landed(frequent_groups(rows), "frequent-digests")
    settled = rows.join(F.broadcast(frequent), "digest")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    judged = settled.unionByName(others.join(splittable(_groups(others), "digest"), "digest"))
    return judged.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                         (F.col("row") == F.col("stays.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text a row with a larger id has too.

    Frequent texts lose their copies before the shuffle; it moves each remaining row once.
    """
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    rows = docs.select("doc_id", digest.alias("digest"), F.lit(0).alias("row"), F.struct("*").alias("whole"))
    frequent = landed(frequent_groups(rows.drop("whole")), "frequent-digests")
    winners = F.broadcast(frequent.select("digest", F.col("stays.doc_id").alias("keep_id")))
    left = rows.join(winners, "digest", "left").where(
        F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return left.groupBy("digest").agg(F.max_by("whole", F.struct("doc_id")).alias("whole")).select("whole.*")
