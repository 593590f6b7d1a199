"""Labelled texts to learn from, and the split that keeps a fifth of all documents for testing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, column: str, rows_per_class: int) -> DataFrame:
    """Columns doc_id, text and label: at most ``rows_per_class`` documents of each label, chosen by a hash of their ids.

    Held-out documents, null labels and ids with contradicting labels are left
    out. The bound keeps the sample fit for one machine, whatever the input.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("most"))
             .where("label = most").select("doc_id", "label"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")


def in_order(sample: pd.DataFrame) -> pd.DataFrame:
    """Columns text and label of the sample, always in the same order."""
    return sample.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, rows_per_class: int) -> pd.DataFrame:
    """The sample of ``labelled_rows`` in this process, in order."""
    return in_order(labelled_rows(docs, labels, column, rows_per_class).toPandas())
