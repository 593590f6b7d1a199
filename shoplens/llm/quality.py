"""Text quality by the votes of similar labelled texts.

A text is a bag of word shapes (what a word begins and ends with, how long it
is, whether it repeats the word before), weighted by rarity and projected onto
the strongest directions among labelled texts. The labelled vectors go to every
task; each text's cosine with all of them is computed in blocks, and its
nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.llm.labelled import held_out, in_order, labelled_rows
from shoplens.llm.textbytes import TextSlice, mixed, span_hashes, text_slices

TERMS = 2048
DIRECTIONS = 32
NEIGHBOURS = 15

# Letters, capitals, digits and non-ASCII bytes are one kind each; every other byte is its own.
KIND = np.arange(256, dtype=np.uint64)
KIND[ord("a"):ord("z") + 1] = 1
KIND[ord("A"):ord("Z") + 1] = 2
KIND[ord("0"):ord("9") + 1] = 3
KIND[128:] = 4


def _term_counts(texts: TextSlice) -> np.ndarray:
    """How often each word shape occurs in each text."""
    starts, ends, first = texts.words()
    out = np.zeros((len(texts), TERMS), np.float32)
    if not len(starts):
        return out
    hashes = span_hashes(texts.total, starts, ends)
    same = np.append(False, hashes[1:] == hashes[:-1])
    size = np.minimum(np.log2(ends - starts).astype(np.uint64), 7)
    shape = ((KIND[texts.data[starts]] * 256 + KIND[texts.data[ends - 1]]) * 8 + size) * 2 + same
    term = (mixed(shape) % np.uint64(TERMS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return np.bincount(owner * TERMS + term, minlength=out.size).reshape(out.shape).astype(np.float32)


@dataclass
class QualityModel:
    """Labelled vectors and the projection that makes vectors of new texts."""

    weight: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: pd.Series, labels: pd.Series) -> QualityModel:
        """Three passes over slices of the texts, so that their term counts are never held all at once."""
        column = pa.array(texts, pa.string())
        counts = lambda: (_term_counts(part) for part in text_slices(column))
        with_term = sum((part > 0).sum(axis=0) for part in counts())
        weight = np.log((1 + len(texts)) / (1 + with_term)).astype(np.float32) + 1
        model = cls(weight, np.zeros((0, 0)), np.zeros((0, 0)), labels.to_numpy(np.float32))
        products = np.zeros((TERMS, TERMS), np.float32)
        for part in counts():
            terms = model.terms(part)
            products += terms.T @ terms
        _, directions = np.linalg.eigh(products)
        model.directions = np.ascontiguousarray(directions[:, -DIRECTIONS:])
        model.vectors = np.concatenate([model.vector(part) for part in counts()])
        return model

    def terms(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of weighted term counts."""
        terms = np.log1p(counts)
        terms *= self.weight
        terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
        return terms

    def vector(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without words is the zero vector."""
        latent = self.terms(counts) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: TextSlice) -> np.ndarray:
        """Share of label 1 among each text's neighbours, by similarity; without words, among all labelled texts."""
        out = np.empty(len(texts))
        vectors = self.vector(_term_counts(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for low in range(0, len(out), 256):
            cosine = vectors[low:low + 256] @ self.vectors.T
            least = np.partition(cosine, -k, axis=1)[:, -k:].min(axis=1, keepdims=True)
            votes = np.where(cosine >= least, np.maximum(cosine, 0) ** 16, 0) + 1e-12
            out[low:low + 256] = votes @ self.labels / votes.sum(axis=1)
        return np.clip(out, 0, 1)


def _fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pickled model of a whole sample; nothing for an empty one."""
    parts = [frame for frame in frames if len(frame)]
    if parts:
        sample = in_order(pd.concat(parts))
        yield pd.DataFrame({"model": [pickle.dumps(QualityModel.fit(sample["text"], sample["label"]))]})


def quality_scores(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """The columns of ``docs`` but with ``held_out`` and ``score`` (0 to 1, higher: better) added.

    The model learns from at most ``rows_per_class`` documents of each value of
    ``labels.quality``; without any, every score is 0.5. Columns of ``docs`` by
    those two names are replaced. An empty table gives an empty result. A task
    fits the model to this bounded sample, so the driver only holds the result.
    """
    sample = labelled_rows(docs, labels, "quality", rows_per_class).repartition(1)
    found = sample.mapInPandas(_fitted, "model binary").collect()
    if not found:
        return scored(docs, lambda texts: np.full(len(texts), 0.5))
    model = docs.sparkSession.sparkContext.broadcast(pickle.loads(found[0].model))
    return scored(docs, lambda texts: model.value.score(texts))


def scored(docs: DataFrame, score) -> DataFrame:
    """Add ``held_out`` and what ``score`` gives for the whole text of each row."""
    columns = [c for c in docs.columns if c not in ("held_out", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(part) for part in text_slices(batch.column("text"))]
            scores = pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    rows = docs.select(*columns, held_out().alias("held_out"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType())]))
