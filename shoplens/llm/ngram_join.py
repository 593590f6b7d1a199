"""Near-duplicate documents: chosen-path join on the Jaccard similarity of word n-grams.

A text is the set of its runs of ``size`` words (a shorter text is one run; a
null or empty one has none and is alike to nothing). In each run of the join,
every set follows one path: it is put with the sets that share its smallest
n-gram under a random order, and a bucket that is still large is divided again
by another order. Two sets of similarity s stay together over d divisions with
probability s^d, so ``runs_for`` gives how often to repeat. All pairs in a
bucket are then compared exactly; buckets that no division makes small are
compared tile by tile in separate tasks. Texts with the same words are joined
once and weighted, and a pair met in several runs counts in the first only.
N-grams are compared by 32 of their hash bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.components import component_roots
from shoplens.llm.landing import keyed_rows, landed, row_id
from shoplens.llm.textbytes import TextSlice, mixed, ranges, running_sum, span_hashes, text_slices

DIVISIONS = 2


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair just at ``similarity`` is found with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999) ** DIVISIONS)))


def _ngrams(texts: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every n-gram, the index of each text's first one, and a hash of each text's words."""
    starts, ends, first = texts.words()
    total = running_sum(span_hashes(texts.total, starts, ends))
    n_words = np.diff(first)
    count = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = ranges(first[:-1], count)
    grams = span_hashes(total, at, np.minimum(at + size, np.repeat(first[1:], count)))
    return grams, bounds, mixed(span_hashes(total, first[:-1], first[1:]), 1)


def _signatures(size: int, orders: int):
    """Per text: a hash of its words (null without words) and its smallest n-gram in each random order."""
    factors = mixed(np.arange(orders, dtype=np.uint64), 7) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            keys, least, some = np.zeros(n, np.uint64), np.zeros((orders, n), np.uint64), np.zeros(n, bool)
            for texts in text_slices(batch.column("text")):
                grams, bounds, words = _ngrams(texts, size)
                full = np.flatnonzero(np.diff(bounds))
                rows = texts.first + full
                some[rows], keys[rows] = True, words[full]
                if len(full):
                    for k, factor in enumerate(factors):
                        least[k, rows] = np.minimum.reduceat(grams * factor, bounds[full])
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(keys.view(np.int64), mask=~some)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(x.view(np.int64)) for x in least],
                                             names=["doc_id", "text_hash", "key"] + [f"least{k}" for k in range(orders)])
    return run


def _with_ngrams(size: int):
    """Replace the text by its sorted distinct n-grams; rows whose words are not those of ``key`` go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            kept, sets = [], []
            for texts in text_slices(batch.column("text")):
                grams, bounds, words = _ngrams(texts, size)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for i in np.flatnonzero(words == keys[texts.first:texts.first + len(texts)]):
                    kept.append(texts.first + i)
                    sets.append(np.unique(short[bounds[i]:bounds[i + 1]]).tobytes())
            rest = batch.drop_columns(["text"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sets, pa.binary())],
                                             names=[*rest.schema.names, "ngrams"])
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = (np.cumsum(shared) - 1)[column]
    owner, place = owner[shared[column]], place[shared[column]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    by_place = np.argsort(place, kind="stable")
    owner, place = owner[by_place], place[by_place]
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(place, [low, low + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        out += held @ held.T
    return out


def _compare(bucket: pd.DataFrame, similarity: float, runs: int) -> pd.DataFrame:
    """Links first met in this bucket, and the smallest key each text is connected to in it."""
    bucket = bucket.drop_duplicates("key")
    sets = [np.frombuffer(x, np.uint32) for x in bucket["ngrams"]]
    size = np.array([len(s) for s in sets], np.float32)
    keys, copies, part = (bucket[c].to_numpy() for c in ("key", "copies", "part"))
    run, tile = int(bucket["run"].iloc[0]), (int(bucket["low"].iloc[0]), int(bucket["high"].iloc[0]))
    near = _overlaps(sets)
    for i in range(len(sets)):  # row by row: no second matrix of this size
        near[i] = near[i] >= similarity * (size[i] + size - near[i]) - 1e-4
    near = near.astype(bool)
    np.fill_diagonal(near, False)
    links = np.zeros(len(sets), np.int64)
    leaves = bucket[[f"leaf{r}" for r in range(run)]].to_numpy(np.int64)
    for i in np.flatnonzero(near.any(axis=1)):
        new = near[i] & ~(leaves == leaves[i]).any(axis=1) if run else near[i]
        links[i] = copies[new & (part != part[i])].sum() if tile[0] != tile[1] else copies[new].sum()
    root, left = keys.copy(), near.any(axis=1)
    for i in np.argsort(keys):
        if left[i]:
            reached, edge = np.zeros(len(sets), bool), np.array([i])
            reached[i] = True
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
                reached[edge] = True
            root[reached], left = keys[i], left & ~reached
    linked = near.any(axis=1)
    return pd.DataFrame({"key": keys[linked], "links": links[linked], "root": root[linked]})


def _compare_sorted(similarity: float, runs: int):
    """Compare bucket after bucket of rows that arrive sorted by bucket."""
    at = ["leaf", "low", "high"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            ids = frame[at].to_numpy(np.int64)
            cuts = np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1
            out, begin = [], 0
            if held and (held[-1][at].to_numpy(np.int64)[-1] != ids[0]).any():
                out, held = [_compare(pd.concat(held), similarity, runs)], []
            for end in cuts:
                part = frame.iloc[begin:end]
                if held or end - begin > 1:
                    out.append(_compare(pd.concat([*held, part]), similarity, runs))
                held, begin = [], end
            held.append(frame.iloc[begin:])
            if out:
                yield pd.concat(out)
        if held:
            yield _compare(pd.concat(held), similarity, runs)
    return run


def ngram_classes(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.995,
                  bucket_rows: int = 4096) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id, links and class_key.

    ``links`` counts the other documents whose n-gram sets have a Jaccard
    similarity of at least ``similarity``; ``class_id`` is the smallest doc_id
    among all documents connected by such links (its own without any).
    Repeated rows count as documents of their own. ``text_hash`` tells rows
    with the same doc_id apart, ``class_key`` classes; it is null for texts
    without words, which are alike to nothing.
    """
    runs = runs_for(similarity, recall)
    orders = runs * DIVISIONS
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    least = [f"least{k}" for k in range(orders)]
    signatures = landed(source.mapInArrow(_signatures(size, orders), "doc_id long, text_hash long, key long, "
                                          + ", ".join(f"{c} long" for c in least)), "ngram-signatures")
    texts = (signatures.where("key IS NOT NULL").groupBy("key")
             .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("one"),
                  *(F.min(c).alias(c) for c in least)))
    paths = texts.select("key", F.explode(F.array(*(
        F.struct(F.lit(r).alias("run"), F.xxhash64(F.lit(r), least[r * DIVISIONS]).alias("node"),
                 *(F.col(least[r * DIVISIONS + d]).alias(f"next{d}") for d in range(1, DIVISIONS)))
        for r in range(runs)))).alias("path")).select("key", "path.*")
    for d in range(1, DIVISIONS + 1):
        sizes = paths.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1")
        paths = paths.join(sizes, "node")
        if d < DIVISIONS:
            paths = paths.withColumn("node", F.when(F.col("rows") > bucket_rows, F.xxhash64("node", f"next{d}"))
                                     .otherwise(F.col("node"))).drop("rows", f"next{d}")
    leaves = paths.groupBy("key").agg(*(F.max(F.when(F.col("run") == r, F.col(c))).alias(f"{name}{r}")
                                        for r in range(runs) for c, name in (("node", "leaf"), ("rows", "rows"))))
    found = landed(texts.select("key", "copies", "one.*").join(leaves, "key"), "ngram-buckets")
    leaf = [f"leaf{r}" for r in range(runs)]
    # A text in no bucket of a run gets a leaf of its own there, so that it equals no other.
    grams = (source.alias("s").join(found.alias("f"), F.col("s.doc_id").eqNullSafe(F.col("f.doc_id"))
                                    & (F.col("s.text_hash") == F.col("f.text_hash")))
             .select("s.text", "f.key", "f.copies", *(F.coalesce(c, F.col("f.key") + r).alias(c) for r, c in enumerate(leaf)),
                     *(f"rows{r}" for r in range(runs))))
    grams = grams.mapInArrow(_with_ngrams(size), ", ".join(f"{c} long" for c in grams.columns[1:]) + ", ngrams binary")
    parts = lambda r: F.ceil(F.col(f"rows{r}") / bucket_rows)
    tiled = (grams.select("*", F.explode(F.filter(F.array(*(
        F.struct(F.lit(r).alias("run"), F.col(leaf[r]).alias("leaf"), parts(r).alias("parts"),
                 F.pmod(F.xxhash64("key"), parts(r)).alias("part")) for r in range(runs))),
        lambda x: x["parts"].isNotNull())).alias("at"))
        .select("key", "copies", "ngrams", *leaf, "at.*")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("key", "copies", "ngrams", *leaf, "run", "leaf", "part",
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    links = landed(tiled.repartition("leaf", "low", "high").sortWithinPartitions("leaf", "low", "high")
                   .mapInPandas(_compare_sorted(similarity, runs), "key long, links long, root long"), "ngram-links")
    roots = component_roots(links.select(F.col("key").alias("node"), "root"))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    texts = (signatures.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
             .join(counted, "key", "left").join(roots.select(F.col("node").alias("key"), "root"), "key", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("root", "key").alias("root"), "doc_id"))
    classes = texts.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    by_key = texts.join(classes, "root").select("key", "class_id", "links", F.col("root").alias("class_key"))
    return (signatures.select("doc_id", "text_hash", "key").join(by_key, "key", "left")
            .select("doc_id", "text_hash", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0).cast("long")).alias("links"), "class_key"))


def one_of_each(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each class of near duplicates.

    Texts without words stay, a repeated row once.
    """
    classes = ngram_classes(docs, **how).select(row_id("doc_id").alias("row_id"), "text_hash", "class_key")
    first = (classes.where("class_key IS NOT NULL").groupBy("class_key")
             .agg(F.min(F.struct("row_id", "text_hash")).alias("first")).select("first.*"))
    kept = first.unionAll(classes.where("class_key IS NULL").select("row_id", "text_hash"))
    return keyed_rows(docs).join(kept, ["row_id", "text_hash"], "left_semi").dropDuplicates(["row_id", "text_hash"]).select("row.*")
