"""Removal of long passages that occur more than once anywhere in a corpus.

Every string of ``length`` bytes has an anchor: the 128-byte gram with the
smallest hash in it. Equal strings have equal anchors at equal places, so
neighbouring strings with one anchor form a stretch, and only stretches whose
anchor occurs again can hold a repeat. Stretches that are equal as a whole are
settled by their hashes. The different ones are brought together by anchor and
ordered by a suffix array built by induced sorting; a string that shares its
first ``length`` bytes with its neighbour in that order is a repeat. An anchor
with more different stretches than one shard takes is divided into its single
strings, which meet by their hashes, so no task has to hold a whole anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.suffix_sort import suffix_array
from shoplens.llm.textbytes import TextSlice, ranges as number_ranges, running_sum, span_hashes, text_slices
from shoplens.operators.skew import splittable

GRAM = 128
SHARD_BYTES = 4 << 20
CHUNK = 1 << 22
PLACE = np.uint64((1 << 24) - 1)
STRETCH = "doc_id long, text_hash long, start long, strings long, anchor long, stretch long"


def _stretches(texts: TextSlice, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text index, start, number of strings, anchor hash and own hash of every stretch."""
    data, total = texts.data, texts.total
    width = length - GRAM + 1
    for low in range(0, len(data) - length + 1, CHUNK):
        n = min(CHUNK, len(data) - length + 1 - low)
        grams = np.arange(low, low + n + width - 1)
        hashes = span_hashes(total, grams, grams + GRAM)
        key = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max)
        padded[:len(key)] = key
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & PLACE).astype(np.int64)
        owner = np.searchsorted(texts.bounds, np.arange(low, low + n), side="right") - 1
        whole = np.arange(low, low + n) + length <= texts.bounds[owner + 1]
        new = np.ones(n, bool)
        new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        count = np.diff(first, append=n)
        first, count = first[whole[first]], count[whole[first]]
        start = first + low
        yield (owner[first], start - texts.bounds[owner[first]], count, hashes[place[first]],
               span_hashes(total, start, start + count + length - 1))


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                for owner, start, count, anchor, stretch in _stretches(texts, length):
                    rows = pa.array(owner + texts.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(start),
                         pa.array(count), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                        names=["doc_id", "text_hash", "start", "strings", "anchor", "stretch"])
    return run


def _cut_out(length: int):
    """The bytes of the stretches listed beside each text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc, digest, x["start"], x["anchor"], text[x["start"]:x["start"] + x["strings"] + length - 1])
                    for doc, digest, text, wanted in zip(frame["doc_id"], frame["text_hash"], frame["bytes"], frame["wanted"])
                    for x in wanted]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "anchor", "bytes"]).astype({"doc_id": "Int64"})
    return run


def _repeats(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of repeated strings among the stretches of whole anchors."""
    pieces = [np.frombuffer(x, np.uint8) for x in shard["bytes"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
    text = np.concatenate(pieces)
    order = suffix_array(text, length)
    whole = np.zeros(len(text), bool)
    for low, high in zip(bounds[:-1], bounds[1:]):
        whole[low:high - length + 1] = True
    order = order[whole[order]]
    hashes = span_hashes(running_sum(text), order, order + length)
    same = hashes[1:] == hashes[:-1]  # common prefix with the suffix before: at least ``length``
    again = np.zeros(len(text) + 1, np.int8)
    again[order[1:][same]] = 1
    again[order[:-1][same]] = 1
    again[bounds[1:] - 1] = 0  # the last bytes start no whole string: runs end inside their stretch
    edge = np.diff(again, prepend=0)
    low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    at = np.searchsorted(bounds, low, side="right") - 1
    found = shard.iloc[at][["doc_id", "text_hash", "start"]].reset_index(drop=True)
    begin = found["start"] + (low - bounds[at])
    return pd.DataFrame({"doc_id": found["doc_id"], "text_hash": found["text_hash"],
                         "begin": begin, "finish": begin + (high - low) + length - 1})


def _sort_shards(length: int):
    """Gather rows sorted by anchor into shards that hold each anchor whole."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            if frame.empty:
                continue
            frame = frame.astype({"doc_id": "Int64"})
            anchor = frame["anchor"].to_numpy()
            total = np.concatenate([[0], np.cumsum(frame["bytes"].str.len())])
            begin = 0
            for end in np.flatnonzero(np.diff(anchor, prepend=held[-1]["anchor"].iloc[-1] if held else anchor[0])):
                if size + total[end] - total[begin] >= SHARD_BYTES:
                    yield _repeats(pd.concat([*held, frame.iloc[begin:end]]), length)
                    held, size, begin = [], 0, end
            held.append(frame.iloc[begin:])
            size += total[-1] - total[begin]
        if held:
            yield _repeats(pd.concat(held), length)
    return run


def _single_strings(length: int):
    """Place and hash of every string of the stretches."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 1000):
                some = frame.iloc[low:low + 1000]
                size = some["bytes"].str.len().to_numpy().astype(np.int64)
                count, first = size - length + 1, np.cumsum(size) - size
                at, row = number_ranges(first, count), np.repeat(np.arange(len(some)), count)
                total = running_sum(np.frombuffer(b"".join(some["bytes"]), np.uint8))
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64").array[row], "text_hash": some["text_hash"].to_numpy()[row],
                                    "begin": some["start"].to_numpy()[row] + at - first[row],
                                    "string": span_hashes(total, at, at + length).view(np.int64)})
    return run


def _without(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each text's repeated ranges and keep the bytes outside them."""
    for frame in frames:
        kept, spans = [], []
        for text, ranges in zip(frame["bytes"], frame["ranges"]):
            merged: list[list[int]] = []
            for begin, finish in sorted((x["begin"], x["finish"]) for x in ranges) if ranges is not None else ():
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], finish)
                else:
                    merged.append([begin, finish])
            cuts = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            spans.append([{"begin": a, "finish": b} for a, b in merged])
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_bytes": frame["bytes"].str.len(), "kept": kept, "spans": spans})


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (its remaining bytes) and spans (what was removed).

    A byte goes if it is covered by a string of ``length`` UTF-8 bytes that
    also starts anywhere else in the corpus, the same text included. Strings
    do not cross documents and are judged on the input, so every occurrence
    goes. A null text is empty; repeated rows repeat each other.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                         F.coalesce("text", F.lit("")).alias("text"))
    stretches = landed(source.mapInArrow(_find_stretches(length), STRETCH), "stretches")
    again = (stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
             .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")))
    shared = landed(stretches.join(splittable(again, "anchor"), "anchor"), "shared-stretches")
    kinds = (shared.where("differ").groupBy("anchor", "stretch")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start", "strings")).alias("one")))
    kinds = landed(kinds, "different-stretches")
    crowded = landed(kinds.groupBy("anchor").agg(F.sum(F.col("one.strings") + length - 1).alias("held"))
                     .where(F.col("held") > SHARD_BYTES).select("anchor"), "crowded-anchors")
    twice = landed(kinds.where("n > 1").select("anchor", "stretch"), "repeated-stretches")  # if small, it is broadcast
    whole = (shared.where("NOT differ").select("doc_id", "text_hash", "start", "strings")
             .unionAll(shared.where("differ").join(twice, ["anchor", "stretch"])
                       .select("doc_id", "text_hash", "start", "strings"))
             .select("doc_id", "text_hash", F.col("start").alias("begin"),
                     (F.col("start") + F.col("strings") + length - 1).alias("finish")))
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))

    def cut(some: DataFrame) -> DataFrame:
        wanted = (some.select("anchor", "one.*").groupBy("doc_id", "text_hash")
                  .agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("wanted")))
        return (source.alias("s").join(wanted.alias("w"), same("s", "w"))
                .select("s.doc_id", "s.text_hash", F.encode("s.text", "UTF-8").alias("bytes"), "w.wanted")
                .mapInPandas(_cut_out(length), "doc_id long, text_hash long, start long, anchor long, bytes binary"))

    partly = (cut(kinds.join(crowded, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
              .mapInPandas(_sort_shards(length), "doc_id long, text_hash long, begin long, finish long"))
    found = whole.unionAll(partly)
    if not crowded.isEmpty():
        strings = landed(cut(kinds.join(crowded, "anchor")).mapInPandas(
            _single_strings(length), "doc_id long, text_hash long, begin long, string long"), "single-strings")
        twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
        found = found.unionAll(strings.join(splittable(twice, "string"), "string")
                               .select("doc_id", "text_hash", "begin", (F.col("begin") + length).alias("finish")))
    ranges = landed(found, "repeats").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("begin", "finish")).alias("ranges"))
    return (source.alias("s").join(ranges.alias("r"), same("s", "r"), "left")
            .select("s.doc_id", F.encode("s.text", "UTF-8").alias("bytes"), "r.ranges")
            .mapInPandas(_without, "doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,finish:long>>"))
