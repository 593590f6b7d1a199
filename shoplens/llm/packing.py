"""Packing documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm: a solution is a set of sequences, and crossover
puts whole well-filled sequences of one parent into the other, drops the
sequences that now hold a document twice, and best-fits the documents this
displaces. The pieces are dealt into shards of bounded size. Each shard evolves
on several islands in tasks of their own, between which the best solution
migrates. What the worst-filled sequences of all shards hold is then packed
once more together, so that a shard's last sequence costs nothing.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import landed
from shoplens.llm.textbytes import text_slices
from shoplens.llm.tokens import encoder

RANK_FILE = "byte_bpe_50k.tiktoken"
POPULATION = 4
GENERATIONS = 6

Solution = list[list[int]]


def _pieces(rank_file: str, capacity: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_slices(batch.column("text")):
                ids, first = encoder(rank_file).encode(texts)
                for i in range(len(texts)):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(separator)).astype("<u4")
                    ends = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = end - capacity if piece else 0
                        rows.append((texts.first + i, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenise every text, end it with ``separator``, and cut only what is longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32. All pieces of a long
    text but its first are full. A null text is an empty one: its separator.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(rank_file, capacity, separator), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(solution: Solution, items: list[int], length: list[int], capacity: int) -> Solution:
    """Put each item, longest first, where it leaves the least room; open a sequence where it fits none."""
    rooms: dict[int, list[int]] = {}
    open_rooms = 0
    for k, members in enumerate(solution):
        room = capacity - sum(length[i] for i in members)
        rooms.setdefault(room, []).append(k)
        open_rooms |= 1 << room
    for i in sorted(items, key=length.__getitem__, reverse=True):
        fits = open_rooms >> length[i]
        if fits:
            room = length[i] + (fits & -fits).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            solution[k].append(i)
        else:
            room, k = capacity, len(solution)
            solution.append([i])
        rooms.setdefault(room - length[i], []).append(k)
        open_rooms |= 1 << (room - length[i])
    return solution


def cross(mine: Solution, other: Solution, length: list[int], capacity: int, chance: random.Random) -> Solution:
    """Inject well-filled sequences of ``other`` into ``mine`` and best-fit what that displaces."""
    filled = sorted(other, key=lambda members: sum(length[i] for i in members), reverse=True)
    chosen = [members for members in filled[:max(1, len(filled) * 3 // 4)] if chance.random() < 0.5] or filled[:1]
    taken = {i for members in chosen for i in members}
    kept, displaced = [list(members) for members in chosen], []
    for members in mine:
        if taken.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [i for i in members if i not in taken]
    return best_fit(kept, displaced, length, capacity)


def evolve(length: list[int], capacity: int, elites: list[Solution], seed: int) -> Solution:
    """The best solution after some generations, started from ``elites`` and perturbed best-fit packings."""
    chance = random.Random(seed)
    least = -(-sum(length) // capacity)
    worth = lambda s: (-len(s), sum(sum(length[i] for i in members) ** 2 for members in s))
    people = elites or [best_fit([], list(range(len(length))), length, capacity)]
    if min(map(len, people)) > least:
        while len(people) < POPULATION:
            early = [i for i in range(len(length)) if chance.random() < 0.2]
            late = set(range(len(length))).difference(early)
            people = [*people, best_fit(best_fit([], early, length, capacity), list(late), length, capacity)]
        people.sort(key=worth, reverse=True)
        for _ in range(GENERATIONS):
            if len(people[0]) == least:
                break
            mother, father = chance.sample(people, 2)
            people = sorted([*people, cross(mother, father, length, capacity, chance)], key=worth, reverse=True)[:POPULATION]
    return max(people, key=worth)


def _solution(places: pd.Series) -> Solution:
    return [list(rows) for rows in pd.Series(range(len(places))).groupby(places.to_numpy()).agg(list)]


def _evolve_island(columns: list[str], capacity: int, epoch: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["guest", *columns], ignore_index=True)
        own = frame[frame["guest"] == 0]
        elites = [_solution(rows["place"]) for _, rows in frame.groupby("guest")] if epoch else []
        seed = hash((int(frame["shard"].iloc[0]), int(frame["island"].iloc[0]), epoch))
        place = np.zeros(len(own), np.int64)
        for k, members in enumerate(evolve(own["length"].tolist(), capacity, elites, seed)):
            place[members] = k
        return own.assign(place=place)
    return run


def _settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Keep the island with the fewest sequences and lay each sequence out."""
    best = frame.groupby("island")["place"].max().idxmin()
    frame = frame[frame["island"] == best].sort_values(["place", "length"])
    after = frame.groupby("place")["length"].cumsum()
    return frame.assign(offset=after - frame["length"], filled=frame.groupby("place")["length"].transform("sum"))


def _pack_once(pieces: DataFrame, shards: int, capacity: int, islands: int, epochs: int) -> DataFrame:
    columns = pieces.columns
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", shard long, island int, guest int, place long"
    rows = pieces.select("*", F.pmod(F.xxhash64(*columns), F.lit(shards)).alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.lit(0).alias("guest"), F.lit(0).cast("long").alias("place"))
    for epoch in range(epochs):
        rows = rows.groupBy("shard", "island").applyInPandas(_evolve_island(columns, capacity, epoch), fields)
        if epoch < epochs - 1:  # the best solution stays and also moves to the next island
            rows = rows.withColumn("to", F.explode(F.array(
                F.struct("island", F.lit(0).alias("guest")),
                F.struct(((F.col("island") + 1) % islands).alias("island"), F.lit(1).alias("guest"))))
            ).select(*columns, "shard", "to.*", "place")
    return rows.groupBy("shard").applyInPandas(_settle, fields + ", offset long, filled long")


def pack(pieces: DataFrame, capacity: int = 2048, islands: int = 2, epochs: int = 2, shard_rows: int = 8192) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens (column ``length``).

    Every piece is placed once, and a sequence has no gaps from offset 0.
    """
    pieces = landed(pieces, "pieces")
    columns = pieces.columns
    shards = -(-pieces.count() // shard_rows) or 1
    first = landed(_pack_once(pieces, shards, capacity, islands, epochs), "packed")
    # A shard's sequences that waste more than a hundredth are packed again with those of all others.
    loose = first.where(F.col("filled") * 100 < capacity * 99)
    again = _pack_once(loose.select(*columns), -(-loose.count() // shard_rows) or 1, capacity, islands, epochs)
    number = lambda level: ((F.col("shard") * 2 + level) * (1 << 24) + F.col("place")).alias("sequence_id")
    return (first.where(F.col("filled") * 100 >= capacity * 99).select(*columns, number(0), "offset")
            .unionAll(again.select(*columns, number(1), "offset")))
