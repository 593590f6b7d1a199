"""Compressing vectors to one code of 16 entries for each of their parts.

Components become whole numbers, and each part position gets a codebook by
k-means: all parts take their nearest entry, then entries move to the mean of
their parts. Most parts keep their entry from round to round, so every part
carries its closest entries in order, a lower bound of the distance to each, and
one outer bound for all others (adaptive bounds after Drake and Hamerly). A move
of an entry loosens its bound; only entries that the bounds no longer prove to
be farther are measured again, in whole numbers, so that results are exact and
equal distances go to the lower index. How many entries are carried shrinks to
what the rounds turn out to need.

Each round writes the vectors and their bounds to the shared folder, in place of
those of the round before, and sums each entry's parts on the way. Only these
sums, a fixed number of them, reach the driver.

Vectors that are null or empty, or hold a null or non-finite component, are left
out, as are null ids and vectors of another length than most. Rows with the same
id are coded each by itself. With fewer than 16 vectors the codebooks have as
many entries as there are vectors; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.landing import delete_folder, landed
from shoplens.llm.vectors import element_sums, usable
from shoplens.session import run_dir

ENTRIES = 16
LARGEST = 1 << 28  # of a component as a whole number, so that sums of squares fit a long
SLACK = 1e-6  # relative; more than the bounds lose by being kept as 32-bit numbers
STATE = "id long, label string, whole array<int>, near array<smallint>, bounds array<float>, sums array<long>"
CODES = "id long, label string, code array<int>, error long"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances (parts x entries) in whole numbers; ``entries`` may differ from part to part."""
    return ((parts[:, None, :] - entries) ** 2).sum(axis=2)


# What is known of the parts at one position: ``near`` (parts x carried) holds
# their closest entries, the one taken first. ``low`` has one column more: an
# upper bound of the first distance, lower bounds of the others, and at the end
# one for all entries that are not in ``near``.


def measured(parts: np.ndarray, book: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray]:
    """``near`` and ``low`` from the distances to all entries."""
    exact = distances(parts, book[None])
    order = np.argsort(exact, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(exact, order, axis=1))
    return order[:, :carried], np.hstack([roots, np.full((len(parts), 1), np.inf)])[:, :carried + 1]


def loosened(near: np.ndarray, low: np.ndarray, moves: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray]:
    """``near`` and ``low`` after entry i has moved by ``moves[i]``, cut to ``carried`` entries."""
    most = np.full((len(near), 1), moves.max())
    low = low - np.hstack([-moves[near[:, :1]], moves[near[:, 1:]], most])
    low[:, 0] *= 1 + SLACK
    low[:, 1:] = np.maximum(low[:, 1:] * (1 - SLACK) - 2 * SLACK * most, 0)
    # Let each bound hold for all later entries too; then any of them can be the outer one.
    low[:, 1:] = np.minimum.accumulate(low[:, :0:-1], axis=1)[:, ::-1]
    return near[:, :carried], low[:, :carried + 1]


def reassigned(parts: np.ndarray, book: np.ndarray, near: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Bring ``near`` and ``low`` up to date, in place; returns how many entries each part had to consider."""
    unsure = np.flatnonzero(low[:, 1] <= low[:, 0])
    low[unsure, 0] = np.sqrt(distances(parts[unsure], book[near[unsure, :1]])[:, 0]) * (1 + SLACK)
    farther = low[:, 1:] > low[:, :1]
    needed = np.where(farther.any(axis=1), farther.argmax(axis=1) + 1, len(book))
    for count in np.unique(needed[needed > 1]):
        rows = np.flatnonzero(needed == count)
        if count == len(book):
            near[rows], low[rows] = measured(parts[rows], book, near.shape[1])
            continue
        some = near[rows, :count]
        exact = distances(parts[rows], book[some])
        order = np.lexsort([some, exact])
        near[rows, :count] = np.take_along_axis(some, order, axis=1)
        low[rows, :count] = np.sqrt(np.take_along_axis(exact, order, axis=1))
    return needed


def _assigned(batch: pd.DataFrame, books: np.ndarray, moves: np.ndarray | None, carried: int) -> tuple:
    """The parts of a batch (rows x positions x width), ``near`` and ``low`` of each position, and the needs' counts."""
    positions, entries, width = books.shape
    parts = np.stack(batch["whole"].to_numpy()).astype(np.int64).reshape(len(batch), positions, width)
    counts = np.zeros(entries + 1, np.int64)
    if moves is None:
        known = [measured(parts[:, at], books[at], carried) for at in range(positions)]
        return parts, *(np.stack(x, axis=1) for x in zip(*known)), counts
    nears = np.stack(batch["near"].to_numpy()).astype(np.int64).reshape(len(batch), positions, -1)
    lows = np.stack(batch["bounds"].to_numpy()).astype(float).reshape(len(batch), positions, -1)
    known = []
    for at in range(positions):
        near, low = (x.copy() for x in loosened(nears[:, at], lows[:, at], moves[at], carried))
        counts += np.bincount(reassigned(parts[:, at], books[at], near, low), minlength=entries + 1)
        known.append((near, low))
    return parts, *(np.stack(x, axis=1) for x in zip(*known)), counts


def _round(books: np.ndarray, moves: np.ndarray | None, carried: int):
    """One round for a task: its rows with their new bounds, then a row of sums.

    The sums are, for each position and entry, the sum of its parts and their
    number; behind them, how many parts had to consider 0, 1, 2, ... entries.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        positions, entries, width = books.shape
        sums, needs = np.zeros((positions, entries, width + 1), np.int64), np.zeros(entries + 1, np.int64)
        for batch in batches:
            parts, near, low, counts = _assigned(batch, books, moves, carried)
            for at in range(positions):
                np.add.at(sums[at, :, :width], near[:, at, 0], parts[:, at])
                sums[at, :, width] += np.bincount(near[:, at, 0], minlength=entries)
            needs += counts
            yield batch.assign(near=list(near.reshape(len(batch), -1).astype(np.int16)),
                               bounds=list(low.reshape(len(batch), -1).astype(np.float32)), sums=None)
        yield pd.DataFrame({"id": [None], "label": None, "whole": None, "near": None, "bounds": None,
                            "sums": [np.concatenate([sums.ravel(), needs])]})
    return run


def _coded(books: np.ndarray, moves: np.ndarray | None, carried: int):
    """The last assignment: codes and exact squared distances."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, near, _, _ = _assigned(batch, books, moves, carried)
            code = near[:, :, 0]
            error = ((parts - books[np.arange(len(books)), code]) ** 2).sum(axis=(1, 2))
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "code": list(code.astype(np.int32)), "error": error})
    return run


def coded_vectors(vectors: DataFrame, positions: int = 8, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Columns id, label, code (an entry's index for each position) and error, and the codebooks.

    ``vectors`` has columns id, vector and label, which is passed on as text.
    Components become floor(scale * component). The codebooks (positions x
    entries x width) start as the vectors of the smallest ids. ``error`` is the
    squared distance between the whole numbers and the entries taken.
    """
    spark = vectors.sparkSession
    usual = usable(vectors, keep=("label",))
    whole = F.transform("vector", lambda x: F.when(
        F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(F.raise_error(F.lit("component too large"))).cast("int"))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in
             (("near", "array<smallint>"), ("bounds", "array<float>"), ("sums", "array<long>"))]
    state = landed(usual.select("id", F.col("label").cast("string").alias("label"), whole.alias("whole"), *empty), "whole-vectors")
    first = state.orderBy("id", "whole").select("whole").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], CODES), np.zeros((positions, 0, 0), np.int64)
    books = np.array([row["whole"] for row in first], np.int64).reshape(len(first), positions, -1).swapaxes(0, 1)
    moves, carried, folder = None, max(1, len(first) // 2), run_dir(spark, "vector-rounds")
    for turn in range(rounds):
        state.where("sums IS NULL").mapInPandas(_round(books, moves, carried), STATE).write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{turn}")
        if turn:
            delete_folder(spark, f"{folder}/{turn - 1}")
        totals = element_sums(state.where("sums IS NOT NULL"), "sums")
        sums = totals[:-len(first) - 1].reshape(*books.shape[:2], -1)
        number = sums[:, :, -1:]
        new = np.where(number > 0, sums[:, :, :-1] // np.maximum(number, 1), books)
        moves, books = np.sqrt(((new - books) ** 2).sum(axis=2)), new
        needs = totals[-len(first) - 1:-1]
        if turn:  # carry what 99 % of the parts needed, of those that needed fewer than all
            carried = int(np.clip(np.searchsorted(needs.cumsum(), 0.99 * needs.sum()), min(2, carried), carried))
    return landed(state.where("sums IS NULL").mapInPandas(_coded(books, moves, carried), CODES), "vector-codes"), books
