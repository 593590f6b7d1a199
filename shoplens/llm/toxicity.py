"""Toxicity of whole texts: a bidirectional gated recurrent network over windows of words.

Each word enters as the sum of a vector for the word and vectors for its runs
of four bytes, so unseen forms of a known stem are recognised. The network
reads every window in both directions, attention pools its states, and a text
is as toxic as its most toxic window. Windows of 64 words start every 32 words
until the end of the text. The network is trained here, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.labelled import labelled_texts
from shoplens.llm.quality import scored
from shoplens.llm.textbytes import TextSlice, ranges, running_sum, span_hashes, text_slices

WINDOW, STRIDE = 64, 32
BUCKETS = 1 << 15
INPUTS, STATES = 8, 8
GRAM = 4
DECAY = 0.003

LETTERS = np.zeros(256, dtype=bool)
LETTERS[128:] = True
for low, high in ("az", "AZ", "09"):
    LETTERS[ord(low):ord(high) + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of a slice: ``which`` distinct word stands where, and the features of the distinct ones."""

    which: np.ndarray
    first: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextSlice) -> Words:
        starts, ends, first = texts.words(LETTERS)
        total = running_sum(LOWER[texts.data])
        hashes, one, which = np.unique(span_hashes(total, starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[one], ends[one]
        count = np.maximum(ends - starts - GRAM + 1, 1) + 1
        bounds = np.concatenate([[0], np.cumsum(count)])
        at = ranges(starts - 1, count)
        grams = np.zeros(len(at), np.int64)
        inner = np.ones(len(at), bool)
        inner[bounds[:-1]] = False
        stop = np.minimum(at[inner] + GRAM, np.repeat(ends, count)[inner])
        grams[inner] = (span_hashes(total, at[inner], stop) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS
        grams[bounds[:-1]] = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        return cls(which, first, grams, bounds)

    def only(self, distinct: np.ndarray) -> Words:
        """The same with only some of the distinct words; the text is left out."""
        count = np.diff(self.bounds)[distinct]
        return Words(np.zeros(0, np.int64), np.zeros(1, np.int64), self.features[ranges(self.bounds[distinct], count)],
                     np.concatenate([[0], np.cumsum(count)]))

    def texts_with(self, chosen: np.ndarray) -> np.ndarray:
        """In how many of the chosen texts each feature occurs."""
        out = np.zeros(2 * BUCKETS, np.int64)
        for i in np.flatnonzero(chosen):
            words = np.unique(self.which[self.first[i]:self.first[i + 1]])
            out[np.unique(self.only(words).features)] += 1
        return out

    def suspicious(self, odds: np.ndarray, label: np.ndarray, chance: np.random.Generator) -> tuple[Words, np.ndarray, np.ndarray]:
        """Windows to learn from, with their words and labels: each text's most suspicious one, and random clean ones."""
        places, owner = self.windows()
        suspicion = np.append(np.maximum.reduceat(odds[self.features], self.bounds[:-1]), 0)
        order = np.lexsort([chance.random(len(owner)), -suspicion[places].max(axis=1), owner])
        top = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
        others = chance.permutation(len(owner))
        rows = np.concatenate([top, others[label[owner[others]] == 0][:2 * len(top)]])
        used = np.unique(places[rows][places[rows] >= 0])
        return self.only(used), np.where(places[rows] >= 0, np.searchsorted(used, places[rows]), -1), label[owner[rows]]

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Input vector of each distinct word."""
        return np.add.reduceat(vectors[self.features], self.bounds[:-1]) if len(self.features) else np.zeros((0, vectors.shape[1]), np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct word at each place of each window (-1 behind the end), and each window's text."""
        n = np.diff(self.first)
        count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1, 0)
        owner = np.repeat(np.arange(len(n)), count)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
        at = start[:, None] + np.arange(WINDOW)
        inside = at < n[owner][:, None]
        return np.where(inside, self.which[np.where(inside, at + self.first[owner][:, None], 0)], -1), owner


def _gates(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(x: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each place; ``x`` is (places, windows, 3 * states). ``trace`` keeps what training needs."""
    state = np.zeros((x.shape[1], STATES), np.float32)
    out = np.empty((*x.shape[:2], STATES), np.float32)
    for t in range(len(x)):
        own = state @ recurrent
        both = _gates(x[t, :, :2 * STATES] + own[:, :2 * STATES])
        keep, reset = both[:, :STATES], both[:, STATES:]
        new = np.tanh(x[t, :, 2 * STATES:] + reset * own[:, 2 * STATES:])
        if trace is not None:
            trace.append((state, keep, reset, new, own[:, 2 * STATES:]))
        state = state + mask[t][:, None] * (1 - keep) * (new - state)
        out[t] = state
    return out


def _read_back(grad: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    carried, weights = np.zeros_like(grad[0]), np.zeros_like(recurrent)
    out = np.empty((*grad.shape[:2], 3 * STATES), np.float32)
    for t in range(len(grad) - 1, -1, -1):
        state, keep, reset, new, own = trace[t]
        carried = carried + grad[t]
        moved = carried * mask[t][:, None]
        d_keep = moved * (state - new) * keep * (1 - keep)
        d_new = moved * (1 - keep) * (1 - new * new)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        out[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        weights += state.T @ d_own
        carried = carried - moved * (1 - keep) + d_own @ recurrent.T
    return out, weights


class ToxicityModel:
    """The network's weights by name, and the line that turns a text's highest output into a probability."""

    def __init__(self, seed: int = 1):
        chance = np.random.default_rng(seed)
        normal = lambda *shape, scale: chance.normal(0, scale, shape).astype(np.float32)
        self.w = {"vectors": normal(2 * BUCKETS, INPUTS, scale=0.05), "attend": normal(2 * STATES, scale=0.5),
                  "out": normal(2 * STATES, scale=0.5), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.w |= {f"{side}_in": normal(INPUTS, 3 * STATES, scale=0.4), f"{side}_own": normal(STATES, 3 * STATES, scale=0.3),
                       f"{side}_bias": np.zeros(3 * STATES, np.float32)}
        self.line = (1.0, 0.0)

    def _forward(self, inputs: np.ndarray, places: np.ndarray, traces: dict | None = None):
        mask = (places >= 0).astype(np.float32)
        states = []
        for side, step in (("ahead", 1), ("back", -1)):
            x = (inputs @ self.w[f"{side}_in"] + self.w[f"{side}_bias"])[places[::step]]
            trace = None if traces is None else traces.setdefault(side, [])
            states.append(_read(x, mask[::step], self.w[f"{side}_own"], trace)[::step])
        states = np.concatenate(states, axis=2)
        attention = np.exp(np.clip(states @ self.w["attend"], -30, 30)) * mask
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", attention, states)
        return pooled @ self.w["out"] + self.w["bias"][0], mask, states, attention, pooled

    def outputs(self, words: Words) -> np.ndarray:
        """Highest output among the windows of each text; -inf for a text without words."""
        best = np.full(len(words.first) - 1, -np.inf)
        places, owner = words.windows()
        inputs = words.inputs(self.w["vectors"])
        for low in range(0, len(owner), 2048):
            part = np.ascontiguousarray(places[low:low + 2048].T)
            np.maximum.at(best, owner[low:low + 2048], self._forward(inputs, part)[0])
        return best

    def gradients(self, words: Words, places: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss of windows; ``places`` is (places, windows)."""
        traces: dict[str, list] = {}
        used = np.unique(places[places >= 0])
        words, places = words.only(used), np.where(places >= 0, np.searchsorted(used, places), -1)
        inputs = words.inputs(self.w["vectors"])
        output, mask, states, attention, pooled = self._forward(inputs, places, traces)
        error = (_gates(output) - labels).astype(np.float32) / len(labels)
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.w["out"]
        d_attention = np.einsum("tbs,bs->tb", states, d_pooled)
        d_score = attention * (d_attention - (attention * d_attention).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbs->s", d_score, states)
        d_states = attention[:, :, None] * d_pooled + d_score[:, :, None] * self.w["attend"]
        d_inputs = np.zeros_like(inputs)
        for side, step, part in (("ahead", 1, slice(0, STATES)), ("back", -1, slice(STATES, None))):
            d_x, grad[f"{side}_own"] = _read_back(d_states[::step, :, part], mask[::step], self.w[f"{side}_own"], traces[side])
            at = places[::step].ravel()
            d_x = d_x.reshape(-1, 3 * STATES)[at >= 0]
            at = at[at >= 0]
            grad[f"{side}_bias"] = d_x.sum(axis=0)
            grad[f"{side}_in"] = inputs[at].T @ d_x
            np.add.at(d_inputs, at, d_x @ self.w[f"{side}_in"].T)
        grad["vectors"] = np.zeros_like(self.w["vectors"])
        np.add.at(grad["vectors"], words.features, np.repeat(d_inputs, np.diff(words.bounds), axis=0))
        return grad

    def train(self, words: Words, places: np.ndarray, labels: np.ndarray, epochs: int, seed: int) -> None:
        """Adam on shuffled batches of windows.

        Feature vectors decay, so features seen a few times say little, and the
        weights are averaged over all steps but those of the first third.
        """
        chance = np.random.default_rng(seed)
        mean, spread, average = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(3))
        step = averaged = 0
        for epoch in range(epochs):
            order = chance.permutation(len(labels))
            for low in range(0, len(order), 128):
                rows, step = order[low:low + 128], step + 1
                for name, g in self.gradients(words, np.ascontiguousarray(places[rows].T), labels[rows]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    spread[name] = 0.99 * spread[name] + 0.01 * g * g
                    self.w[name] -= 0.01 * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-7)
                self.w["vectors"] *= 1 - DECAY
                if epoch >= epochs // 3:
                    averaged += 1
                    for name, total in average.items():
                        total += (self.w[name] - total) / averaged
        self.w = average

    def score(self, texts: TextSlice) -> np.ndarray:
        slope, shift = self.line
        return _gates(np.clip(slope * self.outputs(Words.of(texts)) + shift, -30, 30))

    @classmethod
    def fit(cls, texts: pd.Series, labels: pd.Series, epochs: int = 3, seed: int = 1) -> ToxicityModel:
        """Learn from whole texts of which only some windows bear out the label.

        Features that stand out in toxic texts give the vectors a start and
        name the windows to learn from: in a toxic text the most suspicious
        one, in others that one and a random one.
        """
        if labels.nunique() < 2:
            raise ValueError("labelled texts of both kinds are needed")
        model, chance = cls(seed), np.random.default_rng(seed)
        parts = [(Words.of(part), labels.to_numpy(np.float32)[part.first:part.first + len(part)])
                 for part in text_slices(pa.array(texts, pa.string()))]
        toxic, clean = (sum(words.texts_with(label == kind) for words, label in parts) for kind in (1, 0))
        odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
        odds -= 1.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))  # what chance may have added
        odds = np.where(odds > 1, odds, 0)
        model.w["vectors"][:, 0] = odds / 4
        chosen = [words.suspicious(odds, label, chance) for words, label in parts if len(words.which)]
        features, places, kinds = zip(*chosen)
        offset = np.cumsum([0, *(len(words.bounds) - 1 for words in features)])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(words.bounds) for words in features]))])
        every = Words(np.zeros(0, np.int64), np.zeros(1, np.int64), np.concatenate([words.features for words in features]), bounds)
        model.train(every, np.concatenate([np.where(x >= 0, x + o, -1) for x, o in zip(places, offset)]), np.concatenate(kinds), epochs, seed)
        output = np.nan_to_num(np.concatenate([model.outputs(words) for words, _ in parts]), neginf=-10)
        label = labels.to_numpy(np.float32)
        slope, shift = 1.0, 0.0
        for _ in range(300):  # one-dimensional logistic regression of the label on the highest output
            error = _gates(slope * output + shift) - label
            slope, shift = max(0.1, slope - 0.05 * float((error * output).mean())), shift - 0.2 * float(error.mean())
        model.line = (slope, shift)
        return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """The columns of ``docs`` with ``held_out`` and ``score`` (0 to 1, higher: more toxic) added.

    The network learns from at most ``rows_per_class`` documents of each value
    of ``labels.toxic``. A text without words scores near 0. If all labels are
    alike, every score is that label, and 0 without any. An empty table gives
    an empty result.
    """
    sample = labelled_texts(docs, labels, "toxic", rows_per_class)
    if sample["label"].nunique() < 2:
        only = float(sample["label"].max()) if len(sample) else 0.0
        return scored(docs, lambda texts: np.full(len(texts), only))
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel.fit(sample["text"], sample["label"]))
    return scored(docs, lambda texts: model.value.score(texts))
