"""A toxicity classifier that reads each text in overlapping windows.

Every word becomes a few figures: how strongly the word itself, and the character grams in it, point
to toxic texts among the labelled ones. A gated recurrent network reads a window of words forwards
and backwards, attention weighs its states, and the weighted state gives the window's score. A text
is as toxic as its worst window. The network is small and trained in numpy on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import BYTE_IDS, MULTIPLIERS, mixed, text_bytes, word_ids, word_starts
from linetally.llm.samples import labelled_sample

#: Training uses at most this many labelled rows, of texts of at most this many characters.
MAX_TRAINING_ROWS, MAX_TRAINING_CHARS = 3_000, 20_000
#: Words in a window, and words from the start of one window to the start of the next.
WINDOW, STRIDE = 32, 24
_WORD_BITS, _GRAM_BITS, _GRAM = 20, 18, 5
_INPUTS, _STATES = 4, 8
_TRIM = np.isin(np.arange(256), list(b".,;:!?'\"-()"))


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of each word and of the character gram at each byte, the words' starts and offsets.

    Punctuation counts as a blank, so a word is found with or without it.
    """
    data = np.where(_TRIM[data], np.uint8(32), data)
    ids, at = word_ids(data, offsets)
    folded = np.where((data >= 65) & (data < 91), data + np.uint8(32), data)
    gram = np.zeros(len(data), np.uint64)
    value = BYTE_IDS[folded]
    for k in range(min(_GRAM, len(data))):
        gram[: len(data) - k] += value[k:] * MULTIPLIERS[k]
    gram = (mixed(gram) >> np.uint64(64 - _GRAM_BITS)).astype(np.int32)
    return (ids >> np.uint64(64 - _WORD_BITS)).astype(np.int32), gram, word_starts(data, offsets), at


@dataclass
class Lexicon:
    """How strongly each word slot and each gram slot points to toxic texts."""

    words: np.ndarray
    grams: np.ndarray

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row of inputs for each word, and the offsets of the texts' words."""
        words, grams, starts, at = _slots(data, offsets)
        out = np.zeros((len(words), _INPUTS), np.float32)
        if len(words):
            by_byte = self.grams[grams]
            out[:, 0] = self.words[words]
            out[:, 1] = np.maximum.reduceat(by_byte, starts)
            out[:, 2] = by_byte[starts]
            out[:, 3] = by_byte[np.maximum(starts - 1, 0)]
        return out, at


def _lexicon(slots: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Lexicon:
    """Smoothed log odds per slot, from the number of texts of each label that use it."""

    def odds(column: int, bits: int) -> np.ndarray:
        seen = np.zeros((2, 1 << bits))
        for own, label in zip(slots, labels.astype(int)):
            seen[label, np.unique(own[column])] += 1
        share = (labels.sum() + 1) / (len(labels) + 2)
        total = seen.sum(0)
        chance = (seen[1] + 4 * share) / (total + 4)
        value = np.log(chance / (1 - chance)) - np.log(share / (1 - share))
        return np.clip(value / 2, -1, 3).astype(np.float32)

    return Lexicon(odds(0, _WORD_BITS), odds(1, _GRAM_BITS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """Two gated recurrent layers in opposite directions, attention pooling and one output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"look": make(2 * _STATES), "out": make(2 * _STATES), "bias": np.full(1, -2, np.float32)}
        for way in "fb":
            self.weights |= {way + "x": make(_INPUTS, 3 * _STATES), way + "h": make(_STATES, 3 * _STATES), way + "0": np.zeros(3 * _STATES, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False):
        """Scores of windows (words, windows, inputs); ``real`` marks the words that are no padding."""
        steps, count, _ = x.shape
        states = np.zeros((steps, count, 2 * _STATES), np.float32)
        trace = {}
        n = _STATES
        for way, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            inputs = x @ self.weights[way + "x"] + self.weights[way + "0"]
            state = np.zeros((count, n), np.float32)
            for t in order:
                past = state @ self.weights[way + "h"]
                gates = _sigmoid(inputs[t, :, : 2 * n] + past[:, : 2 * n])
                new = np.tanh(inputs[t, :, 2 * n :] + gates[:, n:] * past[:, 2 * n :])
                last, hold = state, np.where(real[t][:, None], gates[:, :n], np.float32(1))
                state = new + hold * (state - new)
                if keep:
                    trace[way, t] = (last, past, gates, new, hold)
                states[t, :, :n] = state if way == "f" else states[t, :, :n]
                if way == "b":
                    states[t, :, n:] = state
        weight = np.where(real, np.exp(np.clip(states @ self.weights["look"], -20, 20)), np.float32(0))
        weight /= weight.sum(0) + np.float32(1e-9)
        pooled = np.einsum("tn,tns->ns", weight, states)
        score = pooled @ self.weights["out"] + self.weights["bias"]
        return (score, states, weight, pooled, trace) if keep else score

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        score, states, weight, pooled, trace = self.forward(x, real, keep=True)
        n = _STATES
        error = ((_sigmoid(score) - labels) / len(labels)).astype(np.float32)
        grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.weights["out"]
        d_weight = np.einsum("ns,tns->tn", d_pooled, states)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        grad["look"] = np.einsum("tn,tns->s", d_look, states)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.weights["look"]
        for way, order in (("f", range(len(x) - 1, -1, -1)), ("b", range(len(x)))):
            hidden = self.weights[way + "h"]
            grad |= {way + k: np.zeros_like(self.weights[way + k]) for k in "xh0"}
            carry = np.zeros((x.shape[1], n), np.float32)
            for t in order:
                last, past, gates, new, hold = trace[way, t]
                d = carry + (d_states[t, :, :n] if way == "f" else d_states[t, :, n:])
                d_new = d * (1 - hold) * (1 - new**2)
                d_hold = d * (last - new) * gates[:, :n] * (1 - gates[:, :n]) * real[t][:, None]
                d_reset = d_new * past[:, 2 * n :] * gates[:, n:] * (1 - gates[:, n:])
                d_in = np.concatenate((d_hold, d_reset, d_new), 1)
                d_past = np.concatenate((d_hold, d_reset, d_new * gates[:, n:]), 1)
                grad[way + "x"] += x[t].T @ d_in
                grad[way + "0"] += d_in.sum(0)
                grad[way + "h"] += last.T @ d_past
                carry = d * hold + d_past @ hidden.T
        return grad

    def fit(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for begin in range(0, len(order), 128):
                some, step = order[begin : begin + 128], step + 1
                for k, g in self.gradients(x[:, some], real[:, some], labels[some]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g**2 - second[k])
                    self.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of every window, and the text it belongs to; every text has one at least."""
    sizes = np.diff(at)
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return at[text] + place * STRIDE, at[text + 1], text


def _gather(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = first[None, :] + np.arange(WINDOW)[:, None]
    real = word < end
    if not len(inputs):
        return np.zeros((*word.shape, _INPUTS), np.float32), real
    return inputs[np.minimum(word, len(inputs) - 1)] * real[:, :, None], real


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    network: Network

    def worst(self, data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon | None = None):
        """Score of each text's worst window, with that window's inputs."""
        inputs, at = (lexicon or self.lexicon).read(data, offsets)
        first, end, text = _windows(at)
        scores = np.concatenate([self.network.forward(*_gather(inputs, first[i : i + 4096], end[i : i + 4096])) for i in range(0, len(first), 4096)])
        order = np.lexsort((-scores, text))
        top = order[np.concatenate(([True], np.diff(text[order]) > 0))]
        return scores[top], _gather(inputs, first[top], end[top])

    def predict(self, column: pa.Array) -> np.ndarray:
        """Chance, 0 to 1, that each text is toxic; works through the texts in slices of limited size."""
        data, offsets = text_bytes(column)
        out = np.zeros(len(column))
        begin = 0
        while begin < len(column):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + (1 << 20), side="right")) - 1)
            scores, _ = self.worst(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            out[begin:end] = 1 / (1 + np.exp(-scores.astype(float)))
            begin = end
        return out


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Trains on texts with 0/1 labels.

    While it trains, each half of the texts is read with the other half's lexicon; otherwise the
    network would learn to trust words that it knows from one text only. Each round picks every
    text's worst window by the network so far and fits the network to those. Windows without words
    are shown as harmless.
    """
    data, offsets = text_bytes(texts)
    slots = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        words, grams, _, _ = _slots(data[begin:end], np.array([0, end - begin]))
        slots.append((words, grams))
    half = np.arange(len(labels)) % 2
    model = ToxicityModel(_lexicon(slots, labels), Network())
    if not len(labels):
        return model
    other = [_lexicon([s for s, h in zip(slots, half) if h != side], labels[half != side]) for side in (0, 1)]
    for turn in range(rounds):
        parts = []
        for side in (0, 1):
            rows = np.flatnonzero(half == side)
            if not len(rows):
                continue
            column = texts.take(pa.array(rows))
            own, at = text_bytes(column)
            if turn:
                x, real = model.worst(own, at, other[side])[1]
            else:
                inputs, words = other[side].read(own, at)
                first, end, text = _windows(words)
                everything, known = _gather(inputs, first, end)
                order = np.lexsort((-everything[:, :, :2].sum(2).max(0), text))
                top = order[np.concatenate(([True], np.diff(text[order]) > 0))]
                x, real = everything[:, top], known[:, top]
            parts.append((x, real, labels[rows]))
        x, real, wanted = (np.concatenate(p, axis=-1 if i == 2 else 1) for i, p in enumerate(zip(*parts)))
        blank = 1 + len(wanted) // 20
        x, real = (np.concatenate((part, np.zeros((WINDOW, blank, *part.shape[2:]), part.dtype)), 1) for part in (x, real))
        wanted = np.concatenate((wanted, np.zeros(blank))).astype(np.float32)
        model.network.fit(x, real, wanted, epochs=4, rate=0.01 if turn < rounds - 1 else 0.003)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fits a model to at most ``max_rows`` labelled texts, picked by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1 label; other labels take
    no part. Texts longer than ``MAX_TRAINING_CHARS`` are left out of the sample, so its size is
    bounded; they are scored whole like all others.
    """
    short = docs.where(F.length("text") <= MAX_TRAINING_CHARS)
    sample = labelled_sample(short, labels, label, max_rows).toArrow().sort_by([("text", "ascending")])
    return fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that a text is toxic. Null and blank texts score as empty ones.

    A column of ``docs`` that is named like the score is replaced.
    """
    rest = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(batch.column(1)))], names=["_row", "_score"])

    rows = docs.select(F.struct(*rest).alias("_row"), F.col(text).cast("string").alias("_text"))
    scored = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _score double")
    return scored.select(*(F.col(f"_row.`{c}`").alias(c) for c in rest), F.col("_score").alias(into))
