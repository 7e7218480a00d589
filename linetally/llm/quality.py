"""A quality classifier that can be read: one lookup table for each feature, and a few for pairs.

The model is a generalised additive model. Feature values fall into bins, and the score of a text is
the sum of one table entry per feature and per chosen pair. The tables are learned by boosting in
turns: each round fits a shallow tree to one feature's bins, adds a small step of it to that
feature's table, and goes on to the next. Pairs are chosen and boosted on what is left after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import MULTIPLIERS, mixed, slices, text_bytes, word_ids
from linetally.llm.samples import labelled_sample

FEATURES = (
    "log_words", "word_bytes", "upper", "digits", "marks", "symbols", "other_letters", "lines",
    "distinct_words", "distinct_pairs", "same_as_last", "commonest_word", "lone_marks", "ends",
)
#: Fitting uses at most this many labelled rows.
MAX_TRAINING_ROWS = 20_000


def _classes() -> np.ndarray:
    """For each byte, which of the counted kinds it is."""
    kind = np.zeros(256, np.int64)
    kind[65:91], kind[48:58], kind[128:], kind[10] = 1, 2, 5, 6
    for mark in b".,;:!?'\"-()":
        kind[mark] = 3
    for mark in b"#$%&*+/<=>@[\\]^_`{|}~":
        kind[mark] = 4
    return kind


_KINDS = _classes()


def features(column: pa.Array) -> np.ndarray:
    """One row of figures per text, from all of its bytes and words.

    Only a slice of the texts is taken apart at a time, as the words take several times their bytes.
    """
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), len(FEATURES)))
    for begin, end in slices(offsets):
        own = offsets[begin : end + 1]
        _measure_texts(data[own[0] : own[-1]], own - own[0], out[begin:end])
    return out


def _measure_texts(data: np.ndarray, offsets: np.ndarray, out: np.ndarray) -> None:
    """Fills in the figures of some texts; rows of texts without words stay zero."""
    ids, at = word_ids(data, offsets)
    for row, (begin, end, first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), at[:-1].tolist(), at[1:].tolist())):
        words = last - first
        if not words:
            continue
        kinds = np.bincount(_KINDS[data[begin:end]], minlength=7)
        own = ids[first:last]
        ordered = np.sort(own)
        heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        pairs = np.sort(mixed(own[:-1] * MULTIPLIERS[1]) + own[1:])
        size = end - begin
        out[row] = (
            np.log1p(words), size / words, *(kinds[1:6] / size), kinds[6] / words,
            len(heads) / words, (1 + np.count_nonzero(pairs[1:] != pairs[:-1])) / words,
            np.count_nonzero(own[1:] == own[:-1]) / words, np.diff(np.append(heads, words)).max() / words,
            np.count_nonzero(np.isin(own, _LONE)) / words, kinds[3] / words,
        )


_LONE = word_ids(np.frombuffer(b"| - * #", np.uint8), np.array([0, 7]))[0]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``predict`` is a sum of their entries."""

    edges: list[np.ndarray]
    intercept: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    coarse: list[np.ndarray]

    def predict(self, values: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)]
        total = np.full(len(values), self.intercept)
        for table, own in zip(self.single, bins):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse[i][bins[i]], self.coarse[j][bins[j]]]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A step function over ordered bins: splits where the fit gains most, up to ``leaves`` leaves."""
    g, w = (np.concatenate(([0], np.cumsum(x))) for x in (gradient, weight))
    fit = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = (1e-9, 0)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                mid = np.arange(a + 1, b)
                gain = fit(a, mid) + fit(mid, b) - fit(a, b)
                gain[(w[mid] - w[a] < 2) | (w[b] - w[mid] < 2)] = 0
                best = max(best, (float(gain.max()), int(mid[gain.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two levels over a grid of bins: one cut through the grid, then one in each half."""
    best, out = -1.0, np.zeros_like(gradient)
    for g, w, back in ((gradient, weight, False), (gradient.T, weight.T, True)):
        for cut in range(1, len(g)):
            halves = [_shallow_tree(g[s].sum(0), w[s].sum(0), 2) for s in (slice(cut), slice(cut, None))]
            table = np.vstack([np.tile(halves[0], (cut, 1)), np.tile(halves[1], (len(g) - cut, 1))])
            gain = float((2 * table * g - table**2 * w).sum())
            if gain > best:
                best, out = gain, table.T if back else table
    return out


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 5, pair_rounds: int = 12) -> AdditiveModel:
    """Learns the tables from features and 0/1 labels. Without rows, every score is one half."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, 65)[1:-1])) if len(x) else np.zeros(0) for x in values.T]
    bins = [np.searchsorted(e, x, side="right") for e, x in zip(edges, values.T)]
    coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in edges]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {}, coarse)
    total = np.full(len(values), model.intercept)

    def left() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, np.maximum(chance * (1 - chance), 1e-6)

    for _ in range(rounds if len(values) else 0):
        for table, own in zip(model.single, bins):
            gradient, weight = left()
            step = rate * _shallow_tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += step
            total += step[own]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = coarse[i][bins[i]] * 8 + coarse[j][bins[j]]
        gradient, weight = left()
        return cell, np.bincount(cell, gradient, 64).reshape(8, 8), np.bincount(cell, weight, 64).reshape(8, 8)

    if len(values):
        gain = {x: float((g**2 / (w + 1)).sum()) for x in combinations(range(len(edges)), 2) for _, g, w in [grid(*x)]}
        for pair in sorted(gain, key=gain.get)[-pairs:]:
            model.pairs[pair] = np.zeros((8, 8))
        for _ in range(pair_rounds):
            for pair, table in model.pairs.items():
                cell, gradient, weight = grid(*pair)
                step = rate * _pair_tree(gradient, weight)
                table += step
                total += step.reshape(-1)[cell]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = features(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values), pa.list_(pa.float64()))], names=["label", "figures"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fits a model to at most ``max_rows`` labelled texts, picked by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and a 0/1 label; other labels take
    no part. Only the figures of the picked texts reach the driver.
    """
    measured = labelled_sample(docs, labels, label, max_rows).mapInArrow(_measure, "label int, figures array<double>")
    found = measured.toArrow().sort_by([("label", "ascending")])
    values = np.array(found.column("figures").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(values, found.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that a text is of good quality. Null and blank texts score as empty ones.

    A column of ``docs`` that is named like the score is replaced.
    """
    rest = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict(features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["_row", "_score"])

    rows = docs.select(F.struct(*rest).alias("_row"), F.col(text).cast("string").alias("_text"))
    scored = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _score double")
    return scored.select(*(F.col(f"_row.`{c}`").alias(c) for c in rest), F.col("_score").alias(into))
