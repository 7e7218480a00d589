"""Held-out accuracy, odd rows and gradients of the two text classifiers."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from linetally.llm import quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "word " * 60_000), (9005, "x" * 1_300_000)]


def made_up_texts(kind):
    """Invented texts: shouted or stuttered ones are bad; invented swear words with endings are toxic."""
    rng = random.Random(kind)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
    docs, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.choice([6, 30, 200]))]
        label = int(rng.random() < 0.3)
        if kind == "toxic" and label:
            words[rng.randrange(len(words))] = rng.choice(["grublix", "zofkar"]) + rng.choice(["", "a", "os", ","])
        if kind == "quality" and not label:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words for _ in range(5)]
        docs.append((i, " ".join(words)))
        labels.append((i, label))
    return docs, labels


@pytest.mark.parametrize("kind,module", [("quality", quality), ("toxic", toxicity)])
def test_held_out_accuracy(spark, kind, module):
    docs, labels = made_up_texts(kind)
    frame = spark.createDataFrame([(*d, "clash") for d in docs + ODD], "doc_id long, text string, score string").repartition(3)
    known = spark.createDataFrame([*labels, (9001, 1), (0, None)], f"doc_id long, {kind} int")
    model = module.train(frame, known.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in module.score(frame, model).collect()}
    assert len(scores) == len(docs) + len(ODD) and all(0 <= x <= 1 for x in scores.values())
    right = [(scores[i] >= 0.3) == label for i, label in labels if i % 3 == 0]
    assert sum(right) / len(right) > 0.95
    assert scores[9001] == scores[9002]
    if kind == "toxic":
        assert scores[9001] < 0.3
    empty = frame.limit(0)
    assert module.score(empty, module.train(empty, known)).collect() == []


@pytest.mark.parametrize("text", ["a", "ok", "no!", "fine"])
def test_texts_shorter_than_a_gram(text):
    texts, labels = pa.array(["a plain line", text, "grublix again"]), np.array([0.0, 0, 1])
    assert 0 <= toxicity.fit(texts, labels).predict(pa.array([text]))[0] <= 1


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    net = toxicity.Network()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, real = rng.normal(size=(5, 3, 4)), np.arange(5)[:, None] < np.array([5, 3, 1])
    x, labels = x * real[:, :, None], np.array([1.0, 0, 1])

    def loss():
        score = net.forward(x, real)
        return float(np.mean(np.logaddexp(0, score) - labels * score))

    for name, grad in net.gradients(x, real, labels).items():
        flat = net.weights[name].reshape(-1)
        for i in range(0, flat.size, 5):
            kept = flat[i]
            flat[i] = kept + 1e-3
            more = loss()
            flat[i] = kept - 1e-3
            less = loss()
            flat[i] = kept
            assert abs((more - less) / 2e-3 - grad.reshape(-1)[i]) < 1e-4, name


def test_figures_of_a_large_batch_take_little_memory():
    """Texts are taken apart slice by slice, with the same figures as one at a time."""
    texts = [f"Plain words, number {i}: " + "a b c d " * 4000 for i in range(200)] + [None, "", "one"]
    column = pa.array(texts)
    tracemalloc.start()
    found = quality.features(column)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 5 * column.nbytes
    some = [0, 57, 199, 200, 201, 202]
    assert (found[some] == np.concatenate([quality.features(column.slice(i, 1)) for i in some])).all()
