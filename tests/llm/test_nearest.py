"""Highest inner products against a search over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from linetally.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("block", [4096, 3])
def test_ranks_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(301, rows[0][1]), (302, rows[0][1]), (303, None), (304, []), (305, [1.0, None]), (306, [float("nan")] * 16), (307, [float("inf")] * 16), (308, [0.5, -0.5])]
    vectors = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA).repartition(4)
    asked = vectors.where("vec_id % 20 = 0 or vec_id > 300")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest.top_products(vectors, asked).collect())
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for q in whole:
        if q % 20 == 0 or q > 300:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert got == sorted(want)
    assert nearest.top_products(vectors.limit(0), asked.limit(0)).collect() == []
