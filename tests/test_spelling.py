"""Spelling suggestions against a comparison of all pairs of words."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from linetally.plans.spelling import spelling_suggestions_job


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] + a[differ[1]] == b[differ[1]] + b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_equals_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    made_up = {"".join(rng.choice("abß𐐨") for _ in range(rng.randint(2, 6))): rng.choice([1, 1, 2, 9, 20, 45]) for _ in range(300)}
    counts = made_up | {"abba,": 1, "b4ab": 1}
    lines = [" ".join([word] * n) for word, n in counts.items()] + [None, ""]
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(n, "ch-01", None, at, line) for n, line in enumerate(lines)]
    feed = spark.createDataFrame(rows + rows[:99], "line_id long, channel string, sent_at timestamp, arrived_at timestamp, line string")
    feed.write.parquet(f"{tmp_path}/line_feed.parquet")
    want = set()
    for word, n in made_up.items():
        near = [(-m, other) for other, m in made_up.items() if m >= 10 * n and one_change(word, other)]
        if len(word) >= 4 and near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    assert len(want) > 20
    assert {tuple(r) for r in spelling_suggestions_job(spark, str(tmp_path), ratio=10).collect()} == want


def test_whole_feed(spark, sf001):
    found = spelling_suggestions_job(spark, sf001)
    assert found.columns == ["word_key", "total", "suggestion", "suggestion_total"]
    assert all(one_change(r.word_key, r.suggestion) and r.suggestion_total >= 100 * r.total for r in found.collect())
