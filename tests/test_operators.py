"""Operators: running totals and sequences against brute force, including hot keys."""

from __future__ import annotations

import itertools
import os
import random
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.operators import dense_sequence, distinct_by, order_ranges, running_total, running_word_count, top_k, top_k_per_group, with_copies
from linetally.session import work_root


def _fresh(spark, label):
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def _brute_running(rows, value=None):
    """rows: (t, id, key[, v]) -> {(t, id): running}."""
    out, seen = {}, {}
    for r in sorted(rows):
        inc = 1 if value is None else r[3]
        seen[r[2]] = seen.get(r[2], 0) + inc
        out[(r[0], r[1])] = seen[r[2]]
    return out


def test_running_count_with_hot_key(spark):
    rnd = random.Random(7)
    # One key holds about a third of all rows.
    rows = [(rnd.randint(0, 50), i, "hot" if rnd.random() < 0.33 else f"k{rnd.randint(0, 30)}") for i in range(3000)]
    df = spark.createDataFrame(rows, "t INT, id INT, key STRING")
    for chunks in (1, 3, 16):
        ranged = order_ranges(df, ["t", "id"], chunks, _fresh(spark, "ranges"))
        got = {(r.t, r.id): r["count"] for r in running_total(ranged, ["key"], ["t", "id"]).collect()}
        assert got == _brute_running(rows)


def test_running_sum(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 9), i, rnd.choice("ab"), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "t INT, id INT, key STRING, v INT")
    ranged = order_ranges(df, ["t", "id"], 5, _fresh(spark, "ranges"))
    got = {(r.t, r.id): r.s for r in running_total(ranged, ["key"], ["t", "id"], value="v", out="s").collect()}
    assert got == _brute_running(rows, value=True)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "A", ""])), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_running_count_property(spark, pairs, chunks):
    rows = [(t, i, k) for i, (t, k) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "t INT, id INT, key STRING")
    ranged = order_ranges(df, ["t", "id"], chunks, _fresh(spark, "ranges"))
    out = running_total(ranged, ["key"], ["t", "id"]).collect()
    assert len(out) == len(rows)
    assert {(r.t, r.id): r["count"] for r in out} == _brute_running(rows)
    per_key = {}
    for r in out:
        per_key.setdefault(r.key, []).append(r["count"])
    for counts in per_key.values():
        assert sorted(counts) == list(range(1, len(counts) + 1))


def test_running_word_count_shuffles_no_tokens(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), i, " ".join(rnd.choice("aAbBc") for _ in range(rnd.randint(1, 9)))) for i in range(400)]
    df = spark.createDataFrame([*rows, *rows[:50]], "t INT, id INT, line STRING")
    before = spark.createDataFrame([("a", 7)], "word_key STRING, before LONG")
    lines = order_ranges(df, ["t", "id"], 5, _fresh(spark, "ranges"), distinct=True)
    counted = running_word_count(lines, F.split("line", " "), ["t", "id"], ["id"], F.lower, before=before)
    seen, wanted = {"a": 7}, set()
    for _, i, line in sorted(rows):
        for pos, word in enumerate(line.split(" ")):
            seen[word.lower()] = seen.get(word.lower(), 0) + 1
            wanted.add((i, pos, word, seen[word.lower()]))
    got = [(r.id, r.pos, r.word, r["count"]) for r in counted.collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    plan = counted._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Exchange rangepartitioning")]
    assert "Window" in above and "Generate" in above and "Exchange" not in above


def test_tokens_of_small_chunks_are_sorted_apart(spark):
    lines = spark.range(400).select("id", F.lit("a b a").alias("line"))
    ranged = order_ranges(lines, ["id"], 4, _fresh(spark, "apart"))
    counted = running_word_count(ranged, F.split("line", " "), ["id"], ["id"])
    rows = counted.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["count"] for r in rows if r.word == "a") == list(range(1, 801))
    assert len({r.task for r in rows}) == 4


def test_dense_sequence(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 20), i) for i in range(700)]
    df = spark.createDataFrame(rows, "t INT, id INT")
    got = {(r.t, r.id): r.seq for r in dense_sequence(df, ["t", "id"], 6, _fresh(spark, "seq")).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert got == want


def test_dedupe_and_copies(spark):
    rows = [(1, "x"), (1, "x"), (2, None), (3, "z"), (3, "z"), (3, "z")]
    df = spark.createDataFrame(rows, "id INT, v STRING")
    assert sorted(tuple(r) for r in distinct_by(df, ["id"]).collect()) == [(1, "x"), (2, None), (3, "z")]
    got = sorted(tuple(r) for r in with_copies(df, ["id"]).collect())
    assert got == [(1, "x", 2), (2, None, 1), (3, "z", 3)]


def test_top_k(spark):
    rows = [(g, w, n) for g, w, n in itertools.product(["g1", "g2"], ["a", "b", "c", "d"], [1])]
    rows += [("g1", "z", 5), ("g2", "y", 4)]
    df = spark.createDataFrame(rows, "g STRING, w STRING, n INT")
    order = [F.col("n").desc(), F.col("w").asc()]
    top = top_k_per_group(df, ["g"], order, 2).collect()
    assert sorted((r.g, r.rank, r.w) for r in top) == [("g1", 1, "z"), ("g1", 2, "a"), ("g2", 1, "y"), ("g2", 2, "a")]
    overall = top_k(df, order, 3).collect()
    assert [(r.rank, r.w) for r in overall] == [(1, "z"), (2, "y"), (3, "a")]


def test_work_root_is_the_session_checkpoint_dir(spark):
    root = work_root(spark)
    assert root and not root.endswith("/")
    assert os.environ.get("TEST_DATA_DIR")
