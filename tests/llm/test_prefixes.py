"""The trie of conversations against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from linetally.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(rows, ids):
    turns = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    members = {n: sorted(c for c, p in paths.items() if p[: len(n)] == n) for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    out = []
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        words = {m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0 for m in below}
        ended = ",".join(str(c) for c in members[n] if paths[c] == n)
        out.append((
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
            sum(not children[m] for m in below), sum((len(members[m]) - 1) * words[m] for m in below), hashlib.sha256(ended.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up_chats(seed):
    """Invented turns that often agree, with one conversation of a third of all turns and many copies of another."""
    rng = random.Random(seed)
    rows = []
    for conv in range(-3, 60):
        for turn in range(rng.randrange(6)):
            rows.append((conv, turn * 2, rng.choice(["user", "assistant"]) if turn > 2 else "user", rng.choice(["hi", "how are\tyou", "", None])))
    rows += [(100, n, "user", rng.choice(["a b", "b"])) for n in range(80)]
    rows += [(200 + n, turn, None, "same here") for n in range(30) for turn in (None, 3)]
    return rows + [(None, 1, "user", "lost")]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_built_turn_by_turn(spark, seed):
    rows = made_up_chats(seed)
    ids = [*range(-3, 60), 100, *range(200, 230), 900, 901]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as depth", "2 as chunk")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = prefixes.prefix_trie(turns.repartition(3), spark.createDataFrame([(i,) for i in [*ids, ids[0], None]], "conv_id long"))
        assert sorted(map(tuple, found.select(COLUMNS).collect()), key=str) == brute(rows, ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_order_of_turns_matters(spark):
    rows = [(c, n, "user", text) for c, texts in enumerate(["abba", "baab"]) for n, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(turns, turns.select("conv_id")).count() == 9


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(turns, turns.select("conv_id")).collect() == []
