"""Groups of overlapping documents against a search over all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from linetally.llm import overlap


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute(rows, words, percent):
    sets = {d: shingles(t, words) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and sets[a] and sets[b]:
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        low, high = sorted((group[a], group[b]))
                        group = {d: low if g == high else g for d, g in group.items()}
                        changed = True
    return {d: (len(sets[d]), group[d]) for d in sets}


def made_up_documents(seed):
    """Invented texts with copies and edited copies of several sizes."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choice("abcdé") for _ in range(5))
    rows, number = [], 0
    for size in (1, 2, 3, 4, 5, 7, 9, 12, 20, 40, 90, 200):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(6):
                now = list(base)
                for _ in range(rng.choice([0, 0, 1, 1, 2, 3]) * max(1, size // 60)):
                    now[rng.randrange(size)] = word()
                text = rng.choice([" ", "  ", "\n"]).join(now)
                rows.append((number, text.upper() if rng.random() < 0.2 and text.isascii() else text))
                number += 1
    return rows + [(number, None), (number + 1, ""), (number + 2, " \t ")]


@pytest.mark.parametrize("words,percent,block", [(4, 85, 1024), (5, 80, 1024), (4, 85, 4)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(overlap, "BLOCK_DOCS", block)
    rows = made_up_documents(words + block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.overlap_groups(docs, words, percent / 100).collect()}
    assert got == brute(rows, words, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (1, "A b c d e f"), (None, "x")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id) for r in overlap.overlap_groups(docs).collect()))
    assert got == [(0, -(2**63)), (1, 1), (3, 1), (3, 1)]
    assert overlap.overlap_groups(docs.limit(0)).collect() == []


def test_sizes_that_allow_a_link_meet_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_DOCS", 3)
    sizes = [*range(1, 130), 80, 80, 100, 100, 100, 100]
    members = spark.createDataFrame([(i, 0, size) for i, size in enumerate(sizes)], "node long, component long, size long")
    cells = {}
    for row in overlap._cells(members, Fraction("0.8"), len(sizes)).collect():
        cells.setdefault(row.node, set()).add(row.cell)
    for a, one in enumerate(sizes):
        for b, two in enumerate(sizes):
            assert 10 * one < 8 * two or cells[a] & cells[b] or one > two
    assert not cells[sizes.index(10)] & cells[sizes.index(100)]
