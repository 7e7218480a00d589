"""Repeated strings against a brute-force search over small texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from linetally.llm.repeats import cut_repeats

SCHEMA = "doc_id long, text string, n_removed string"


def brute(rows, length):
    seen, out = {}, {}
    for doc, text in sorted({(d, t or "") for d, t in rows}, key=lambda x: (x[0] is not None, x[0] or 0)):
        data = text.encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                gone[s : s + length] = [True] * length
            seen.setdefault(data[s : s + length], (doc, s))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(length):
    """Invented texts that share passages, overlap themselves and hold odd values."""
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    rows = []
    for i in range(40):
        parts = [rng.choice(passage) if rng.random() < 0.5 else " ".join(word() for _ in range(20)) for _ in range(rng.randint(0, 5))]
        rows.append((i * 3 - 20, " ".join(parts)))
    edited = list(passage[0])
    edited[len(edited) // 2] = "#"
    rows += [(500, "".join(edited)), (501, "ab" * 200), (502, "x" * 300), (503, None), (504, ""), (505, passage[0]), (505, passage[0]), (None, passage[1])]
    return rows


@pytest.mark.parametrize("length", [20, 100])
def test_removes_exactly_what_a_search_finds(spark, length):
    rows = made_up_texts(length)
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA).repartition(3)
    got = cut_repeats(docs, length).collect()
    assert len(got) == len(rows)
    want = brute(rows, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    for r in got:
        if r.text is not None and r.text.isascii():
            assert hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256
    assert {r.doc_id for r in got if r.text is None} == {503}


def test_texts_that_share_an_id_or_have_none(spark):
    rng = random.Random(3)
    made_up = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    rows = []
    for doc in (None, 7, -(2**63)):  # of the texts of each id, one repeats itself and one is very short
        rows += [(doc, made_up(300) + 2 * made_up(150)), (doc, made_up(900)), (doc, "short"), (doc, None)]
    rows += [rows[1], rows[1]]
    passage = made_up(200)
    sharing = [(8, passage + made_up(50)), (8, made_up(60) + passage)]
    got = cut_repeats(spark.createDataFrame([(d, t, "") for d, t in rows + sharing], SCHEMA).repartition(3)).collect()
    found = lambda ids: sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got if r.doc_id in ids)
    assert found({None, 7, -(2**63)}) == sorted((str(d), *brute([(d, t)], 100)[d]) for d, t in rows)
    assert sorted(r[2] for r in found({8})) == [0, 200]


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
