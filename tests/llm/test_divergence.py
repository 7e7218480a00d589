"""The audit of sources against plain counting in whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from linetally.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", lower(c or "")) for a, b, c in rows):
        found = TERM.findall(text)
        uses[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)}
    return out


def made_up_rows():
    """Invented texts: one source holds a third of them, one has no terms, languages and sources may be missing."""
    rng = random.Random(5)
    words = [a + b for a in ("Ab", "é", "ž", "zz", "İ") for b in ("", "x", "Y", "ß")]
    rows = []
    for n in range(300):
        source = "big" if n % 3 == 0 else rng.choice(["a", "b", "é", None])
        own = words[: rng.randrange(2, len(words))]
        rows.append((rng.choice(["en", "de", None]), source, rng.choice(" .1\n").join(rng.choices(own, k=rng.randrange(30)))))
    return rows + rows[:9] + [("en", "silent", "12 34"), ("en", "null", None), ("fr", "only", "a b"), ("xx", "s", ""), ("xx", "t", "once")]


@pytest.mark.parametrize("kept", [300_000, 20])
def test_equals_plain_counting(spark, monkeypatch, kept):
    monkeypatch.setattr(divergence, "_KEPT", kept)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = made_up_rows()
        docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as own", "2 as value")
        got = divergence.audit_sources(docs.repartition(4), top_terms=5).select("lang", "source", "part", "item", "value", "rank").collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == brute(rows, 3, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_text_is_counted_whole(spark):
    rows = [("en", "a", "far near " * 300_000), ("en", "b", "far"), ("en", "b", "far near near"), ("en", "a", "near")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert set(map(tuple, divergence.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect())) == brute(rows, 3, 200)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(docs).collect() == []


def test_shares_of_very_large_counts_are_exact():
    for uses, size in ((10**12, 10**15 + 7), (0, 1), (5, 3), (7 * 10**14, 8 * 10**14)):
        assert divergence._share(uses, size) == 1 + 10**9 * (uses + 1) // size
