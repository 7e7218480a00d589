"""Url rules and filter cascades against plain Python."""

from __future__ import annotations

import random

import numpy as np

from linetally.llm import urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def plain(url):
    rest = (url or "").partition("://")[2]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule in RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start) and len(rule) > len(best or ""):
            best = rule
    return host, path, best, RULES.get(best, "allow")


def test_verdicts(spark, monkeypatch):
    monkeypatch.setattr(urls, "SHARD_KEYS", 90)
    monkeypatch.setattr(urls, "MAX_FILTER_BYTES", 60)
    rng = random.Random(1)
    hosts = ["example.org", "WWW.Example.ORG", "a.com", "com", "xcom", "É.com", "b.net", "notexample.org"]
    rows = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '?x', '#y'])}{rng.choice(['es/', '/es/', '/en/1', '/en/2', '/fr/', '/de/'])}{rng.randint(0, 99)}{rng.choice(['', '?q=://', '#f', chr(10)])}" for _ in range(900)]
    rows += [None, "", "x", "://", "http://a.com", rows[0], "http://u@a.com:80/de/1"]
    frame = spark.createDataFrame([(i, u, 7) for i, u in enumerate(rows)], "page_id long, url string, rule int").repartition(3)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(frame, RULES).collect()}
    assert got == {i: plain(u) for i, u in enumerate(rows)}
    assert urls.judge(frame.limit(0), RULES).collect() == []


def test_cascade_is_exact():
    one, two = np.random.default_rng(5).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    for share in (0, 0.001, 0.3, 0.99, 1):
        listed = np.random.default_rng(6).random(len(one)) < share
        rows = [(0, i, h, len(b), np.packbits(b).tobytes()) for i, (h, b) in enumerate(urls.build(one, two, listed))]
        assert (urls.Cascades(1, rows).holds(one, two) == listed).all()
