"""Not-modified captures resolved by hand."""

from __future__ import annotations

import datetime as dt
import random

from linetally.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers string, outcome string"


def at(minute):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def test_validators_and_headers(spark):
    rows = [
        (1, "http://A.org/x#top", at(0), 200, "ETag: \"a\"\r\nContent-Type: text/html\r\nExpires: 1"),
        (2, "http://a.org:80/x", at(5), 304, "etag: W/\"a\"\r\nexpires: 2\r\ncontent-type: none"),
        (3, "http://a.org/x", at(6), 304, "ETag: \"b\""),
        (4, "http://a.org/x", at(7), 200, "Last-Modified: Mon\nbroken line"),
        (5, "http://a.org/x", at(7), 304, "last-modified: Mon"),
        (6, "http://a.org/x", at(8), 304, None),
        (7, "http://a.org/X", at(9), 304, ""),
        (8, None, at(9), 304, ""), (9, "http://a.org/x", None, 304, ""), (10, "http://a.org/x", at(9), 404, ""), (11, "http://a.org/x", at(9), None, ""),
    ]
    frame = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = {r.record_id: r for r in resolve_revisits(frame).collect()}
    assert {k: (r.outcome, r.source_id) for k, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("changed", None), 4: ("full", 4), 5: ("resolved", 4), 6: ("resolved", 4),
        7: ("unknown", None), 8: ("unknown", None), 9: ("unknown", None), 10: ("other", None), 11: ("other", None),
    }
    assert [tuple(x) for x in got[2].fields] == [("content-type", "text/html"), ("etag", 'W/"a"'), ("expires", "2")]
    assert resolve_revisits(frame.limit(0)).collect() == []


def test_busy_addresses_over_many_stretches(spark):
    rng = random.Random(9)
    rows = [(i, f"http://a.org/{rng.choice('aaaaaaab')}", at(rng.randint(0, 300)), rng.choice([200, 304, 304, 304]), "") for i in range(600)]
    got = {r.record_id: r.source_id for r in resolve_revisits(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    last = {}
    for i, url, time, status, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        if status == 200:
            last[url] = i
        assert got[i] == last.get(url), i
