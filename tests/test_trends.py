"""Trending words: answers worked out by hand, and the whole feed against reference SQL."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from linetally.plans.trends import TRENDING_WORDS_SQL, trending_words_job

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_rise_above_the_day_before(spark, tmp_path):
    lines = [  # made up: hours after the start, and the line
        (0, "tea tea"),
        (1, "Tea " * 22),
        (23, "early early early"),  # this hour has no full history
        (24, "tea TEA tea tea " + "new " * 2 + "rare"),
        (25, None),
        (48, "tea tea"),
    ]
    rows = [(n, "ch-01", None, START + timedelta(hours=h, minutes=5), line) for n, (h, line) in enumerate(lines)]
    feed = spark.createDataFrame(rows + rows[3:4], "line_id long, channel string, sent_at timestamp, arrived_at timestamp, line string")
    feed.write.parquet(f"{tmp_path}/line_feed.parquet")
    found = trending_words_job(spark, str(tmp_path)).selectExpr("unix_seconds(hour) AS at", "word_key", "count", "previous", "score")
    got = {((r["at"] - int(START.timestamp())) // 3600, r.word_key): (r["count"], r.previous, r.score) for r in found.collect()}
    assert got == {
        (24, "tea"): (4, 24, pytest.approx(2 / 2**0.5)),
        (24, "new"): (2, 0, pytest.approx(1.0)),
        (48, "tea"): (2, 4, pytest.approx((2 - 7 / 6) / (7 / 6) ** 0.5)),
    }


def test_whole_feed_equals_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW line_feed AS SELECT * FROM '{sf001}/line_feed.parquet'")
    want = con.execute(f"SELECT epoch(hour)::BIGINT, word_key, count, previous, round(score, 6) FROM ({TRENDING_WORDS_SQL})").fetchall()
    got = trending_words_job(spark, sf001).selectExpr("unix_seconds(hour)", "word_key", "count", "previous", "round(score, 6)")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
