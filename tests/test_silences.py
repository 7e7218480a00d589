"""Silences of channels: answers worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from linetally.plans.silences import channel_silences_job

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_silences_within_and_at_the_end(spark, tmp_path):
    sent = {  # made up: seconds after the start
        "gap": [*range(100), *range(400, 501)],
        "stopped": range(50),
        "once": [3],
        "at-once": [7, 7],
        "steady": range(0, 501, 5),
    }
    rows = [(c, START + timedelta(seconds=s), "x") for c, seconds in sent.items() for s in seconds]
    rows = [(n, c, None, at, line) for n, (c, at, line) in enumerate(rows)]
    feed = spark.createDataFrame(rows + rows[:50], "line_id long, channel string, sent_at timestamp, arrived_at timestamp, line string")
    feed.write.parquet(f"{tmp_path}/line_feed.parquet")
    settings = [(c, "h:1", "space", True, None, "t", START) for c in ("gap", "never")]
    kinds = "channel string, endpoint string, tokenizer string, ignore_case boolean, stop_word string, topic string, opened_at timestamp"
    spark.createDataFrame(settings, kinds).write.parquet(f"{tmp_path}/channels.parquet")
    found = channel_silences_job(spark, str(tmp_path)).selectExpr(
        "channel", "unix_seconds(silent_from) AS a", "unix_seconds(resumed_at) AS b", "usual_seconds"
    )
    zero = int(START.timestamp())
    got = {(r.channel, r.a - zero, r.b and r.b - zero, r.usual_seconds) for r in found.collect()}
    assert got == {("gap", 99, 400, 2.5), ("stopped", 49, None, 1.0), ("at-once", 7, None, 0.0), ("never", 0, None, None)}
