"""What jobs write beside their result, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from linetally.plans import cutoffs, messages, quality, routing
from linetally.session import new_work_dir

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
FEED = "line_id BIGINT, channel STRING, sent_at TIMESTAMP, arrived_at TIMESTAMP, line STRING"


def write_feed(spark, rows, copies=2):
    """``rows`` are (channel, seconds from sending to arrival, line); line n is sent n seconds after the start."""
    folder = new_work_dir(spark, "made-up-feed")
    sent = [START + timedelta(seconds=i) for i in range(len(rows))]
    lines = [(i, c, sent[i], sent[i] + timedelta(seconds=delay), line) for i, (c, delay, line) in enumerate(rows)]
    spark.createDataFrame(lines * copies, FEED).write.parquet(f"{folder}/line_feed.parquet")
    return folder


def write_channels(spark, folder):
    spark.createDataFrame(
        [("a", "whitespace", True, "exit", "t1"), ("b", "space", False, None, "t2"), ("idle", "space", False, "exit", "t2")],
        "channel STRING, tokenizer STRING, ignore_case BOOLEAN, stop_word STRING, topic STRING",
    ).write.parquet(f"{folder}/channels.parquet")


def test_routed_counts_are_published_and_unrouted_lines_reported(spark):
    folder, work = write_feed(spark, [("a", 0, "X x"), ("b", 0, "X exit x"), ("gone", 0, "lost"), ("a", 0, "x Exit x"), ("a", 0, "x")]), new_work_dir(spark, "routed")
    write_channels(spark, folder)
    rows = routing.channel_routed_word_count_job(spark, folder, work_dir=work)
    assert [(r.line_id, r.pos, r.topic, r.value) for r in rows.orderBy("line_id", "pos").collect()] == [
        (0, 0, "t1", "X,1"), (0, 1, "t1", "x,2"), (1, 0, "t2", "X,1"), (1, 1, "t2", "exit,1"), (1, 2, "t2", "x,1"),
        (3, 0, "t1", "x,3"), (3, 1, "t1", "Exit,1"),
    ]
    sent = spark.read.parquet(f"{work}/messages").collect()
    assert sorted((r.topic, bytes(r.value).decode()) for r in sent) == sorted((r.topic, r.value) for r in rows.collect())
    assert [(r.line_id, r.line) for r in spark.read.parquet(f"{work}/unrouted-lines").collect()] == [(2, "lost")]
    stops = cutoffs.per_channel_stop_cutoff(spark, folder).orderBy("channel").collect()
    assert [tuple(r) for r in stops] == [("a", 3, 1, "Exit", 4, 6), ("idle", None, None, None, 0, 0)]


def test_busy_channels_are_not_shuffled_by_channel(spark):
    folder = write_feed(spark, [("a", 0, "word " * 50)] * 200)
    write_channels(spark, folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = routing.routed_lines(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(channel" not in plan


def test_stop_marker_is_written_and_the_stream_ends(spark):
    folder, work = write_feed(spark, [("a", 0, "one two"), ("a", 0, "EXIT three"), ("a", 0, "exit")]), new_work_dir(spark, "stop")
    assert [tuple(r) for r in cutoffs.stream_until_sentinel(spark, folder, work_dir=work).collect()] == [(1, 0, "EXIT", 3, 2)]
    assert [tuple(r) for r in spark.read.parquet(f"{work}/stop-marker").collect()] == [(1, 0, "EXIT")]
    assert cutoffs.stream_until_sentinel(spark, folder, work_dir=work).first().kept_tokens == 3


def test_bad_messages_are_quarantined(spark):
    folder, work = new_work_dir(spark, "made-up-log"), new_work_dir(spark, "decoded")
    rows = [("t", 0, i, START, b"a", value) for i, value in enumerate([b"fine", None, b"\xff\x00", b""])]
    spark.createDataFrame(rows * 2, "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY").write.parquet(f"{folder}/feed_messages.parquet")
    decoded = messages.decode_feed_messages(spark, folder, work_dir=work).orderBy("offset").collect()
    assert [(r.status, r.line, r.copies) for r in decoded] == [("ok", "fine", 2), ("null_value", None, 2), ("bad_utf8", None, 2), ("ok", "", 2)]
    bad = spark.read.parquet(f"{work}/quarantine").orderBy("offset").collect()
    assert [(r.offset, r.value, r.status) for r in bad] == [(1, None, "null_value"), (2, b"\xff\x00", "bad_utf8")]


def test_late_lines_are_set_aside(spark):
    folder, work = write_feed(spark, [("a", 0, "now"), ("a", 659, "just in time"), ("a", 658, "on the dot"), ("a", 3600, "late")]), new_work_dir(spark, "late")
    counts = quality.event_time_line_counts(spark, folder, work_dir=work).collect()
    assert [(r.channel, r.window_start.second, r.lines, r.late) for r in counts] == [("a", 0, 3, 1)]
    assert [(r.line_id, r.line) for r in spark.read.parquet(f"{work}/late-lines").collect()] == [(3, "late")]
