"""The reference fixtures and edge cases, run through the real plans over small built tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from linetally.plans import counts, cutoffs, jobs, people, running, sql_views
from linetally.session import work_root
from linetally.sources import SCHEMAS
from linetally.sources.streams import table_stream_location
from linetally.streaming import jobs as stream_jobs
from linetally.streaming.jobs import JobPaths

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def make_feed(spark, lines, channel="ch-01", repeat_first=False):
    """A data folder whose line_feed holds ``lines`` in arrival order (one second apart)."""
    folder = f"{work_root(spark)}/fixture-{uuid.uuid4().hex[:8]}"
    rows = [(i + 1, channel, T0, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    if repeat_first and rows:
        rows.append(rows[0])
    spark.createDataFrame(rows, SCHEMAS["line_feed"]).write.parquet(f"{folder}/line_feed.parquet")
    return folder


def pairs(df, *cols):
    return [tuple(r) for r in df.orderBy("line_id", "pos").select(*cols).collect()]


def test_running_count_fixture(spark):
    # Lines from the reference's single test; pairs expected in stream order.
    folder = make_feed(spark, ["hello world", "hello flink", "flink testing"])
    out = running.case_sensitive_running_counts(spark, folder, "space", chunks=2)
    assert pairs(out, "word", "count") == [
        ("hello", 1), ("world", 1), ("hello", 2), ("flink", 1), ("flink", 2), ("testing", 1),
    ]


def test_message_values_fixture(spark):
    folder = make_feed(spark, ["hello world hello"], repeat_first=True)
    out = jobs.topic_word_count_job(spark, folder)
    assert pairs(out, "value") == [("hello,1",), ("world,1",), ("hello,2",)]


def test_socket_job_and_text_sink(spark):
    folder = make_feed(spark, ["a  b", "a\tb a", "", " x"])
    out = jobs.socket_word_count_job(spark, folder)
    assert pairs(out, "word", "count", "out") == [
        ("a", 1, "(a,1)"), ("", 1, "(,1)"), ("b", 1, "(b,1)"),
        ("a\tb", 1, "(a\tb,1)"), ("a", 2, "(a,2)"), ("", 2, "(,2)"), ("", 3, "(,3)"), ("x", 1, "(x,1)"),
    ]
    text = sorted(r.value for r in jobs.sink_text_lines(spark, folder).collect())
    assert text == sorted(r.out for r in out.collect())


def test_case_buckets_and_sentinel(spark):
    folder = make_feed(spark, ["Hello hello HELLO", "Spark counting ExIt", "after"])
    out = jobs.case_insensitive_count_job(spark, folder)
    got = [tuple(r) for r in out.orderBy("line_id", "pos").select("word", "bucket", "out").collect()]
    assert got == [
        ("Hello", 0, "Hello=1"), ("hello", 0, "hello=2"), ("HELLO", 0, "HELLO=3"),
        ("Spark", 1, "Spark=1"), ("counting", -1, "counting=1"), ("ExIt", 0, "ExIt=1"),
    ]
    stop = cutoffs.stream_until_sentinel(spark, folder).collect()[0]
    assert tuple(stop) == (2, 2, "ExIt", 6, 2)


def test_sentinel_lookalikes_do_not_stop(spark):
    folder = make_feed(spark, ["exit. exits éxit 'exit'", "EXİT now", "later"])
    stop = cutoffs.stream_until_sentinel(spark, folder).collect()[0]
    assert tuple(stop) == (2, 0, "EXİT", 5, 2)
    none = cutoffs.stream_until_sentinel(spark, make_feed(spark, ["no stop", "   "])).collect()[0]
    assert tuple(none) == (None, None, None, 2, 1)


def test_first_words_and_csv_quoting(spark):
    folder = make_feed(spark, ["a b", " a", "", "straße x", "a\tb c", None, 'A,B c', 'A"B c'])
    words = sorted((r.word is None, r.word or "") for r in running.first_word_upper(spark, folder).collect())
    assert words == sorted((w is None, w or "") for w in ["A", "", "", "STRASSE", "A\tB", None, "A,B", 'A"B'])
    table = sql_views.sink_csv_table(spark, folder)
    back = sorted((r.word is None, r.word or "", r.counted) for r in table.collect())
    assert back == sorted(
        (w is None, w or "", 1) for w in ["A", None, None, "STRASSE", "A\tB", None, "A,B", 'A"B']
    )


def test_people_fixture(spark):
    folder = f"{work_root(spark)}/fixture-{uuid.uuid4().hex[:8]}"
    # The reference's three records plus boundary and null ages.
    rows = [(1, "Fred", 35), (2, "Wilma", 35), (3, "Pebbles", 2), (4, "Edge", 18), (5, "Young", 17),
            (6, "Nobody", None), (7, None, 40), (4, "Edge", 18)]
    spark.createDataFrame(
        [(i, n, a, "crm", T0) for i, n, a in rows], SCHEMAS["people"]
    ).write.parquet(f"{folder}/people.parquet")
    out = {r.person_id: r.out for r in people.adults_rendered(spark, folder).collect()}
    assert out == {1: "Fred: age 35", 2: "Wilma: age 35", 4: "Edge: age 18", 7: None}
    assert sorted(r.person_id for r in people.filter_min_age(spark, folder, 36).collect()) == [7]
    summary = people.adults_by_source(spark, folder).collect()[0]
    assert (summary.persons, summary.adults, summary.minors, summary.no_age) == (7, 4, 2, 1)


def test_word_totals_keep_empty_and_case(spark):
    folder = make_feed(spark, ["", " a A", "a,", None])
    totals = dict(counts.agg_word_totals(spark, folder).collect())
    assert totals == {"": 2, "a": 2, "a,": 1}
    exact = dict(counts.word_totals_case_sensitive(spark, folder).collect())
    assert exact == {"": 2, "a": 1, "A": 1, "a,": 1}


def test_stream_resume_continues_counts(spark):
    # Run 1 sees the reference test lines; after a restart run 2 sees one more line.
    root = f"{work_root(spark)}/resume-{uuid.uuid4().hex[:8]}"
    paths = JobPaths(root)
    landing = f"{root}/landing"
    first = [(1, "c", T0, T0, "hello world"), (2, "c", T0, T0 + dt.timedelta(seconds=1), "hello flink"),
             (3, "c", T0, T0 + dt.timedelta(seconds=2), "flink testing")]
    second = [(4, "c", T0, T0 + dt.timedelta(seconds=3), "hello world hello")]
    spark.createDataFrame(first, SCHEMAS["line_feed"]).write.parquet(f"{landing}/part-1")
    stream_jobs.word_count_stream(spark, (landing, "*.parquet"), paths, tokenizer="space", form="paren")
    spark.createDataFrame(second, SCHEMAS["line_feed"]).write.parquet(f"{landing}/part-2")
    rows = stream_jobs.word_count_stream(spark, (landing, "*.parquet"), paths, tokenizer="space", form="paren")
    got = [tuple(r) for r in rows.filter(F.col("line_id") == 4).orderBy("pos").select("word", "count").collect()]
    assert got == [("hello", 3), ("world", 2), ("hello", 4)]
    assert rows.count() == 9


@pytest.mark.parametrize("tokenizer", ["space", "whitespace"])
def test_stream_equals_batch(spark, sf001, tokenizer):
    paths = JobPaths(f"{work_root(spark)}/eq-{uuid.uuid4().hex[:8]}")
    streamed = stream_jobs.word_count_stream(
        spark, table_stream_location(spark, sf001, "line_feed"), paths, tokenizer=tokenizer, form="paren"
    )
    batch = running.case_sensitive_running_counts(spark, sf001, tokenizer, chunks=3)
    key = ["line_id", "pos", "word", "count"]
    assert sorted(tuple(r) for r in streamed.select(*key).collect()) == sorted(
        tuple(r) for r in batch.select(*key).collect()
    )
