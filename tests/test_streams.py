"""Streams over several micro-batches give what one batch gives, with restarts and late files."""

from __future__ import annotations

import collections
import datetime as dt
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from linetally.plans.sql_views import define_word_view, first_word_query, register_stream_view, sql_stream_view
from linetally.session import new_work_dir
from linetally.sinks.csv_table import append_stream_to_table, create_csv_table, insert_rows
from linetally.sinks.text import read_text_lines
from linetally.sources.tables import SCHEMAS
from linetally.streaming import jobs, windows
from linetally.streaming.jobs import JobPaths


def at(second):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def lines(count=400):
    """Made-up feed lines in no order of time, some delivered twice."""
    rng = random.Random(count)
    rows = [(i, "ch-01", None, at(rng.randrange(200_000)), rng.choice(["a b a", "B", "", " a", None, "c a  B "])) for i in range(count)]
    return rows + rng.sample(rows, count // 10)


def land(spark, folder, rows, files):
    random.Random(1).shuffle(rows)
    for i in range(files):
        spark.createDataFrame(rows[i::files], SCHEMAS["line_feed"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("per_batch", [1, 3, None])
def test_counts_do_not_depend_on_batches(spark, per_batch):
    root = new_work_dir(spark, "stream-test")
    rows = lines()
    for part in (rows[::2], rows[1::2]):  # the second half lands before a restart
        land(spark, f"{root}/in", part, 4)
        got = jobs.word_count_stream(spark, (f"{root}/in", "*.parquet"), JobPaths(f"{root}/job"), tokenizer="space", form="paren", max_files_per_trigger=per_batch).collect()
    want = collections.Counter()
    for text in {r[0]: r[4] for r in rows}.values():
        tokens = (text or "").rstrip(" ").split(" ") if text is not None else []
        want.update(tokens)
    seen = collections.defaultdict(list)
    for r in got:
        seen[r.word].append(r["count"])
        assert r.out == f"({r.word},{r['count']})"
    assert {w: sorted(c) for w, c in seen.items()} == {w: list(range(1, n + 1)) for w, n in want.items()}


def test_lines_are_numbered_over_batches(spark):
    root = new_work_dir(spark, "stream-test")
    rows = lines(100)
    land(spark, f"{root}/in", rows, 4)
    got = jobs.sequenced_line_stream(spark, (f"{root}/in", "*.parquet"), JobPaths(f"{root}/job"), max_files_per_trigger=1).collect()
    assert sorted(r.seq for r in got) == list(range(1, 101)) and {r.line_id for r in got} == set(range(100))


def test_windows_close_once_and_late_lines_are_kept(spark):
    root = new_work_dir(spark, "stream-test")
    one = [(i, "ch", None, at(s), "x") for i, s in enumerate([0, 4, 5, 300])]
    paths, source = JobPaths(f"{root}/job"), (f"{root}/in", "*.parquet")
    land(spark, f"{root}/in", one, 1)
    windows.tumbling_count_stream(spark, source, paths)
    land(spark, f"{root}/in", [(9, "ch", None, at(1), "x"), (10, "ch", None, at(301), "x")], 1)
    got = windows.tumbling_count_stream(spark, source, paths).select(F.unix_seconds("window_start") - int(at(0).timestamp()), "count").collect()
    assert sorted(tuple(r) for r in got) == [(0, 2), (5, 1), (300, 2)]
    late = spark.read.option("recursiveFileLookup", "true").parquet(paths.sub("late")).collect()
    assert [r.line_id for r in late] == [9]


def test_a_stream_appends_to_a_table_that_has_rows(spark):
    root = new_work_dir(spark, "stream-test")
    name = f"words_{root[-8:]}"
    create_csv_table(spark, name, f"{root}/table")
    insert_rows(spark.createDataFrame([("OLD", 7)], "word string, counted long"), name)
    for i in range(2):
        land(spark, f"{root}/in", [(i, "ch", None, at(i), f"new{i} x")], 1)
        register_stream_view(jobs.feed_line_stream(spark, (f"{root}/in", "*.parquet")), f"in_{name}_{i}")
        assert define_word_view(spark, f"in_{name}_{i}", f"view_{name}_{i}")
        assert not define_word_view(spark, f"in_{name}_{i}", f"view_{name}_{i}")
        append_stream_to_table(first_word_query(spark, f"view_{name}_{i}"), name, f"{root}/checkpoint")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("NEW0", 1), ("NEW1", 1), ("OLD", 7)]


def test_state_of_sql_views_is_kept_on_disk(spark):
    root = new_work_dir(spark, "stream-test").removeprefix("file:")
    land(spark, f"{root}/line_feed.parquet", lines(20), 1)
    assert sql_stream_view(spark, root, f"view_{root[-8:]}", f"{root}/job").count() == 20
    with open(f"{root}/job/checkpoint/offsets/0") as file:
        assert "RocksDBStateStoreProvider" in file.read()


def test_long_blanks_and_words_take_one_pass(spark):
    from linetally.functions import java_string_hash, whitespace_tokens

    row = spark.range(1).select(
        whitespace_tokens(F.lit("a" + " " * 80_000 + "b ")).alias("tokens"), java_string_hash(F.lit("\U0001f600b")).alias("small"), java_string_hash(F.repeat(F.lit("a"), 80_000)).alias("hash")
    ).first()
    units, value = [0xD83D, 0xDE00, 98], 0
    for unit in units:
        value = (31 * value + unit) % 2**32
    assert row.tokens == ["a", "b"] and row.small == (value if value < 2**31 else value - 2**32)


def folder_size(folder):
    """Bytes of the files below a folder of the test session."""
    return sum(f.stat().st_size for f in pathlib.Path(folder.removeprefix("file:")).rglob("*") if f.is_file())


def land_many_words(spark, folder):
    """Made-up lines of 40 words out of 3,000, one line a second; returns how many words there are."""
    rng = random.Random(5)
    rows = [(i, "ch-01", None, at(i), " ".join(f"word{rng.randrange(3000)}" for _ in range(40))) for i in range(5000)]
    land(spark, folder, rows, 2)
    return 40 * len(rows)


def test_files_of_a_word_count_are_compact(spark):
    root = new_work_dir(spark, "stream-test")
    count = land_many_words(spark, f"{root}/in")
    text, sent = JobPaths(f"{root}/text-job"), JobPaths(f"{root}/message-job")
    jobs.word_count_stream(spark, (f"{root}/in", "*.parquet"), text, form="paren")
    jobs.word_count_stream(spark, (f"{root}/in", "*.parquet"), sent, form="csv")
    written = read_text_lines(spark, text.text)
    assert written.count() == written.distinct().count() == count
    sizes = {"rows": folder_size(text.rows), "text": folder_size(text.text), "messages": folder_size(sent.messages)}
    most = {"rows": 3.3, "text": 4, "messages": 2}  # bytes a token
    assert {name: sizes[name] / count for name in most if sizes[name] > most[name] * count} == {}


def test_buckets_of_common_and_rare_words(spark, monkeypatch):
    root = new_work_dir(spark, "stream-test")
    land(spark, f"{root}/in", [(i, "ch-01", None, at(i), text) for i, text in enumerate(["b b B a", "zebra polygenelubricants b"])], 1)
    monkeypatch.setattr(jobs, "COMMON_WORDS", 1)
    got = jobs.stop_word_count_stream(spark, (f"{root}/in", "*.parquet"), JobPaths(f"{root}/job")).collect()
    assert len(got) == 7
    assert {r.word: r.bucket for r in got} == {"a": 1, "b": 0, "B": 0, "zebra": 0, "polygenelubricants": 0}
