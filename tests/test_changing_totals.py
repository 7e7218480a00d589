"""Jobs that carry totals from batch to batch: same result for all batch sizes and over a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linetally.plans.files import file_count_changelog_job, latest_file_word_totals
from linetally.plans.windows import event_time_line_counts_stream
from linetally.session import new_work_dir
from linetally.sources.tables import SCHEMAS
from linetally.streaming.counter import CarriedCounts

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def land(spark, folder, table, batches):
    """One file per batch, with rising modification times, as a file source takes the oldest first."""
    for rows in batches:
        files = f"{folder}/{table}.parquet"
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(files)
        landed = sorted((os.path.join(files, f) for f in os.listdir(files) if f.endswith(".parquet")), key=os.path.getmtime)
        for n, file in enumerate(landed):
            os.utime(file, (1_700_000_000 + n, 1_700_000_000 + n))


VERSIONS = [
    [(1, "a", at(0), "x y x")],
    [(2, "b", at(1), "x\nz "), (3, "a", at(2), "x w")],
    [(4, "a", at(3), None)],
    [(6, "b", at(5), ""), (5, "b", at(4), "z z q"), (7, "c", at(5), " v")],
    [(8, "a", at(6), "x")],
]
CHANGES = [
    (1, "a", "x", 2, 2), (1, "a", "y", 1, 1),
    (2, "b", "x", 1, 3), (2, "b", "z", 1, 1),
    (3, "a", "w", 1, 1), (3, "a", "x", -1, 2), (3, "a", "y", -1, 0),
    (4, "a", "w", -1, 0), (4, "a", "x", -1, 1),
    (5, "b", "q", 1, 1), (5, "b", "x", -1, 0), (5, "b", "z", 1, 2),
    (6, "b", "q", -1, 0), (6, "b", "z", -2, 0),
    (7, "c", "", 1, 1), (7, "c", "v", 1, 1),
    (8, "a", "x", 1, 1),
]


@pytest.mark.parametrize("per_batch", [1, 3, None])
def test_replaced_files_take_back_their_words(spark, per_batch):
    folder, work = new_work_dir(spark, "made-up-files").removeprefix("file:"), new_work_dir(spark, "changes")
    for part in (VERSIONS[:3], VERSIONS[3:]):  # the rest lands before a restart
        land(spark, folder, "text_files", part)
        found = file_count_changelog_job(spark, folder, work, per_batch)
    got = sorted(map(tuple, found.collect()))
    assert got == CHANGES
    last = {word: total for _, _, word, _, total in got}
    assert {w: t for w, t in last.items() if t} == {r.word: r.total for r in latest_file_word_totals(spark, folder).collect()}


LINES = [
    [(1, "a", at(0), at(10), "x"), (2, "b", at(30), at(11), "x"), (3, "a", None, at(12), "x")],
    [(4, "a", at(659), at(13), "x"), (5, "a", at(20), at(14), None), (4, "a", at(659), at(13), "x")],
    [(6, "a", at(661), at(15), "x"), (7, "a", at(59), at(16), "too late"), (8, "b", at(60), at(16), "x")],
    [(9, "b", at(10**6), at(17), "far ahead"), (10, "b", at(700), at(18), "late for that")],
]


@pytest.mark.parametrize("per_batch", [1, 2, None])
def test_each_line_has_its_own_watermark(spark, per_batch):
    folder, work = new_work_dir(spark, "made-up-lines").removeprefix("file:"), new_work_dir(spark, "windows")
    for part in (LINES[:2], LINES[2:]):
        land(spark, folder, "line_feed", part)
        found = event_time_line_counts_stream(spark, folder, work_dir=work, max_files_per_trigger=per_batch)
    got = {(r.channel, int((r.window_start.replace(tzinfo=None) - START.replace(tzinfo=None)).total_seconds())): (r.lines, r.late) for r in found.collect()}
    assert got == {("a", 0): (2, 1), ("b", 0): (1, 0), ("a", 600): (1, 0), ("a", 660): (1, 0), ("b", 60): (1, 0), ("b", 999960): (1, 0), ("b", 660): (0, 1)}
    late = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/late").collect()
    assert sorted(r.line_id for r in late) == [7, 10]


def test_totals_are_kept_as_changes(spark):
    folder = new_work_dir(spark, "totals").removeprefix("file:")
    start = spark.createDataFrame([("old", 7), ("a", 1)], "word string, before long")
    counts = CarriedCounts(folder, "word", start, merge_every=3)
    words = spark.createDataFrame([("a",), ("a",), ("b",)], "word string")
    for batch_id in range(8):
        for _ in range(2):  # the second time as a retry
            before = {r.word: r.before for r in counts.before(spark, batch_id).collect()}
            assert before == {"old": 7, "a": 1 + 2 * batch_id} | ({"b": batch_id} if batch_id else {})
            counts.carry(words, batch_id)
        assert {r.word: r.change for r in spark.read.parquet(f"{folder}/changes-{batch_id:012d}").collect()} == {"a": 2, "b": 1}
    assert sorted(os.listdir(folder)) == ["changes-000000000006", "changes-000000000007", "merged-000000000005"]
