"""The archive of lines: several runs, late and repeated lines, and a run that failed midway."""

from __future__ import annotations

import datetime as dt
import os

from linetally.plans.archives import feed_archive_job
from linetally.session import new_work_dir
from linetally.sinks.archive import add_to_archive, read_archive
from linetally.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
# Made-up lines: (line_id, channel, sent_at, arrived_at, line).
FIRST = [(1, "a", NOON, NOON, "é x"), (1, "a", NOON, NOON, "é x"), (2, "", None, NOON, None), (3, "a/b=1", NOON + DAY, NOON + DAY, "")]
LATER = [(1, "a", NOON, NOON, "é x"), (4, "a", NOON, NOON + DAY, "late"), (5, "01", NOON + DAY, NOON + DAY, "y")]


def held(spark, folder):
    return sorted((r.line_id, r.channel, r.line, r.day.day) for r in read_archive(spark, folder).collect())


def test_runs_add_up_without_loss_or_repetition(spark):
    folder, once = new_work_dir(spark, "archive"), new_work_dir(spark, "archive")
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["line_feed"])
    for rows in (FIRST, LATER, LATER, []):
        add_to_archive(frame(rows), folder)
    add_to_archive(frame(FIRST + LATER), once)
    want = [(1, "a", "é x", 2), (2, "", None, 2), (3, "a/b=1", "", 3), (4, "a", "late", 2), (5, "01", "y", 3)]
    assert held(spark, folder) == held(spark, once) == want


def test_an_unfinished_run_does_not_count(spark):
    folder = new_work_dir(spark, "archive")
    add_to_archive(spark.createDataFrame(FIRST, SCHEMAS["line_feed"]), folder)
    before, path = held(spark, folder), folder.removeprefix("file:")
    first = os.listdir(path)
    later = spark.createDataFrame(LATER, SCHEMAS["line_feed"])
    add_to_archive(later, folder)
    after = held(spark, folder)
    (second,) = set(os.listdir(path)) - set(first)
    os.rename(f"{path}/{second}/_SUCCESS", f"{path}/{second}/_unfinished")
    assert held(spark, folder) == before
    add_to_archive(later, folder)
    assert held(spark, folder) == after


def test_repeated_job_changes_nothing(spark, sf001):
    folder = new_work_dir(spark, "archive")
    one, two = (sorted(map(tuple, feed_archive_job(spark, sf001, folder).collect())) for _ in range(2))
    assert one == two and one
