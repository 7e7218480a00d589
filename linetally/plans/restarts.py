"""Restart scenarios: the feed is staged as two arrival-ordered parts so that a streaming job can
run on the first, stop, and resume from its checkpoint when the second part lands."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.feed import duck_lower
from linetally.plans.running import WHITESPACE_TOKENS_CTE
from linetally.plans.sql_views import first_words
from linetally.session import new_work_dir
from linetally.sinks.csv_table import append_stream_to_table, create_csv_table, read_csv_table
from linetally.sources import line_stream, read_table
from linetally.streaming import jobs as stream_jobs
from linetally.streaming.jobs import JobPaths, new_lines

CUTOFF = "2026-03-05 00:00:00+00:00"

STREAM_STOP_RESUME_SQL = WHITESPACE_TOKENS_CTE + """
SELECT line_id, pos, word, count, word || '=' || count AS out FROM (
  SELECT line_id, pos, word,
         row_number() OVER (PARTITION BY """ + duck_lower("word") + """ ORDER BY arrived_at, line_id, pos)::BIGINT AS count
  FROM tokens)
"""


def _stage(spark: SparkSession, data_dir: str, stage_dir: str, part: int) -> None:
    """Land part 1 (arrived before the cut-off) or part 2 (the rest) of the feed in ``stage_dir``."""
    feed = read_table(spark, data_dir, "line_feed")
    early = F.col("arrived_at") < F.to_timestamp(F.lit(CUTOFF))
    rows = feed.filter(early) if part == 1 else feed.filter(~early)
    rows.write.parquet(f"{stage_dir}/part-{part}")


def stream_stop_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive counter: run on early lines, stop with saved state, resume on the rest."""
    paths = JobPaths(new_work_dir(spark, "stop-resume"))
    stage = paths.sub("landing")
    source = (stage, "*.parquet")
    _stage(spark, data_dir, stage, 1)
    stream_jobs.word_count_stream(spark, source, paths, ignore_case=True, form="equals")
    _stage(spark, data_dir, stage, 2)
    rows = stream_jobs.word_count_stream(spark, source, paths, ignore_case=True, form="equals")
    return rows.select("line_id", "pos", "word", "count", "out")


def sink_insert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-word rows appended to an existing CSV table by a stream that stops and restarts."""
    paths = JobPaths(new_work_dir(spark, "insert-stream"))
    stage = paths.sub("landing")
    table = f"first_words_{uuid.uuid4().hex[:8]}"
    create_csv_table(spark, table, paths.sub("table"))
    for part in (1, 2):
        _stage(spark, data_dir, stage, part)
        lines = line_stream(spark, stage, "*.parquet")
        append_stream_to_table(lines, table, paths.checkpoint, lambda batch, batch_id: first_words(new_lines(batch, batch_id, paths)))
    return read_csv_table(spark, table)

