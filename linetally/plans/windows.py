"""Tumbling windows of arrival time and of send time over the line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.plans.running import SPACE_TOKENS_CTE
from linetally.session import new_work_dir
from linetally.sources.streams import table_stream_location
from linetally.streaming.jobs import JobPaths
from linetally.streaming.windows import event_time_count_stream, tumbling_count_stream

STREAM_TUMBLING_COUNT_SQL = SPACE_TOKENS_CTE + """
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens GROUP BY 1, 2, 3
"""

EVENT_TIME_LINE_COUNTS_STREAM_SQL = """
WITH lines AS (
  SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at, any_value(arrived_at) AS arrived_at
  FROM line_feed GROUP BY line_id),
marked AS (
  SELECT channel, sent_at, time_bucket(INTERVAL 1 MINUTE, sent_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         max(sent_at) OVER (ORDER BY arrived_at, line_id ROWS UNBOUNDED PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM lines)
SELECT channel, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (window_start + INTERVAL 1 MINUTE > watermark) AS lines,
       count(*) FILTER (window_start + INTERVAL 1 MINUTE <= watermark) AS late
FROM marked WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_tumbling_count(
    spark: SparkSession, data_dir: str, width: str = "5 seconds", delay: str = "1 minute", work_dir: str | None = None
) -> DataFrame:
    """Count each exact space token per tumbling window of arrival time, every window closed.

    The streaming job writes each window once it can no longer change; at the end of the bounded
    input the windows still open are closed and added.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "tumbling-count"))
    return tumbling_count_stream(spark, table_stream_location(spark, data_dir, "line_feed"), paths, width, delay)


def event_time_line_counts_stream(
    spark: SparkSession,
    data_dir: str,
    width: str = "1 minute",
    delay: str = "10 minutes",
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines per channel and minute of send time on a stream whose watermark moves with every line.

    Lines that their window's end came before are late: they are counted apart and written to ``late`` in
    the job's folder.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "event-time-stream"))
    source = table_stream_location(spark, data_dir, "line_feed")
    return event_time_count_stream(spark, source, paths, width, delay, max_files_per_trigger)
