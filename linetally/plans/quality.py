"""Feed health: redeliveries, empty and blank lines, late lines, event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import BLANK_CLASS
from linetally.operators import with_copies
from linetally.session import new_work_dir
from linetally.sources import read_table

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
       any_value(arrived_at) AS arrived_at, any_value(line) AS line, count(*)::BIGINT AS copies
FROM line_feed GROUP BY line_id
"""

LINE_QUALITY_BY_CHANNEL_SQL = r"""
WITH d AS (
  SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
         any_value(arrived_at) AS arrived_at, any_value(line) AS line, count(*) AS copies
  FROM line_feed GROUP BY line_id)
SELECT d.channel, bool_or(c.channel IS NOT NULL) AS known, sum(copies)::BIGINT AS rows,
       count(*)::BIGINT AS lines, (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t\n\x0B\f\r]+'))::BIGINT AS blank_lines,
       count(*) FILTER (WHERE line = '' OR (regexp_matches(line, '^[ \t\n\x0B\f\r]')
                        AND NOT regexp_full_match(line, '[ \t\n\x0B\f\r]+')))::BIGINT AS empty_tokens,
       count(*) FILTER (WHERE sent_at IS NULL)::BIGINT AS no_sent_at,
       count(*) FILTER (WHERE arrived_at > sent_at + INTERVAL 10 MINUTE)::BIGINT AS late_lines
FROM d LEFT JOIN channels c ON c.channel = d.channel
GROUP BY d.channel
"""

EVENT_TIME_LINE_COUNTS_SQL = """
WITH d AS (SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
                  any_value(arrived_at) AS arrived_at FROM line_feed GROUP BY line_id),
w AS (SELECT channel, time_bucket(INTERVAL 1 MINUTE, sent_at) AS window_start, arrived_at
      FROM d WHERE sent_at IS NOT NULL)
SELECT channel, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (WHERE arrived_at <= window_start + INTERVAL 11 MINUTE)::BIGINT AS lines,
       count(*) FILTER (WHERE arrived_at > window_start + INTERVAL 11 MINUTE)::BIGINT AS late
FROM w GROUP BY 1, 2
"""


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line_id with the stored line and how many times it was delivered."""
    feed = read_table(spark, data_dir, "line_feed")
    return with_copies(feed, ["line_id"]).select(
        "line_id", "channel", "sent_at", "arrived_at", "line", "copies"
    )


def line_quality_by_channel(spark: SparkSession, data_dir: str, late_after: str = "10 minutes") -> DataFrame:
    """Per channel: delivered rows, distinct lines, redeliveries and line-level defects.

    One shuffle on line_id (collapsing copies, partially per map task) and one small shuffle on
    channel. Empty whitespace tokens are counted per line without exploding tokens: an empty line
    has one, a line starting with a blank (and not only blanks) has one, others none.
    """
    feed = read_table(spark, data_dir, "line_feed")
    lines = with_copies(feed, ["line_id"])
    line = F.col("line")
    blank_only = line.rlike(r"\A" + BLANK_CLASS + r"+\z")
    leading_blank = line.rlike(r"\A" + BLANK_CLASS)
    per_channel = lines.groupBy("channel").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.isNull()).alias("null_lines"),
        F.count_if(line == "").alias("empty_lines"),
        F.count_if((line != "") & blank_only).alias("blank_lines"),
        F.count_if((line == "") | (leading_blank & ~blank_only)).alias("empty_tokens"),
        F.count_if(F.col("sent_at").isNull()).alias("no_sent_at"),
        F.count_if(F.col("arrived_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_after}")).alias("late_lines"),
    )
    known = read_table(spark, data_dir, "channels").select("channel", F.lit(True).alias("known"))
    return per_channel.join(known, "channel", "left").select(
        "channel",
        F.coalesce("known", F.lit(False)).alias("known"),
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("redelivered"),
        "null_lines",
        "empty_lines",
        "blank_lines",
        "empty_tokens",
        "no_sent_at",
        "late_lines",
    )


def _windowed(lines: DataFrame, width: str, lateness: str) -> DataFrame:
    """Lines with a send time, the ``window`` it falls in, and whether they came too late for it."""
    timed = lines.filter(F.col("sent_at").isNotNull()).withColumn("window", F.window("sent_at", width))
    return timed.withColumn("is_late", F.col("arrived_at") > F.col("window.end") + F.expr(f"INTERVAL {lateness}"))


def late_lines(feed: DataFrame, width: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Distinct lines that arrived more than ``lateness`` after the end of their window of send time."""
    late = _windowed(feed, width, lateness).filter("is_late")
    return late.select("line_id", "channel", "sent_at", "arrived_at", "line").distinct()


def event_time_line_counts(
    spark: SparkSession,
    data_dir: str,
    width: str = "1 minute",
    lateness: str = "10 minutes",
    work_dir: str | None = None,
) -> DataFrame:
    """Lines per channel in windows of send time, split into on-time and late lines.

    A line is late when it arrived more than ``lateness`` after its window ended. Late lines are
    written to ``late-lines`` in the job folder, so they can be looked into or counted again.
    """
    feed = read_table(spark, data_dir, "line_feed")
    folder = work_dir or new_work_dir(spark, "event-time-counts")
    late_lines(feed, width, lateness).write.mode("overwrite").parquet(f"{folder}/late-lines")
    lines = feed.select("line_id", "channel", "sent_at", "arrived_at").distinct()
    return _windowed(lines, width, lateness).groupBy("channel", "window").agg(
        F.count_if(~F.col("is_late")).alias("lines"), F.count_if("is_late").alias("late")
    ).select(
        "channel",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "lines",
        "late",
    )
