"""Counts per time window over the line stream. Only the counts of open windows go on to the next batch.

Each micro-batch adds its counts to those of the windows that were open, and writes both: closed
windows, which never change again, and open ones, which only the next batch reads. A retried batch
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import space_tokens
from linetally.operators import explode_tokens, running_max
from linetally.sources import line_stream
from linetally.streaming.jobs import LINE_ORDER, JobPaths, new_lines, read_rows
from linetally.streaming.runner import batch_folder, run_until_done

WINDOW = ["window_start", "window_end"]
_WINDOW_TYPES = "window_start TIMESTAMP, window_end TIMESTAMP"
_COUNTS = _WINDOW_TYPES + ", {key} STRING, count BIGINT, closed BOOLEAN"


def _with_window(lines: DataFrame, time: str, width: str) -> DataFrame:
    """Adds the tumbling window that ``time`` falls in, aligned to the epoch."""
    window = F.window(time, width)
    return lines.withColumns({"window_start": window["start"], "window_end": window["end"]})


def _settle(counts: DataFrame, batch_id: int, key: str, closed: Column, folder: str) -> None:
    """Writes the counts of this batch's windows and of those that were still open, by whether they are ``closed``."""
    if batch_id > 0:
        earlier = counts.sparkSession.read.schema(_COUNTS.format(key=key)).parquet(f"{folder}/batch={batch_id - 1}")
        counts = counts.unionByName(earlier.where("not closed").drop("closed"))
    totals = counts.groupBy(*WINDOW, key).agg(F.sum("count").alias("count"))
    rows = totals.withColumn("closed", F.coalesce(closed, F.lit(False)))
    rows.write.mode("overwrite").partitionBy("closed").parquet(f"{folder}/batch={batch_id}")


def _settled(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """All closed windows, and those that were open when the input ended."""
    rows = read_rows(spark, folder, _COUNTS.format(key=key) + ", batch BIGINT", per_batch=False)
    last = rows.agg(F.max("batch")).scalar()
    return rows.where(F.col("closed") | (F.col("batch") == last)).select(*WINDOW, key, "count")


class _Newest:
    """The greatest time seen up to each micro-batch."""

    def __init__(self, folder: str):
        self.folder = folder

    def at(self, spark: SparkSession, batch_id: int) -> Column:
        """As a timestamp, null if none has been seen."""
        found = spark.read.parquet(batch_folder(self.folder, batch_id)).first()[0] if batch_id >= 0 else None
        return F.timestamp_micros(F.lit(found).cast("long"))

    def note(self, lines: DataFrame, time: str, batch_id: int) -> Column:
        before = F.unix_micros(self.at(lines.sparkSession, batch_id - 1))
        lines.agg(F.greatest(F.max(F.unix_micros(time)), before).alias("newest")).write.mode("overwrite").parquet(batch_folder(self.folder, batch_id))
        return self.at(lines.sparkSession, batch_id)


def tumbling_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    width: str = "5 seconds",
    delay: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count each exact space token per tumbling window of arrival time; each window closes once.

    A window is closed by the first micro-batch after which the newest arrival is at least ``delay``
    past it. A line that comes after its window was closed goes to the ``late`` folder. Windows still
    open when a bounded input has run out are part of the returned rows.
    """
    newest, wait = _Newest(paths.sub("progress")), F.expr(f"INTERVAL {delay}")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _with_window(new_lines(batch, batch_id, paths), "arrived_at", width)
        late = F.coalesce(F.col("window_end") <= newest.at(spark, batch_id - 1) - wait, F.lit(False))
        lines.where(late).drop(*WINDOW).write.mode("overwrite").parquet(batch_folder(paths.sub("late"), batch_id))
        words = explode_tokens(lines.where(~late), space_tokens("line"), WINDOW)
        counts = words.groupBy(*WINDOW, "word").agg(F.count(F.lit(1)).alias("count"))
        _settle(counts, batch_id, "word", F.col("window_end") <= newest.note(lines, "arrived_at", batch_id) - wait, paths.rows)

    stream = line_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return _settled(spark, paths.rows, "word")


def event_time_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    width: str = "1 minute",
    delay: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count lines per channel and tumbling window of send time, on-time and late ones apart.

    Each line has a watermark of its own: the greatest send time of all lines at or before it in
    stream order, less ``delay``. It is late if its window ended by then. So the result does not
    depend on where micro-batches begin, and one send time far in the future makes all later lines
    late. Late lines go to the ``late`` folder. Lines without a send time are left out.
    """
    newest, wait = _Newest(paths.sub("progress")), F.expr(f"INTERVAL {delay}")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = running_max(new_lines(batch, batch_id, paths), LINE_ORDER, "sent_at", "latest", before=newest.at(spark, batch_id - 1))
        lines = _with_window(seen.where("sent_at is not null"), "sent_at", width)
        late = F.col("window_end") <= F.col("latest") - wait
        lines.where(late).drop("latest", "chunk").write.mode("overwrite").parquet(batch_folder(paths.sub("late"), batch_id))
        counts = lines.where(~late).groupBy(*WINDOW, "channel").agg(F.count(F.lit(1)).alias("count"))
        _settle(counts, batch_id, "channel", F.col("window_end") <= newest.note(seen, "sent_at", batch_id) - wait, paths.rows)

    stream = line_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    late = read_rows(spark, paths.sub("late"), f"channel STRING, {_WINDOW_TYPES}")
    both = _settled(spark, paths.rows, "channel").select("channel", *WINDOW, F.col("count").alias("lines"), F.lit(0).alias("late"))
    both = both.union(late.select("channel", *WINDOW, F.lit(0), F.lit(1)))
    return both.groupBy("channel", *WINDOW).agg(F.sum("lines").alias("lines"), F.sum("late").alias("late"))
