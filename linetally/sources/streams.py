"""Unbounded line sources: a folder of arriving Parquet files, a message log, or a TCP socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import SCHEMAS


def table_stream(
    spark: SparkSession, name: str, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of table ``name`` as Parquet files land in ``source_dir``.

    The schema is declared, never inferred. ``file_glob`` selects the files that belong to the
    table (the folder may hold others); a file source takes the oldest files first, so files
    should land in the order of the stream. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def line_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "line_feed.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines of the feed; see :func:`table_stream`."""
    return table_stream(spark, "line_feed", source_dir, file_glob, max_files_per_trigger)


def message_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "feed_messages.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream message-log records (topic, partition, offset, ts, key, value) landed as Parquet.

    A live deployment reads the same record shape from a broker with
    ``spark.readStream.format("kafka")``; the decoding and counting downstream are unchanged.
    """
    return table_stream(spark, "feed_messages", source_dir, file_glob, max_files_per_trigger)


def socket_line_stream(spark: SparkSession, host: str, port: int, channel: str = "socket") -> DataFrame:
    """Lines read from a live TCP socket, shaped like the feed table.

    Spark's socket source is not replayable, so a restart cannot resume where it stopped; it
    suits interactive use. Each line gets the reader's clock as ``arrived_at`` (with
    ``includeTimestamp``) and no line_id, so downstream jobs order socket lines by arrival time.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(channel).alias("channel"),
        F.lit(None).cast("timestamp").alias("sent_at"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def table_stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) for streaming table ``name`` stored as ``<data_dir>/<name>.parquet``.

    A table stored as a folder of part files streams from that folder; a single Parquet file
    streams from ``data_dir`` filtered to its file name (a file source needs a folder).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"
