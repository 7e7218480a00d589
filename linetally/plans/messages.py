"""The message log: decode records into lines, track partition progress, first words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import first_word_upper
from linetally.operators import with_copies
from linetally.plans.feed import duck_upper
from linetally.session import new_work_dir
from linetally.sources import read_table

RECORD_KEY = ["topic", "partition", "offset"]

DECODE_FEED_MESSAGES_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(ts) AS ts, any_value(key) AS key,
                  any_value(value) AS value, count(*)::BIGINT AS copies
           FROM feed_messages GROUP BY topic, partition, "offset")
SELECT topic, partition, "offset", ts, CAST(key AS VARCHAR) AS channel,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status,
       try(decode(value)) AS line, copies
FROM d
"""

TOPIC_PARTITION_PROGRESS_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(ts) AS ts, count(*) AS copies,
                  bool_or(value IS NULL OR try(decode(value)) IS NULL) AS bad
           FROM feed_messages GROUP BY 1, 2, 3)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS offsets,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing,
       (sum(copies) - count(*))::BIGINT AS repeated,
       count(*) FILTER (WHERE bad)::BIGINT AS bad_values,
       max(ts) AS last_ts
FROM d GROUP BY 1, 2
"""

MESSAGE_LOG_FIRST_WORDS_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(value) AS value FROM feed_messages GROUP BY 1, 2, 3),
ok AS (SELECT topic, decode(value) AS line FROM d WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL)
SELECT topic, """ + duck_upper("split_part(line, ' ', 1)") + """ AS word, count(*)::BIGINT AS counted
FROM ok GROUP BY 1, 2
"""


def decode_records(records: DataFrame) -> DataFrame:
    """Add channel, status and line to message-log records.

    status is 'null_value' for a null value, 'bad_utf8' for bytes that are not valid UTF-8 and
    'ok' otherwise; line is the decoded value, byte for byte (CR, LF and U+FEFF stay), for 'ok'.
    """
    text = F.col("value").cast("string")
    status = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
        .otherwise(F.lit("ok"))
    )
    return records.withColumn("channel", F.col("key").cast("string")).withColumn("status", status).withColumn(
        "line", F.when(F.col("status") == "ok", text)
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) with ts, key, value, copies, channel, status, line."""
    records = with_copies(read_table(spark, data_dir, "feed_messages"), RECORD_KEY)
    return decode_records(records)


def decode_feed_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded records without repeated reads, with their status and number of copies.

    Records that give no line are written, with their raw bytes, to ``quarantine`` in the job folder.
    """
    quarantine = f"{work_dir or new_work_dir(spark, 'decoded-messages')}/quarantine"
    message_quarantine(spark, data_dir).write.mode("overwrite").parquet(quarantine)
    return decoded_messages(spark, data_dir).select(
        "topic", "partition", "offset", "ts", "channel", "status", "line", "copies"
    )


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Records that give no line (null or undecodable value) with their coordinates and raw bytes."""
    return decoded.filter(F.col("status") != "ok").select(
        "topic", "partition", "offset", "ts", "key", "value", "status"
    )


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: offset range, distinct offsets, gaps, repeated reads, bad values, last ts."""
    decoded = decoded_messages(spark, data_dir)
    return decoded.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("offsets"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.count_if(F.col("status") != "ok").alias("bad_values"),
        F.max("ts").alias("last_ts"),
    )


def message_log_first_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased first word of every decodable record, counted per topic."""
    ok = decoded_messages(spark, data_dir).filter(F.col("status") == "ok")
    return ok.groupBy("topic", first_word_upper("line").alias("word")).agg(F.count(F.lit(1)).alias("counted"))


QUARANTINED_MESSAGES_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(ts) AS ts, any_value(key) AS key,
                  any_value(value) AS value FROM feed_messages GROUP BY 1, 2, 3)
SELECT topic, partition, "offset", ts, key, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_utf8' END AS status
FROM d WHERE value IS NULL OR try(decode(value)) IS NULL
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log records that give no line, with coordinates, raw key and value bytes and status."""
    # Repeated reads are equal rows, so only the few bad ones need to be shuffled.
    return quarantined_messages(decode_records(read_table(spark, data_dir, "feed_messages"))).distinct()
