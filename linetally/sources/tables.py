"""Declared schemas of the input tables and a reader that applies them.

Reading with an explicit schema keeps column types fixed whatever the files hold and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per delivered line; a redelivered line repeats its line_id (and the whole row).
    "line_feed": "line_id BIGINT, channel STRING, sent_at TIMESTAMP, arrived_at TIMESTAMP, line STRING",
    # One row per record read from a message log; repeated reads repeat (topic, partition, offset).
    "feed_messages": "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY",
    # One row per landed file version.
    "text_files": "file_id BIGINT, path STRING, modified_at TIMESTAMP, content STRING",
    # One row per person record; repeated rows repeat person_id.
    "people": "person_id BIGINT, name STRING, age INT, source STRING, recorded_at TIMESTAMP",
    # One row per configured channel.
    "channels": (
        "channel STRING, endpoint STRING, tokenizer STRING, ignore_case BOOLEAN, stop_word STRING, "
        "topic STRING, opened_at TIMESTAMP"
    ),
    # Saved counter state, one row per (snapshot, word).
    "saved_counts": "snapshot_id BIGINT, word STRING, count BIGINT, taken_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder ``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
