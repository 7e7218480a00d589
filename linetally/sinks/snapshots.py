"""Snapshot tables: counter state as (snapshot_id, word, count, taken_at) rows, one folder per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_snapshot(snapshot: DataFrame, snapshot_id: Column | int, table_dir: str) -> DataFrame:
    """Write the rows of the snapshot ``snapshot_id`` into ``table_dir``, replacing any earlier write of that id.

    The table is partitioned by snapshot_id and written with dynamic partition overwrite: the
    job commit swaps in exactly the partitions present in ``snapshot`` and leaves the others
    untouched, so a rerun replaces its own snapshot instead of adding a second copy. Returns the
    written snapshot read back from the table.
    """
    spark = snapshot.sparkSession
    (
        snapshot.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(table_dir)
    )
    table = spark.read.schema("word STRING, count BIGINT, taken_at TIMESTAMP, snapshot_id BIGINT").parquet(
        table_dir
    )
    written = table.filter(F.col("snapshot_id") == snapshot_id)
    return written.select(F.col("snapshot_id").cast("long"), "word", "count", "taken_at")
