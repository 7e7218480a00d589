"""The archive of the line feed and what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import new_work_dir
from linetally.sinks.archive import add_to_archive, read_archive
from linetally.sources import read_table

ARCHIVED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM line_feed)
SELECT CAST(timezone('UTC', coalesce(sent_at, arrived_at)) AS DATE) AS day, channel, count(*)::BIGINT AS lines,
       (count(*) - count(line))::BIGINT AS null_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS bytes,
       max(arrived_at) AS last_arrived_at
FROM lines GROUP BY 1, 2
"""


def feed_archive_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Adds the feed to the archive and lists the archive's days and channels, with the size of each.

    ``archive`` is the folder that earlier runs wrote to; without it a new archive is begun. Lines that
    are archived already are not added again, so a run can be repeated.
    """
    archive = archive or new_work_dir(spark, "archive")
    add_to_archive(read_table(spark, data_dir, "line_feed"), archive)
    return read_archive(spark, archive).groupBy("day", "channel").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("long").alias("bytes"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
