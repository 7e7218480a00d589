"""An archive of lines, split by day and channel, that grows run by run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import distinct_by
from linetally.sources.tables import SCHEMAS


def _finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the runs that wrote all they had; Spark marks those with a file ``_SUCCESS``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().toString() for status in found or []]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived lines with their ``day``; what an unfinished run left behind is not read."""
    runs = _finished_runs(spark, folder)
    schema = f"{SCHEMAS['line_feed']}, day DATE"
    if not runs:
        return spark.createDataFrame([], schema)
    # An empty name cannot be told from a missing one in a folder's name; channels are never missing.
    lines = spark.read.schema(schema).option("basePath", folder).parquet(*runs)
    return lines.withColumn("channel", F.coalesce("channel", F.lit("")))


def add_to_archive(lines: DataFrame, folder: str) -> None:
    """Adds the lines that the archive lacks, each ``line_id`` once.

    A line belongs to the UTC day on which it was sent, or arrived if that is not known. Each run writes a
    folder of its own, which counts only once it is complete; a run that fails leaves the archive as it
    was. Only one run may write at a time. Copies of a line are equal, so earlier ones are looked for in the
    days of the new lines only.
    """
    spark = lines.sparkSession
    micros = F.unix_micros(F.coalesce("sent_at", "arrived_at"))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    dated = distinct_by(lines, ["line_id"]).withColumn("day", day)
    if _finished_runs(spark, folder):
        days = dated.agg(F.min("day"), F.max("day")).first()
        known = read_archive(spark, folder).where(F.col("day").between(*(F.lit(d) for d in days)))
        dated = dated.join(known.select("day", "line_id"), ["day", "line_id"], "left_anti")
    # Ranges give each day and channel few files, and spread a busy channel over several tasks.
    spread = dated.repartitionByRange("day", "channel", "line_id")
    spread.write.partitionBy("day", "channel").parquet(f"{folder}/run={uuid.uuid4().hex}")
