"""Text folders: one value per line, no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write ``column`` of ``df`` as text lines under ``path`` (one part file per task).

    Values are written as they are: tabs, vertical tabs, CR and non-ASCII text stay; each value
    ends with a single LF. A job that is run again replaces its own lines; pass ``mode`` to append.
    """
    df.select(df[column].alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, one row per line, splitting only at LF so a CR stays in the value."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select("value")
    )
