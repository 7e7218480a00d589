"""Whole landed text files split into numbered lines, read as plain text (never as CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions import content_lines


def text_file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: file_id, path, line_no (0-based), line.

    ``files`` has one row per file version (file_id, path, modified_at, content). Lines split at
    LF; a CR before the LF goes with it; a final line end does not start another line. Rows with
    null content give no lines (see :func:`unreadable_files`). Other columns of ``files`` are kept.
    """
    keep = [c for c in files.columns if c != "content"]
    return files.select(*keep, F.posexplode(content_lines("content")).alias("line_no", "line"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose content could not be read (null content), by file_id and path."""
    return files.filter(F.col("content").isNull()).select("file_id", "path", "modified_at")
