"""Landed text files: lines, latest versions and word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import space_tokens
from linetally.operators import explode_tokens
from linetally.session import new_work_dir
from linetally.sources import read_table, text_file_lines, unreadable_files
from linetally.sources.streams import table_stream_location
from linetally.streaming.file_changes import file_change_stream
from linetally.streaming.jobs import JobPaths

_FILE_LINES_CTE = r"""
WITH f AS (
  SELECT file_id, path, modified_at, content,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
  FROM text_files WHERE content IS NOT NULL),
lines AS (
  SELECT file_id, path, modified_at, CAST(unnest(generate_series(0, len(ls) - 1)) AS INTEGER) AS line_no,
         unnest(ls) AS line FROM f)
"""

SOURCE_TEXT_FILE_SQL = _FILE_LINES_CTE + """
SELECT file_id, path, line_no, line FROM lines
"""

FILE_VERSIONS_LATEST_SQL = """
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id, max(modified_at) AS modified_at,
       count(*)::BIGINT AS versions
FROM text_files GROUP BY path
"""

LATEST_FILE_WORD_TOTALS_SQL = _FILE_LINES_CTE + """
, latest AS (SELECT arg_max(file_id, (modified_at, file_id)) AS file_id FROM text_files GROUP BY path),
toks AS (
  SELECT l.path, CASE WHEN regexp_replace(line, ' +$', '') = '' AND line <> '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM lines l JOIN latest USING (file_id)),
words AS (SELECT path, unnest(t) AS word FROM toks)
SELECT word, count(*)::BIGINT AS total, count(DISTINCT path)::BIGINT AS files FROM words GROUP BY 1
"""


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def source_text_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file version split into numbered lines; null content gives no lines."""
    return text_file_lines(files_table(spark, data_dir).select("file_id", "path", "content")).select(
        "file_id", "path", "line_no", "line"
    )


def unreadable_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions whose content could not be read, by file_id."""
    return unreadable_files(files_table(spark, data_dir))


def latest_versions(files: DataFrame) -> DataFrame:
    """Per path: the newest version (greatest modified_at, then file_id) and the version count.

    A ``max`` over a (modified_at, file_id) struct, aggregated partially per map task.
    """
    return files.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id")).alias("_newest"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "path",
        F.col("_newest.file_id").alias("file_id"),
        F.col("_newest.modified_at").alias("modified_at"),
        "versions",
    )


def file_versions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each landed path (null content does not disqualify a version)."""
    return latest_versions(files_table(spark, data_dir).select("file_id", "path", "modified_at"))


def latest_file_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact space-token totals over the newest version of every path, with the paths containing each word.

    The newest version is chosen with a window over the (small) per-path version list joined back
    to the files by file_id, so content is read only for chosen versions.
    """
    files = files_table(spark, data_dir)
    chosen = latest_versions(files.select("file_id", "path", "modified_at")).select("file_id")
    content = files.select("file_id", "path", "content").join(chosen, "file_id", "left_semi")
    lines = text_file_lines(content)
    words = explode_tokens(lines, space_tokens("line"), ["path"])
    per_path = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_path.groupBy("word").agg(
        F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("files")
    )


def file_count_changelog_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every change of a word's total that a new file version causes, read as a stream of landed versions."""
    paths = JobPaths(work_dir or new_work_dir(spark, "file-changes"))
    return file_change_stream(spark, table_stream_location(spark, data_dir, "text_files"), paths, max_files_per_trigger)


FILE_COUNT_CHANGELOG_SQL = _FILE_LINES_CTE + """
, toks AS (
  SELECT file_id, CASE WHEN regexp_replace(line, ' +$', '') = '' AND line <> '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM lines),
words AS (SELECT file_id, word, count(*) AS n FROM (SELECT file_id, unnest(t) AS word FROM toks) GROUP BY ALL),
replaced AS (SELECT file_id, lead(file_id) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS by_id FROM text_files),
changes AS (
  SELECT file_id, word, sum(n) AS change FROM (
    SELECT file_id, word, n FROM words
    UNION ALL SELECT by_id, word, -n FROM words JOIN replaced USING (file_id) WHERE by_id IS NOT NULL)
  GROUP BY ALL HAVING sum(n) <> 0)
SELECT file_id, path, word, change::BIGINT AS change,
       (sum(change) OVER (PARTITION BY word ORDER BY modified_at, file_id))::BIGINT AS total
FROM changes JOIN text_files USING (file_id)
"""

UNREADABLE_TEXT_FILES_SQL = """
SELECT file_id, path, modified_at FROM text_files WHERE content IS NULL
"""
