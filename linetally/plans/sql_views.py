"""SQL over the line stream: a one-column view, a derived first-word view and a CSV table sink."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import first_word_upper
from linetally.plans.feed import duck_upper, feed_lines
from linetally.session import new_work_dir
from linetally.sinks.csv_table import CSV_OPTIONS, create_csv_table, read_csv_table
from linetally.sources.streams import table_stream_location
from linetally.streaming.jobs import JobPaths, feed_line_stream, read_rows
from linetally.streaming.runner import batch_folder, run_until_done, state_on_disk, write_batch_outputs

FIRST_WORD_ROWS_SQL = """
WITH lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id)
SELECT """ + duck_upper("split_part(line, ' ', 1)") + """ AS word, 1::BIGINT AS counted FROM lines
"""
SQL_STREAM_VIEW_SQL = "SELECT any_value(line) AS f0 FROM line_feed GROUP BY line_id"
SINK_CSV_TABLE_SQL = "SELECT nullif(word, '') AS word, counted FROM (" + FIRST_WORD_ROWS_SQL + ")"


def register_stream_view(stream: DataFrame, view: str = "InputTable") -> None:
    """Expose a line stream to SQL as a one-part temporary view with the single column f0."""
    stream.select(F.col("line").alias("f0")).createOrReplaceTempView(view)


def define_word_view(spark: SparkSession, source_view: str = "InputTable", view: str = "word") -> bool:
    """Create the view of upper-cased first words over ``source_view`` unless ``view`` exists.

    Returns whether it was created. A temporary view cannot be declared 'if not exists' in
    Spark SQL, so the catalog is checked first; an existing view is left as it is.
    """
    if spark.catalog.tableExists(view):
        return False
    spark.sql(
        f"CREATE TEMPORARY VIEW {view} AS SELECT upper(substring_index(f0, ' ', 1)) AS word FROM {source_view}"
    )
    return True


def first_word_query(spark: SparkSession, view: str = "word") -> DataFrame:
    """SELECT word, 1 AS counted over the word view; counted is widened to BIGINT."""
    return spark.sql(f"SELECT word, CAST(1 AS BIGINT) AS counted FROM {view}")


def _run_to_parquet(df: DataFrame, paths: JobPaths) -> None:
    writer = df.writeStream.format("parquet").option("path", paths.rows)
    with state_on_disk(df.sparkSession):
        run_until_done(writer.option("checkpointLocation", paths.checkpoint))


def sql_stream_view(
    spark: SparkSession, data_dir: str, view: str = "InputTable", work_dir: str | None = None
) -> DataFrame:
    """Rows of SELECT f0 over the stream view: every distinct line exactly as stored."""
    paths = JobPaths(work_dir or new_work_dir(spark, "stream-view"))
    register_stream_view(feed_line_stream(spark, table_stream_location(spark, data_dir, "line_feed")), view)
    _run_to_parquet(spark.sql(f"SELECT f0 FROM {view}"), paths)
    return read_rows(spark, paths.rows, "f0 STRING", per_batch=False)


def sql_derived_view(
    spark: SparkSession,
    data_dir: str,
    view: str = "word",
    source_view: str = "InputTable",
    work_dir: str | None = None,
) -> DataFrame:
    """Rows of SELECT word, 1 AS counted over a first-word view created only if absent.

    An existing view named ``view`` is kept as it is and queried.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "derived-view"))
    register_stream_view(feed_line_stream(spark, table_stream_location(spark, data_dir, "line_feed")), source_view)
    define_word_view(spark, source_view, view)
    _run_to_parquet(first_word_query(spark, view), paths)
    return read_rows(spark, paths.rows, "word STRING, counted BIGINT", per_batch=False)


def first_word_sql_job(
    spark: SparkSession, data_dir: str, table: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Stream view -> first-word view -> (word, 1) rows appended continuously to a CSV table.

    Each micro-batch appends its rows to the CSV table's folder as a batch subfolder (replaced if
    the batch is retried, so the append is exactly once per batch) and keeps a Parquet copy of the
    rows, which is returned: the CSV form cannot tell an empty word from a null one.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "first-word-sql"))
    suffix = uuid.uuid4().hex[:8]
    table = table or f"first_words_{suffix}"
    create_csv_table(spark, table, paths.sub("table"))
    location = paths.sub("table")
    source_view, view = f"InputTable_{suffix}", f"word_{suffix}"
    register_stream_view(feed_line_stream(spark, table_stream_location(spark, data_dir, "line_feed")), source_view)
    define_word_view(spark, source_view, view)
    rows = first_word_query(spark, view)

    def append_csv(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**CSV_OPTIONS).csv(batch_folder(location, batch_id))

    writer = rows.writeStream.foreachBatch(write_batch_outputs(paths.rows, ["word", "counted"], [append_csv]))
    with state_on_disk(spark):
        run_until_done(writer.option("checkpointLocation", paths.checkpoint))
    return read_rows(spark, paths.rows, "word STRING, counted BIGINT")


def first_words(lines: DataFrame) -> DataFrame:
    """(word, counted = 1) per line."""
    return lines.select(first_word_upper("line").alias("word"), F.lit(1).cast("long").alias("counted"))


def sink_csv_table(spark: SparkSession, data_dir: str, table: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Write first-word rows to a CSV table (created if absent) and read the table back."""
    folder = work_dir or new_work_dir(spark, "csv-table")
    table = table or f"first_words_{uuid.uuid4().hex[:8]}"
    create_csv_table(spark, table, f"{folder}/table")
    first_words(feed_lines(spark, data_dir)).write.insertInto(table)
    return read_csv_table(spark, table)
