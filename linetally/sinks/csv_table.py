"""A CSV directory table (word STRING, counted BIGINT) with RFC 4180 quoting and no header."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linetally.streaming.runner import batch_folder, run_until_done

# Writer and reader options: no header; quote fields holding a comma, quote or line break and
# double embedded quotes (RFC 4180); keep outer blanks; write null and '' alike as an empty field;
# split records only at LF so a CR inside a quoted field survives.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Read options of the table: a streamed table gains one subfolder per micro-batch.
TABLE_OPTIONS = {**CSV_OPTIONS, "recursiveFileLookup": "true"}


def _options_sql() -> str:
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"

    return ", ".join(f"{k} {lit(v)}" for k, v in TABLE_OPTIONS.items())


def create_csv_table(spark: SparkSession, table: str, location: str, schema: str = "word STRING, counted BIGINT") -> None:
    """Declare the CSV table ``table`` at ``location`` unless a table of that name exists."""
    if spark.catalog.tableExists(table):
        return
    spark.sql(f"CREATE TABLE {table} ({schema}) USING csv OPTIONS ({_options_sql()}) LOCATION '{location}'")


def insert_rows(df: DataFrame, table: str) -> None:
    """Append rows to the table by position."""
    df.write.insertInto(table)


def read_csv_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the table back; null and empty words both read back as null."""
    return spark.table(table)


def append_stream_to_table(
    stream: DataFrame, table: str, checkpoint: str, rows: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch
) -> None:
    """Append a streaming query's rows to an existing CSV table, by position, until its input ends.

    ``rows`` turns a micro-batch and its number into what is appended, for steps that a batch can do
    without state, such as leaving out lines that an earlier batch had.
    Columns are cast to the table's types (an INT count is widened to BIGINT). Each micro-batch fills
    a folder of its own in the table, named after ``checkpoint`` and the batch, which a retry
    replaces. Rows of the table, and of other streams into it, stay. A restart from the same
    ``checkpoint`` goes on after the last appended rows.
    """
    spark = stream.sparkSession
    target = spark.table(table)
    location = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first()["data_type"]
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        positional = rows(batch, batch_id).toDF(*target.columns)
        cast = positional.select(*[positional[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
        cast.write.mode("overwrite").options(**CSV_OPTIONS).csv(batch_folder(f"{location}/stream-{name}", batch_id))

    run_until_done(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))
    spark.catalog.refreshTable(table)
