"""Word totals of a folder whose files are added and replaced, kept up to date change by change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import space_tokens
from linetally.operators import explode_tokens, order_ranges
from linetally.session import default_chunks
from linetally.sources import table_stream, text_file_lines
from linetally.streaming.counter import CarriedCounts
from linetally.streaming.jobs import JobPaths, read_rows
from linetally.streaming.runner import run_until_done, write_batch_outputs

VERSION_ORDER = ["modified_at", "file_id"]
CHANGE_ROWS = "file_id BIGINT, path STRING, word STRING, change BIGINT, total BIGINT"


def file_change_stream(
    spark: SparkSession, source: tuple[str, str], paths: JobPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """For each file version, the words whose number differs from the version it replaces, and their new totals.

    Versions should land in the order of (modified_at, file_id); one that lands in a later micro-batch
    replaces all earlier ones of its path. Two tables are kept: the words of every version, and which
    versions there are. A batch looks up only the versions that it replaces. Null content holds no words.
    """
    totals = CarriedCounts(paths.sub("totals-so-far"), "word")
    versions, words = paths.sub("versions"), paths.sub("words")
    save = write_batch_outputs(
        paths.rows, ["file_id", "path", "word", "change", "total"], [lambda rows, batch_id: totals.carry(rows, batch_id, F.sum("change"))]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("file_id", "path", "modified_at")
        own = order_ranges(landed, VERSION_ORDER, default_chunks(spark), f"{versions}/batch={batch_id}")
        lines = text_file_lines(batch.select("file_id", "content"))
        held = explode_tokens(lines, space_tokens("line"), ["file_id"]).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))
        held.write.mode("overwrite").parquet(f"{words}/batch={batch_id}")
        held = spark.read.schema("file_id BIGINT, word STRING, n BIGINT, batch BIGINT").parquet(words).where(F.col("batch") <= batch_id)

        known = spark.read.schema("file_id BIGINT, path STRING, modified_at TIMESTAMP, batch BIGINT").parquet(versions)
        before = known.where(F.col("batch") < batch_id).join(own.select("path").distinct(), "path", "left_semi")
        newest = before.groupBy("path").agg(F.max(F.struct("batch", *VERSION_ORDER)).alias("v")).select("path", "v.*")
        chain = newest.unionByName(own.select("path", F.lit(batch_id).cast("long").alias("batch"), *VERSION_ORDER))
        by_path = Window.partitionBy("path").orderBy("batch", *VERSION_ORDER)
        replaced = chain.withColumn("by", F.lead("file_id").over(by_path)).where("by is not null").select("batch", "file_id", "by")

        gone = held.join(replaced, ["batch", "file_id"]).select(F.col("by").alias("file_id"), "word", (-F.col("n")).alias("n"))
        come = held.where(F.col("batch") == batch_id).select("file_id", "word", "n")
        changes = come.union(gone).groupBy("file_id", "word").agg(F.sum("n").alias("change")).where("change <> 0")
        save(totals.count(changes.join(own, "file_id"), batch_id, VERSION_ORDER, value="change", out="total"), batch_id)

    files = table_stream(spark, "text_files", source[0], source[1], max_files_per_trigger)
    run_until_done(files.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return read_rows(spark, paths.rows, CHANGE_ROWS)
