"""The streaming word-count jobs. Each takes explicit folders, so a caller can restart a job from
the same checkpoint and keep appending to the same outputs.

Common shape: read arriving feed files with a declared schema and handle each micro-batch as a batch:
keep the lines that no earlier batch had, tokenize, count on from the totals so far, and write the
results idempotently into per-batch folders (rows as Parquet, text lines, message records).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import (
    equals_ignore_case,
    format_word_csv,
    format_word_equals,
    format_word_paren,
    hash_bucket,
    java_string_hash,
    space_tokens,
    whitespace_tokens,
    word_key,
)
from linetally.operators import explode_tokens, running_total
from linetally.operators.cutoff import at_or_before
from linetally.plans.messages import decode_records, quarantined_messages
from linetally.sinks.messages import message_records, publish_messages
from linetally.sinks.snapshots import write_snapshot
from linetally.sources import line_stream, message_stream
from linetally.session import default_chunks, write_compact
from linetally.streaming.counter import CarriedCounts
from linetally.streaming.runner import (
    batch_folder,
    dedupe_stream,
    marker_exists,
    new_rows,
    run_until_done,
    write_batch_outputs,
)

TOKENIZERS = {"whitespace": whitespace_tokens, "space": space_tokens}
LINE_ORDER = ["arrived_at", "line_id"]
STREAM_ORDER = [*LINE_ORDER, "pos"]
#: So many of the most common words have their routing bucket looked up; that of others is worked out for each token.
COMMON_WORDS = 20_000


@dataclass
class JobPaths:
    """Folders of one job: checkpoint, result rows, text lines, message records, markers."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def text(self) -> str:
        return f"{self.root}/text"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def marker(self) -> str:
        return f"{self.root}/stop-marker"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_rows(spark: SparkSession, folder: str, schema: str, per_batch: bool = True) -> DataFrame:
    """Rows written under ``folder``; empty (with ``schema``) if no batch wrote any.

    ``per_batch`` folders (one subfolder per micro-batch) are listed recursively; a streaming
    file sink's folder is read through its commit log instead, so only committed files count.
    """
    try:
        reader = spark.read.schema(schema)
        if per_batch:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(folder)
    except Exception as err:  # the folder does not exist yet: no micro-batch had rows
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _rows_writer(folder: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_compact(batch.select(*columns), batch_folder(folder, batch_id))

    return write


def _text_writer(folder: str, column: str):
    """Text lines in gzip files: one line per token repeats most of the one before, so plain files take several times the space."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.col(column).alias("value")).write.mode("overwrite")
        lines.option("lineSep", "\n").option("compression", "gzip").text(batch_folder(folder, batch_id))

    return write


def _message_writer(folder: str, topic: str | Column, bootstrap_servers: str | None):
    """Publish ``value`` to a broker topic, or land the records as Parquet when no broker is given."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if bootstrap_servers:
            publish_messages(batch, bootstrap_servers, topic)
        else:
            write_compact(message_records(batch, "value", topic), batch_folder(folder, batch_id))

    return write


def feed_line_stream(spark: SparkSession, source: tuple[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct lines of a streamed feed, as a stream; ``source`` is (folder, file glob)."""
    return dedupe_stream(line_stream(spark, source[0], source[1], max_files_per_trigger), ["line_id"])


def new_lines(batch: DataFrame, batch_id: int, paths: JobPaths) -> DataFrame:
    """The lines that no earlier micro-batch had, with ``chunk``, their range of stream order."""
    return new_rows(batch, batch_id, ["line_id"], LINE_ORDER, default_chunks(batch.sparkSession), paths.sub("lines"))


def _counted(counts: CarriedCounts, batch: DataFrame, batch_id: int, paths: JobPaths, tokenizer: str, ignore_case: bool) -> DataFrame:
    """Tokens of the batch's new lines with their count so far and ``word_key``, the word as it is counted."""
    lines = new_lines(batch, batch_id, paths).select(*LINE_ORDER, "line", "chunk")
    return counts.count_words(lines, TOKENIZERS[tokenizer]("line"), batch_id, LINE_ORDER, LINE_ORDER, _fold(ignore_case))


def _fold(ignore_case: bool) -> Callable[[Column], Column]:
    return word_key if ignore_case else lambda word: word


def _shaped(write: Callable[[DataFrame, int], None], shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Writes rows with columns that follow from the others, so that those need not be kept in the row files."""
    return lambda rows, batch_id: write(shape(rows), batch_id)


# --- running word counts -------------------------------------------------------------------------

COUNT_ROWS = "line_id BIGINT, pos INT, word STRING, count BIGINT"


def word_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    tokenizer: str = "whitespace",
    ignore_case: bool = False,
    form: str = "csv",
    publish_topic: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of every token, written per micro-batch; returns the written rows.

    ``form`` picks the text form: 'csv' gives 'word,n' (column value), 'paren' gives '(word,n)'
    and 'equals' gives 'Word=n' (column out). 'csv' values are published as messages to
    ``publish_topic``; the other forms are appended to a text folder.
    """
    counts = CarriedCounts(paths.sub("totals-so-far"), "word_key")
    text_col = "value" if form == "csv" else "out"
    fmt = {"csv": format_word_csv, "paren": format_word_paren, "equals": format_word_equals}[form]
    columns = ["line_id", "pos", "word", "count"]

    def shape(rows: DataFrame) -> DataFrame:
        return rows.withColumn(text_col, fmt("word", "count")).withColumn("word_key", _fold(ignore_case)(F.col("word")))

    if form == "csv":
        derived = [_message_writer(paths.messages, publish_topic or "counts", bootstrap_servers)]
    else:
        derived = [_text_writer(paths.text, text_col)]
    save = write_batch_outputs(paths.rows, columns, [_shaped(w, shape) for w in (*derived, counts.carry)])

    def write(batch: DataFrame, batch_id: int) -> None:
        save(_counted(counts, batch, batch_id, paths, tokenizer, ignore_case), batch_id)

    lines = line_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return shape(read_rows(spark, paths.rows, COUNT_ROWS)).drop("word_key")


# --- case-insensitive count with a stop word -----------------------------------------------------


def stop_word_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    stop_word: str = "exit",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Case-insensitive running count that ends at the first token equal to ``stop_word``.

    Each micro-batch writes its tokens up to the first stop token (or all of them), then a
    durable marker holding the stop token. Once the marker exists, later micro-batches write nothing
    and the caller stops the query. Returns the written rows: line_id, pos, word, bucket, count, out.
    """
    counts = CarriedCounts(paths.sub("totals-so-far"), "word_key")
    columns = ["line_id", "pos", "word", "bucket", "count", "arrived_at"]

    def shape(rows: DataFrame) -> DataFrame:
        return rows.withColumn("out", format_word_equals("word", "count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if marker_exists(spark, paths.marker):
            return
        counted = _counted(counts, batch, batch_id, paths, "whitespace", ignore_case=True)
        staged = batch_folder(paths.sub("staged"), batch_id)
        write_compact(counted, staged)
        rows = spark.read.parquet(staged)
        counts.carry(rows, batch_id)
        # Common words are hashed once and sent to all tasks, so that no token is shuffled for its bucket.
        bucket = hash_bucket(java_string_hash("word_key"))
        common = rows.groupBy("word_key").count().orderBy(F.desc("count")).limit(COMMON_WORDS).select("word_key", bucket.alias("_known"))
        stop = (
            rows.filter(equals_ignore_case("word", stop_word))
            .agg(F.min(F.struct(F.unix_micros("arrived_at").alias("at"), "line_id", "pos", "word")).alias("s"))
            .collect()[0]["s"]
        )
        kept = rows
        if stop is not None:
            first = {"arrived_at": F.timestamp_micros(F.lit(stop["at"])), "line_id": F.lit(stop["line_id"]), "pos": F.lit(stop["pos"])}
            bound = F.struct(*[first[c].alias(c) for c in STREAM_ORDER])
            kept = rows.filter(at_or_before(STREAM_ORDER, bound))
        placed = kept.join(F.broadcast(common), "word_key", "left").withColumn("bucket", F.coalesce("_known", bucket))
        _rows_writer(paths.rows, columns)(placed, batch_id)
        _shaped(_text_writer(paths.text, "out"), shape)(spark.read.parquet(batch_folder(paths.rows, batch_id)), batch_id)
        if stop is not None:
            marker = spark.createDataFrame(
                [(batch_id, stop["line_id"], stop["pos"], stop["word"])],
                "batch_id BIGINT, line_id BIGINT, pos INT, word STRING",
            )
            marker.coalesce(1).write.mode("overwrite").parquet(paths.marker)

    lines = line_stream(spark, source[0], source[1], max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    run_until_done(writer, stop_when=lambda: marker_exists(spark, paths.marker))
    return shape(read_rows(spark, paths.rows, "line_id BIGINT, pos INT, word STRING, bucket INT, count BIGINT, arrived_at TIMESTAMP"))


def stop_point_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    find_stop: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads the feed up to its first stop token, leaves a durable marker there and stops the stream.

    ``find_stop`` turns the new lines of a micro-batch into one row: stop_line_id, stop_pos and
    stop_word, null without a stop token, and the kept_tokens and kept_lines before it. Returns one
    such row for the whole stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if marker_exists(spark, paths.marker):
            return
        folder = batch_folder(paths.rows, batch_id)
        find_stop(new_lines(batch, batch_id, paths)).write.mode("overwrite").parquet(folder)
        stop = spark.read.parquet(folder).filter("stop_line_id IS NOT NULL")
        if not stop.isEmpty():
            stop.select("stop_line_id", "stop_pos", "stop_word").write.mode("overwrite").parquet(paths.marker)

    lines = line_stream(spark, source[0], source[1], max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    run_until_done(writer, stop_when=lambda: marker_exists(spark, paths.marker))
    schema = "stop_line_id BIGINT, stop_pos INT, stop_word STRING, kept_tokens BIGINT, kept_lines BIGINT"
    stops = [F.max(c).alias(c) for c in ("stop_line_id", "stop_pos", "stop_word")]  # one batch at most has a stop
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("kept_tokens", "kept_lines")]
    return read_rows(spark, paths.rows, schema).agg(*stops, *sums)


def final_totals(rows: DataFrame) -> DataFrame:
    """Per lower-cased word of the written rows: its final count (word, count, taken_at)."""
    return rows.groupBy(word_key("word").alias("word")).agg(
        F.max("count").alias("count"), F.max("arrived_at").alias("taken_at")
    )


# --- resume from a saved snapshot ----------------------------------------------------------------


def resumed_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    saved_counts: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Case-insensitive running count that continues from the latest saved snapshot.

    The saved counts are the totals that the first micro-batch goes on from. Returns rows (line_id, pos, word, count, out).
    """
    latest_id = saved_counts.select(F.max("snapshot_id")).scalar()
    saved = saved_counts.filter(F.col("snapshot_id") == latest_id).select(
        F.col("word").alias("word_key"), F.col("count").alias("before")
    )
    counts = CarriedCounts(paths.sub("totals-so-far"), "word_key", saved)
    columns = ["line_id", "pos", "word", "count", "arrived_at"]

    def shape(rows: DataFrame) -> DataFrame:
        return rows.withColumn("out", format_word_equals("word", "count")).withColumn("word_key", word_key("word"))

    save = write_batch_outputs(paths.rows, columns, [_shaped(w, shape) for w in (_text_writer(paths.text, "out"), counts.carry)])

    def write(batch: DataFrame, batch_id: int) -> None:
        save(_counted(counts, batch, batch_id, paths, "whitespace", ignore_case=True), batch_id)

    lines = line_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return shape(read_rows(spark, paths.rows, "line_id BIGINT, pos INT, word STRING, count BIGINT, arrived_at TIMESTAMP"))


def save_resumed_snapshot(saved_counts: DataFrame, rows: DataFrame, table_dir: str) -> DataFrame:
    """Write the next snapshot: every word of the latest snapshot or of ``rows`` with its final count."""
    latest_id = saved_counts.select(F.max("snapshot_id")).scalar()
    saved = saved_counts.filter(F.col("snapshot_id") == latest_id).select("word", F.col("count").alias("_saved"))
    final = rows.groupBy(F.col("word_key").alias("word")).agg(
        F.max("count").alias("_final"), F.max("arrived_at").alias("_at")
    )
    taken = rows.select(F.max("arrived_at")).scalar()
    merged = saved.join(final, "word", "full_outer").select(
        (latest_id + 1).cast("long").alias("snapshot_id"),
        "word",
        F.coalesce("_final", "_saved").cast("long").alias("count"),
        taken.alias("taken_at"),
    )
    return write_snapshot(merged, latest_id + 1, table_dir)


# --- message log ---------------------------------------------------------------------------------

MESSAGE_ROWS = "topic STRING, partition INT, offset BIGINT, pos INT, word STRING, count BIGINT, value STRING"


def message_count_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    publish_topic: str = "counts",
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running 'word,n' counts over decodable message-log lines; undecodable records are quarantined.

    Null and non-UTF-8 records go to a quarantine folder with their raw bytes and coordinates.
    Whitespace tokens of the decoded lines are counted in log order (ts, topic, partition, offset,
    pos), and each 'word,n' is published. Repeated reads of an offset are dropped.
    """
    key = ["topic", "partition", "offset"]
    counts = CarriedCounts(paths.sub("totals-so-far"), "word")
    columns = [*key, "pos", "word", "count", "value"]
    save = write_batch_outputs(
        paths.rows, columns, [_message_writer(paths.messages, publish_topic, bootstrap_servers), counts.carry]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = new_rows(batch, batch_id, key, ["ts", *key], default_chunks(spark), paths.sub("records"))
        decoded = decode_records(rows)
        quarantined_messages(decoded).write.mode("overwrite").parquet(batch_folder(paths.sub("quarantine"), batch_id))
        ok = decoded.filter(F.col("status") == "ok")
        tokens = explode_tokens(ok, whitespace_tokens("line"), [*key, "ts", "chunk"])
        counted = counts.count(tokens, batch_id, ["ts", *key, "pos"])
        save(counted.withColumn("value", format_word_csv("word", "count")), batch_id)

    records = message_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(records.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return read_rows(spark, paths.rows, MESSAGE_ROWS)


# --- ordered line stream -------------------------------------------------------------------------

LINE_ROWS = "line_id BIGINT, channel STRING, sent_at TIMESTAMP, arrived_at TIMESTAMP, line STRING, seq BIGINT"


def sequenced_line_stream(
    spark: SparkSession,
    source: tuple[str, str],
    paths: JobPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct lines of the stream with ``seq``, their 1-based position in arrival order.

    Each micro-batch numbers its new lines range by range and adds the number of lines written by earlier batches, kept as a one-row-per-batch progress table.
    """
    progress = paths.sub("progress")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_rows(spark, progress, "batch_id BIGINT, lines BIGINT").filter(F.col("batch_id") < batch_id)
        offset = earlier.select(F.coalesce(F.sum("lines"), F.lit(0))).collect()[0][0]
        numbered = running_total(new_lines(batch, batch_id, paths), [], LINE_ORDER, out="seq").withColumn("seq", F.col("seq") + F.lit(offset))
        out = batch_folder(paths.rows, batch_id)
        numbered.select("line_id", "channel", "sent_at", "arrived_at", "line", "seq").write.mode("overwrite").parquet(
            out
        )
        written = spark.read.parquet(out).count()
        spark.createDataFrame([(batch_id, written)], "batch_id BIGINT, lines BIGINT").write.mode("overwrite").parquet(
            batch_folder(progress, batch_id)
        )

    lines = line_stream(spark, source[0], source[1], max_files_per_trigger)
    run_until_done(lines.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint))
    return read_rows(spark, paths.rows, LINE_ROWS)
