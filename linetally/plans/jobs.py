"""The word-count jobs as queries: each runs its streaming (or batch) job over the tables in
``data_dir`` into a fresh folder of the shared work area and returns the rows it wrote.

Streams read the feed's Parquet files as they land; here the landed files are the input tables,
processed with an available-now trigger so the job ends when the input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import format_word_paren, space_tokens
from linetally.operators import explode_tokens, order_ranges, running_total
from linetally.plans.people import adults_rendered, people, validation_status
from linetally.plans.counts import DUCK_JAVA_HASH_SQL as _DUCK_JAVA_HASH_SQL
from linetally.plans.feed import duck_lower
from linetally.plans.running import SOCKET_WORD_COUNTS_SQL, WHITESPACE_TOKENS_CTE
from linetally.session import default_chunks, new_work_dir
from linetally.sinks.snapshots import write_snapshot
from linetally.sinks.text import read_text_lines, write_text_lines
from linetally.sources import read_table, text_file_lines, unreadable_files
from linetally.sources.streams import table_stream_location
from linetally.streaming import jobs as stream_jobs
from linetally.streaming.jobs import JobPaths


def _paths(spark: SparkSession, label: str, work_dir: str | None) -> JobPaths:
    return JobPaths(work_dir or new_work_dir(spark, label))


def socket_word_count_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Single-space tokens with their case-sensitive running count, appended as '(word,n)' text."""
    paths = _paths(spark, "socket-word-count", work_dir)
    source = table_stream_location(spark, data_dir, "line_feed")
    return stream_jobs.word_count_stream(spark, source, paths, tokenizer="space", form="paren")


def topic_word_count_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str = "counts",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Whitespace tokens with their case-sensitive running count, published as 'word,n' messages.

    Without ``bootstrap_servers`` the message records (topic, value) land as Parquet in the
    job's ``messages`` folder instead of a broker topic.
    """
    paths = _paths(spark, "topic-word-count", work_dir)
    source = table_stream_location(spark, data_dir, "line_feed")
    return stream_jobs.word_count_stream(
        spark, source, paths, form="csv", publish_topic=topic, bootstrap_servers=bootstrap_servers
    )


def case_insensitive_count_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, stop_word: str = "exit"
) -> DataFrame:
    """Case-insensitive running count emitting 'Word=n', ending after the first stop token.

    After the stop, the final totals of the kept tokens are written as a table and as a saved
    counter snapshot (``totals`` and ``snapshots`` in the job folder).
    """
    paths = _paths(spark, "case-insensitive-count", work_dir)
    source = table_stream_location(spark, data_dir, "line_feed")
    rows = stream_jobs.stop_word_count_stream(spark, source, paths, stop_word)
    totals = stream_jobs.final_totals(rows)
    totals.write.mode("overwrite").parquet(paths.sub("totals"))
    state = totals.select(F.lit(1).cast("long").alias("snapshot_id"), "word", "count", "taken_at")
    write_snapshot(state, 1, paths.sub("snapshots"))
    return rows.select("line_id", "pos", "word", "bucket", "count", "out")


def resume_word_count_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continue the case-insensitive count from the latest saved snapshot, then save the next one."""
    paths = _paths(spark, "resume-word-count", work_dir)
    source = table_stream_location(spark, data_dir, "line_feed")
    saved = read_table(spark, data_dir, "saved_counts")
    rows = stream_jobs.resumed_count_stream(spark, source, paths, saved)
    stream_jobs.save_resumed_snapshot(saved, rows, paths.sub("snapshots"))
    return rows.select("line_id", "pos", "word", "count", "out")


def message_log_word_count_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: str = "counts",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Running 'word,n' counts over the message log's decodable lines; bad records quarantined."""
    paths = _paths(spark, "message-log-word-count", work_dir)
    source = table_stream_location(spark, data_dir, "feed_messages")
    return stream_jobs.message_count_stream(spark, source, paths, topic, bootstrap_servers)


def source_line_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct lines of the streamed feed with their 1-based position in arrival order."""
    paths = _paths(spark, "line-stream", work_dir)
    source = table_stream_location(spark, data_dir, "line_feed")
    return stream_jobs.sequenced_line_stream(spark, source, paths)


def sink_text_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The '(word,n)' lines of the single-space job, written as a text folder and read back."""
    paths = _paths(spark, "text-lines", work_dir)
    socket_word_count_job(spark, data_dir, paths.root)
    return read_text_lines(spark, paths.text)


def file_word_count_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, chunks: int | None = None
) -> DataFrame:
    """Running count of single-space tokens over every landed file version, read once as text.

    Order is (modified_at, file_id, line_no, pos). Lines are range-partitioned on that order so
    the running count stays balanced; the '(word,n)' lines go to a text folder and files with
    unreadable content are listed in an ``unreadable`` folder.
    """
    paths = _paths(spark, "file-word-count", work_dir)
    files = read_table(spark, data_dir, "text_files")
    unreadable_files(files).write.mode("overwrite").parquet(paths.sub("unreadable"))
    lines = text_file_lines(files.select("file_id", "modified_at", "content"))
    ranged = order_ranges(
        lines, ["modified_at", "file_id", "line_no"], chunks or default_chunks(spark), paths.sub("ranges")
    )
    tokens = explode_tokens(ranged, space_tokens("line"), ["chunk", "file_id", "modified_at", "line_no"])
    counted = running_total(tokens, ["word"], ["modified_at", "file_id", "line_no", "pos"])
    rows = counted.select("file_id", "line_no", "pos", "word", "count", format_word_paren("word", "count").alias("out"))
    rows.write.mode("overwrite").parquet(paths.rows)
    written = spark.read.parquet(paths.rows)
    write_text_lines(written, "out", paths.text)
    return written


def adult_filter_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, min_age: int = 18) -> DataFrame:
    """Person records aged ``min_age`` or more with their 'Name: age N' text, written as text lines."""
    paths = _paths(spark, "adult-filter", work_dir)
    adults = adults_rendered(spark, data_dir, min_age)
    adults.write.mode("overwrite").parquet(paths.rows)
    written = spark.read.parquet(paths.rows)
    write_text_lines(written.filter(F.col("out").isNotNull()), "out", paths.text)
    return written


def people_validation_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_age: int = 130) -> DataFrame:
    """Route person records: 'ok' rows to a clean table, the others to quarantine; returns statuses."""
    paths = _paths(spark, "people-validation", work_dir)
    checked = validation_status(people(spark, data_dir), max_age)
    checked.write.mode("overwrite").partitionBy("status").parquet(paths.rows)
    written = spark.read.parquet(paths.rows)
    written.filter(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(paths.sub("clean"))
    written.filter(F.col("status") != "ok").write.mode("overwrite").parquet(paths.sub("quarantine"))
    return written.select("person_id", "status")


SOCKET_WORD_COUNT_JOB_SQL = SOCKET_WORD_COUNTS_SQL
SINK_TEXT_LINES_SQL = "SELECT out AS value FROM (" + SOCKET_WORD_COUNTS_SQL + ")"
TOPIC_WORD_COUNT_JOB_SQL = WHITESPACE_TOKENS_CTE + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos)::BIGINT AS count,
       word || ',' || row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS value
FROM tokens
"""

FILE_WORD_COUNT_JOB_SQL = r"""
WITH f AS (
  SELECT file_id, modified_at,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
  FROM text_files WHERE content IS NOT NULL),
lines AS (SELECT file_id, modified_at, CAST(unnest(generate_series(0, len(ls) - 1)) AS INTEGER) AS line_no,
                 unnest(ls) AS line FROM f),
arrays AS (SELECT *, CASE WHEN regexp_replace(line, ' +$', '') = '' AND line <> '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM lines),
tokens AS (SELECT file_id, modified_at, line_no, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays),
counted AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY modified_at, file_id, line_no, pos)::BIGINT AS count
            FROM tokens)
SELECT file_id, line_no, pos, word, count, '(' || word || ',' || count || ')' AS out FROM counted
"""

CASE_INSENSITIVE_COUNT_JOB_SQL = WHITESPACE_TOKENS_CTE + """
, stop AS (SELECT arrived_at AS a, line_id AS l, pos AS p FROM tokens
           WHERE regexp_full_match(word, '[eE][xX][iIİı][tT]') ORDER BY 1, 2, 3 LIMIT 1),
kept AS (SELECT t.* FROM tokens t LEFT JOIN stop s ON true
         WHERE s.a IS NULL OR t.arrived_at < s.a
            OR (t.arrived_at = s.a AND (t.line_id < s.l OR (t.line_id = s.l AND t.pos <= s.p)))),
counted AS (SELECT *, """ + duck_lower("word") + """ AS k,
                   row_number() OVER (PARTITION BY """ + duck_lower("word") + """ ORDER BY arrived_at, line_id, pos)::BIGINT
                     AS count FROM kept)
SELECT line_id, pos, word, (""" + _DUCK_JAVA_HASH_SQL + """)::INTEGER % 2 AS bucket, count, word || '=' || count AS out
FROM counted
"""

RESUME_WORD_COUNT_JOB_SQL = WHITESPACE_TOKENS_CTE + """
, s AS (SELECT word AS k, count AS saved FROM saved_counts
        WHERE snapshot_id = (SELECT max(snapshot_id) FROM saved_counts)),
counted AS (SELECT line_id, pos, word,
                   (coalesce(saved, 0) + row_number() OVER (PARTITION BY """ + duck_lower("word") + """
                                                            ORDER BY arrived_at, line_id, pos))::BIGINT AS count
            FROM tokens LEFT JOIN s ON s.k = """ + duck_lower("word") + """)
SELECT line_id, pos, word, count, word || '=' || count AS out FROM counted
"""

SOURCE_LINE_STREAM_SQL = """
WITH d AS (SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
                  any_value(arrived_at) AS arrived_at, any_value(line) AS line FROM line_feed GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY arrived_at, line_id)::BIGINT AS seq FROM d
"""

MESSAGE_LOG_WORD_COUNT_JOB_SQL = r"""
WITH d AS (SELECT topic, partition, "offset", any_value(ts) AS ts, any_value(value) AS value
           FROM feed_messages GROUP BY 1, 2, 3),
ok AS (SELECT topic, partition, "offset", ts, decode(value) AS line FROM d
       WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL),
stripped AS (SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM ok),
arrays AS (SELECT *, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                          ELSE string_split_regex(s, '[ \t\n\x0B\f\r]+') END AS toks FROM stripped),
tokens AS (SELECT topic, partition, "offset", ts, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays),
counted AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY ts, topic, partition, "offset", pos)::BIGINT AS count
            FROM tokens)
SELECT topic, partition, "offset", pos, word, count, word || ',' || count AS value FROM counted
"""
