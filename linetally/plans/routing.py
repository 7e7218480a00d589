"""Per-channel counting under each channel's own tokenizer, case rule and stop word.

Lines of listed channels are joined to their settings and first stop token (a small table; Spark
broadcasts it when its measured size allows), tokenized, cut at that stop token, and counted with the skew-safe running count keyed by (channel, word key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import format_word_csv, word_key
from linetally.operators import explode_tokens, order_ranges, running_word_count
from linetally.operators.cutoff import at_or_before
from linetally.plans.cutoffs import channel_tokens, with_stops
from linetally.plans.feed import LINE_ORDER, TOKEN_ORDER, duck_lower, feed_lines
from linetally.session import default_chunks, new_work_dir
from linetally.sinks import message_records, publish_messages
from linetally.sources import read_table


def unrouted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose channel is missing from the channel table (retired or unknown sources)."""
    channels = read_table(spark, data_dir, "channels").select("channel")
    lines = feed_lines(spark, data_dir).join(channels, "channel", "left_anti")
    return lines.select("line_id", "channel", "sent_at", "arrived_at", "line")


def routed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of listed channels with their channel's settings and first stop token."""
    channels = read_table(spark, data_dir, "channels").select(
        "channel", "tokenizer", "ignore_case", "stop_word", "topic"
    )
    lines = feed_lines(spark, data_dir).select("line_id", "channel", "arrived_at", "line")
    return lines.join(with_stops(spark, data_dir, channels), "channel")


def kept_routed_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of routed lines up to each channel's stop token, with count_key, the word as it is counted."""
    carried = [c for c in lines.columns if c not in ("line", "tokenizer", "stop_word")]
    tokens = explode_tokens(lines, channel_tokens(F.col("tokenizer")), carried)
    kept = tokens.filter(at_or_before(TOKEN_ORDER, F.col("stop"))).drop("stop")
    return kept.withColumn("count_key", F.when(F.col("ignore_case"), word_key("word")).otherwise(F.col("word")))


def routed_counts(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Kept tokens of listed channels with their running count per (channel, count_key)."""
    folder = new_work_dir(spark, "routed-ranges")
    ranged = order_ranges(routed_lines(spark, data_dir), LINE_ORDER, chunks or default_chunks(spark), folder)
    return running_word_count(
        ranged,
        channel_tokens(F.col("tokenizer")),
        LINE_ORDER,
        ["line_id", "topic"],
        lambda word: F.when(F.col("ignore_case"), word_key(word)).otherwise(word),
        by=["channel"],
        kept=at_or_before(TOKEN_ORDER, F.col("stop")),
        key="count_key",
    )


def channel_routed_word_count_job(
    spark: SparkSession,
    data_dir: str,
    chunks: int | None = None,
    bootstrap_servers: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """'word,n' records per kept token, each published to its channel's topic.

    Without ``bootstrap_servers`` the records are landed in ``messages`` in the job folder. Lines of
    channels that the channel table lacks are reported in ``unrouted-lines`` there.
    """
    folder = work_dir or new_work_dir(spark, "routed-counts")
    routed_counts(spark, data_dir, chunks).select(
        "channel", "line_id", "pos", "word", "count", "topic", format_word_csv("word", "count").alias("value")
    ).write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    if bootstrap_servers:
        publish_messages(rows, bootstrap_servers, F.col("topic"))
    else:
        message_records(rows, topic=F.col("topic")).write.mode("overwrite").parquet(f"{folder}/messages")
    unrouted_lines(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/unrouted-lines")
    return rows


def topic_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per (topic, channel, word) as emitted by the routed job.

    For ignore-case channels the word is the lower-cased key. A word's largest running count is
    the number of kept tokens with its key, so this is a plain partial aggregate, no window.
    """
    kept = kept_routed_tokens(routed_lines(spark, data_dir))
    return kept.groupBy("topic", "channel", F.col("count_key").alias("word")).agg(F.count(F.lit(1)).alias("total"))


_ROUTED_TOKENS_CTE = r"""
WITH lines AS (SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
                      any_value(line) AS line FROM line_feed GROUP BY line_id),
arrays AS (
  SELECT l.*, c.ignore_case, c.stop_word, c.topic,
         CASE WHEN c.tokenizer = 'space' THEN
                CASE WHEN regexp_replace(line, ' +$', '') = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
              ELSE
                CASE WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END
         END AS toks
  FROM lines l JOIN channels c USING (channel) WHERE line IS NOT NULL),
tokens AS (SELECT channel, line_id, arrived_at, ignore_case, stop_word, topic, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY arrived_at, line_id, pos) AS rn FROM tokens),
stops AS (SELECT channel, min(rn) AS stop_rn FROM ranked
          WHERE stop_word IS NOT NULL AND regexp_full_match(word, '[eE][xX][iIİı][tT]') GROUP BY channel),
kept AS (SELECT r.*, CASE WHEN ignore_case THEN """ + duck_lower("word") + r""" ELSE word END AS count_key
         FROM ranked r LEFT JOIN stops s USING (channel) WHERE s.stop_rn IS NULL OR r.rn <= s.stop_rn)
"""

CHANNEL_ROUTED_WORD_COUNT_JOB_SQL = _ROUTED_TOKENS_CTE + """
SELECT channel, line_id, pos, word,
       row_number() OVER (PARTITION BY channel, count_key ORDER BY rn)::BIGINT AS count, topic,
       word || ',' || row_number() OVER (PARTITION BY channel, count_key ORDER BY rn) AS value
FROM kept
"""

TOPIC_WORD_TOTALS_SQL = _ROUTED_TOKENS_CTE + """
SELECT topic, channel, count_key AS word, count(*)::BIGINT AS total FROM kept GROUP BY 1, 2, 3
"""

UNROUTED_LINES_SQL = """
WITH d AS (SELECT line_id, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
                  any_value(arrived_at) AS arrived_at, any_value(line) AS line FROM line_feed GROUP BY line_id)
SELECT * FROM d WHERE channel NOT IN (SELECT channel FROM channels)
"""
