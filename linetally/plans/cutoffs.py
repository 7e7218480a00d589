"""Stop words: where a token stream ends at its first stop token, globally or per channel.

Only lines that can contain the stop word (a case-insensitive substring test) are exploded into
tokens to find the first stop token; the kept counts then come from per-line token counts, so
no per-token rows are needed for the bulk of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import equals_ignore_case, space_tokens, token_count, whitespace_tokens
from linetally.operators import explode_tokens, first_match, first_match_per_group
from linetally.plans.feed import TOKEN_ORDER, feed_lines
from linetally.session import new_work_dir
from linetally.sources import read_table
from linetally.sources.streams import table_stream_location
from linetally.streaming.jobs import JobPaths, stop_point_stream


def _may_contain(line: Column, stop_word: Column) -> Column:
    """Cheap line-level test that is true for every line holding a matching token."""
    quoted = F.replace(stop_word, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.coalesce(F.regexp(line, F.concat(F.lit(r"(?iu)\Q"), quoted, F.lit(r"\E"))), F.lit(False))


def _before_line(stop: Column) -> Column:
    """True for lines strictly before the stop token's line in stream order (all lines if no stop)."""
    here = F.struct(F.col("arrived_at").alias("a"), F.col("line_id").alias("b"))
    there = F.struct(stop.getField("arrived_at").alias("a"), stop.getField("line_id").alias("b"))
    return stop.isNull() | (here < there)


def stream_until_sentinel(
    spark: SparkSession, data_dir: str, stop_word: str = "exit", work_dir: str | None = None
) -> DataFrame:
    """Where the whitespace-token stream ends at its first stop token, and what comes before it.

    One row: the stop token's line_id, pos and spelling (null without a stop token), the kept
    tokens (up to and including it) and the kept lines (lines holding a kept token). The stream
    stops once the stop token stands in ``stop-marker`` in the job folder.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "until-stop-word"))
    source = table_stream_location(spark, data_dir, "line_feed")
    return stop_point_stream(spark, source, paths, lambda lines: stop_point(lines, stop_word))


def stop_point(lines: DataFrame, stop_word: str) -> DataFrame:
    """The first stop token of distinct ``lines`` and what comes before it, as one row."""
    word = F.lit(stop_word)
    candidates = lines.filter(_may_contain(F.col("line"), word))
    cand_tokens = explode_tokens(candidates, whitespace_tokens("line"), ["line_id", "arrived_at"])
    stop = first_match(cand_tokens, equals_ignore_case("word", word), TOKEN_ORDER, ["word"]).scalar()
    sized = lines.withColumn("tokens", token_count(whitespace_tokens("line")))
    before = _before_line(stop)
    totals = sized.agg(
        F.coalesce(F.sum(F.when(before, F.col("tokens"))), F.lit(0)).alias("_tokens"),
        F.count_if(before & (F.col("tokens") > 0)).alias("_lines"),
    )
    has_stop = stop.isNotNull()
    return totals.select(
        stop.getField("line_id").alias("stop_line_id"),
        stop.getField("pos").alias("stop_pos"),
        stop.getField("word").alias("stop_word"),
        (F.col("_tokens") + F.when(has_stop, stop.getField("pos") + 1).otherwise(0)).cast("long").alias("kept_tokens"),
        (F.col("_lines") + F.when(has_stop, 1).otherwise(0)).cast("long").alias("kept_lines"),
    )


def channel_tokens(tokenizer: Column, line: str = "line") -> Column:
    """Token array by the channel's configured tokenizer ('space' or 'whitespace')."""
    return F.when(tokenizer == "space", space_tokens(line)).otherwise(whitespace_tokens(line))


def channel_stops(lines: DataFrame) -> DataFrame:
    """Per channel with a stop word: the first stop token under the channel's own tokenizer.

    ``lines`` carries channel, line_id, arrived_at, line, tokenizer and stop_word.
    """
    configured = lines.filter(F.col("stop_word").isNotNull())
    candidates = configured.filter(_may_contain(F.col("line"), F.col("stop_word")))
    toks = explode_tokens(
        candidates, channel_tokens(F.col("tokenizer")), ["channel", "line_id", "arrived_at", "stop_word"]
    )
    return first_match_per_group(
        toks, ["channel"], equals_ignore_case("word", F.col("stop_word")), TOKEN_ORDER, ["word"]
    ).withColumnRenamed("first", "stop")


def with_stops(spark: SparkSession, data_dir: str, channels: DataFrame) -> DataFrame:
    """``channels`` with each one's first stop token as ``stop``, null without one.

    The rows are written to a table of their own. Spark then knows that they are few, and joins the
    feed to them where it lies; a busy channel's lines never gather in one task.
    """
    folder = new_work_dir(spark, "channel-stops")
    feed = read_table(spark, data_dir, "line_feed").select("line_id", "channel", "arrived_at", "line")
    stops = channel_stops(feed.join(channels.filter(F.col("stop_word").isNotNull()), "channel"))
    channels.join(stops, "channel", "left").write.parquet(folder)
    return spark.read.parquet(folder)


def per_channel_stop_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel configured with a stop word: its first stop token and kept/total tokens."""
    channels = read_table(spark, data_dir, "channels").select("channel", "tokenizer", "stop_word")
    configured = with_stops(spark, data_dir, channels.filter(F.col("stop_word").isNotNull()))
    lines = feed_lines(spark, data_dir).select("line_id", "channel", "arrived_at", "line")
    sized = lines.join(configured, "channel").withColumn("tokens", token_count(channel_tokens(F.col("tokenizer"))))
    before = _before_line(F.col("stop"))
    per_channel = sized.groupBy("channel").agg(
        F.sum(F.when(before, F.col("tokens")).otherwise(0)).alias("_kept"),
        F.sum("tokens").cast("long").alias("total_tokens"),
    )
    out = configured.join(per_channel, "channel", "left")
    stop = F.col("stop")
    return out.select(
        "channel",
        stop.getField("line_id").alias("stop_line_id"),
        stop.getField("pos").alias("stop_pos"),
        stop.getField("word").alias("stop_word"),
        (F.coalesce("_kept", F.lit(0)) + F.when(stop.isNotNull(), stop.getField("pos") + 1).otherwise(0))
        .cast("long")
        .alias("kept_tokens"),
        F.coalesce("total_tokens", F.lit(0)).cast("long").alias("total_tokens"),
    )


# Reference SQL (DuckDB). The stop test spells out, per character, every character that matches
# 'exit' ignoring case one character at a time: e/E, x/X, i/I/İ/ı, t/T.
_EXIT_CLASS = "'[eE][xX][iIİı][tT]'"

STREAM_UNTIL_SENTINEL_SQL = r"""
WITH lines AS (SELECT line_id, any_value(arrived_at) AS arrived_at, any_value(line) AS line
               FROM line_feed GROUP BY line_id),
stripped AS (SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM lines WHERE line IS NOT NULL),
arrays AS (SELECT *, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                          ELSE string_split_regex(s, '[ \t\n\x0B\f\r]+') END AS toks FROM stripped),
tokens AS (SELECT line_id, arrived_at, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays),
stop AS (SELECT arrived_at AS a, line_id AS l, pos AS p, word AS w FROM tokens
         WHERE regexp_full_match(word, """ + _EXIT_CLASS + r""")
         ORDER BY arrived_at, line_id, pos LIMIT 1),
kept AS (SELECT t.* FROM tokens t LEFT JOIN stop s ON true
         WHERE s.a IS NULL OR t.arrived_at < s.a
            OR (t.arrived_at = s.a AND (t.line_id < s.l OR (t.line_id = s.l AND t.pos <= s.p))))
SELECT (SELECT l FROM stop) AS stop_line_id, (SELECT p FROM stop) AS stop_pos, (SELECT w FROM stop) AS stop_word,
       count(*)::BIGINT AS kept_tokens, count(DISTINCT line_id)::BIGINT AS kept_lines
FROM kept
"""

PER_CHANNEL_STOP_CUTOFF_SQL = r"""
WITH lines AS (SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
                      any_value(line) AS line FROM line_feed GROUP BY line_id),
conf AS (SELECT channel, tokenizer, stop_word FROM channels WHERE stop_word IS NOT NULL),
arrays AS (
  SELECT l.*, c.tokenizer,
         CASE WHEN c.tokenizer = 'space' THEN
                CASE WHEN regexp_replace(line, ' +$', '') = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
              ELSE
                CASE WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END
         END AS toks
  FROM lines l JOIN conf c USING (channel) WHERE line IS NOT NULL),
tokens AS (SELECT channel, line_id, arrived_at, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY arrived_at, line_id, pos) AS rn FROM tokens),
stops AS (SELECT channel, arg_min(line_id, rn) AS l, arg_min(pos, rn) AS p, arg_min(word, rn) AS w, min(rn) AS rn
          FROM ranked WHERE regexp_full_match(word, """ + _EXIT_CLASS + r""") GROUP BY channel),
totals AS (SELECT r.channel, count(*) AS total_tokens,
                  count(*) FILTER (WHERE s.rn IS NULL OR r.rn <= s.rn) AS kept_tokens
           FROM ranked r LEFT JOIN stops s USING (channel) GROUP BY r.channel)
SELECT c.channel, s.l AS stop_line_id, s.p AS stop_pos, s.w AS stop_word,
       coalesce(t.kept_tokens, 0)::BIGINT AS kept_tokens, coalesce(t.total_tokens, 0)::BIGINT AS total_tokens
FROM conf c LEFT JOIN stops s USING (channel) LEFT JOIN totals t USING (channel)
"""
