"""Tokenizers, first words and running counts over the distinct feed lines in stream order.

Running counts use :func:`linetally.operators.running_total`: lines are cut into contiguous
ranges of stream order, each (range, key) is ranked locally and offset by the key's total in
earlier ranges, so a hot word or hot channel never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import first_word_upper as first_word_upper_col
from linetally.functions import whitespace_tokens, word_key
from linetally.operators import first_match_per_group, order_ranges, running_total, running_word_count
from linetally.plans.feed import (
    LINE_ORDER,
    TOKEN_ORDER,
    duck_lower,
    duck_upper,
    feed_lines,
    feed_tokens,
    line_token_counts,
    ranged_feed_lines,
    ranged_feed_tokens,
    tokens_of,
    with_word_key,
)
from linetally.session import default_chunks, new_work_dir
from linetally.sources import read_table

TOKENIZE_WHITESPACE_SQL = r"""
WITH lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id),
stripped AS (SELECT line_id, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s
             FROM lines WHERE line IS NOT NULL),
arrays AS (SELECT line_id, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                               ELSE string_split_regex(s, '[ \t\n\x0B\f\r]+') END AS toks FROM stripped)
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS word
FROM arrays
"""

TOKENIZE_SPACE_SQL = r"""
WITH lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id),
stripped AS (SELECT line_id, line, regexp_replace(line, ' +$', '') AS s FROM lines WHERE line IS NOT NULL),
arrays AS (SELECT line_id, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                               ELSE string_split(s, ' ') END AS toks FROM stripped)
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS word
FROM arrays
"""

FIRST_WORD_UPPER_SQL = """
WITH lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id)
SELECT line_id, """ + duck_upper("split_part(line, ' ', 1)") + """ AS word FROM lines
"""

_ORDERED_TOKENS = r"""
WITH lines AS (
  SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
         any_value(line) AS line FROM line_feed GROUP BY line_id),
stripped AS (SELECT *, regexp_replace(line, '{trail}', '') AS s FROM lines WHERE line IS NOT NULL),
arrays AS (SELECT *, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[] ELSE {split} END AS toks
           FROM stripped),
tokens AS (SELECT line_id, channel, arrived_at, unnest(toks) AS word,
                  CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos FROM arrays)
"""
WHITESPACE_TOKENS_CTE = _ORDERED_TOKENS.format(
    trail=r"[ \t\n\x0B\f\r]+$", split=r"string_split_regex(s, '[ \t\n\x0B\f\r]+')"
)
SPACE_TOKENS_CTE = _ORDERED_TOKENS.format(trail=" +$", split="string_split(s, ' ')")

RUNNING_COUNT_IGNORE_CASE_SQL = WHITESPACE_TOKENS_CTE + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY """ + duck_lower("word") + """ ORDER BY arrived_at, line_id, pos)::BIGINT AS count
FROM tokens
"""

RUNNING_COUNT_PER_CHANNEL_SQL = WHITESPACE_TOKENS_CTE + """
SELECT line_id, pos, channel, word,
       row_number() OVER (PARTITION BY channel, word ORDER BY arrived_at, line_id, pos)::BIGINT AS count
FROM tokens
"""

RUNNING_SUM_BY_KEY_SQL = r"""
WITH lines AS (
  SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
         any_value(line) AS line FROM line_feed GROUP BY line_id),
sized AS (
  SELECT line_id, channel, arrived_at,
         CASE WHEN line IS NULL THEN 0
              WHEN line = '' THEN 1
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN 0
              ELSE len(string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                          '[ \t\n\x0B\f\r]+')) END::BIGINT AS tokens
  FROM lines)
SELECT line_id, channel, tokens,
       sum(tokens) OVER (PARTITION BY channel ORDER BY arrived_at, line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_tokens
FROM sized
"""

NEW_WORD_FIRST_SEEN_SQL = WHITESPACE_TOKENS_CTE + """
SELECT word_key, line_id, pos, channel, arrived_at, word FROM (
  SELECT """ + duck_lower("word") + """ AS word_key, line_id, pos, channel, arrived_at, word,
         row_number() OVER (PARTITION BY """ + duck_lower("word") + """ ORDER BY arrived_at, line_id, pos) AS rn
  FROM tokens) WHERE rn = 1
"""

SOCKET_WORD_COUNTS_SQL = SPACE_TOKENS_CTE + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos)::BIGINT AS count,
       '(' || word || ',' || row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) || ')' AS out
FROM tokens
"""

LIMIT_FIRST_N_SQL = SPACE_TOKENS_CTE + """
SELECT line_id, pos, word, count FROM (
  SELECT line_id, pos, word, arrived_at,
         row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos)::BIGINT AS count
  FROM tokens) ORDER BY arrived_at, line_id, pos LIMIT 10
"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word) for whitespace tokens of every distinct line."""
    return feed_tokens(spark, data_dir, "whitespace", keep=("line_id",))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, pos, word) for single-space tokens of every distinct line."""
    return feed_tokens(spark, data_dir, "space", keep=("line_id",))


def first_word_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, word): each distinct line's upper-cased text before its first space."""
    lines = feed_lines(spark, data_dir).select("line_id", "line")
    return lines.select("line_id", first_word_upper_col("line").alias("word"))


def running_count_ignore_case(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Each token with the count so far of its lower-cased word, in its original spelling."""
    lines = ranged_feed_lines(spark, data_dir, ("line_id", "arrived_at"), chunks)
    counted = running_word_count(lines, whitespace_tokens("line"), LINE_ORDER, ["line_id"], word_key)
    return counted.select("line_id", "pos", "word", "count")


def case_sensitive_running_counts(
    spark: SparkSession, data_dir: str, tokenizer: str, chunks: int | None = None
) -> DataFrame:
    """Tokens with the count so far of their exact word; keeps arrived_at for ordering."""
    tokens = ranged_feed_tokens(spark, data_dir, tokenizer, keep=("line_id", "arrived_at"), chunks=chunks)
    return running_total(tokens, ["word"], TOKEN_ORDER).drop("chunk")


def running_count_per_channel(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Each token with the count so far of its exact word within its channel."""
    lines = ranged_feed_lines(spark, data_dir, ("line_id", "channel", "arrived_at"), chunks)
    counted = running_word_count(lines, whitespace_tokens("line"), LINE_ORDER, ["line_id"], by=["channel"])
    return counted.select("line_id", "pos", "channel", "word", "count")


def running_sum_by_key(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Each line with its channel's running sum of whitespace tokens in stream order.

    A hot channel is split over all ranges of stream order rather than handled by one task.
    """
    lines = feed_lines(spark, data_dir).select("line_id", "channel", "arrived_at", "line")
    sized = line_token_counts(lines).drop("line")
    ranged = order_ranges(sized, LINE_ORDER, chunks or default_chunks(spark), new_work_dir(spark, "line-ranges"))
    summed = running_total(ranged, ["channel"], LINE_ORDER, value="tokens", out="running_tokens")
    return summed.select("line_id", "channel", "tokens", "running_tokens")


def new_word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first token of each lower-cased word in stream order, with where and when it came.

    Each word's earliest time comes first, a plain number that needs no sorting of tokens. Where a word
    came, and in which line if several arrived at that time, is then looked up in the lines of those times.
    """
    keep = ("line_id", "channel", "arrived_at")
    feed = read_table(spark, data_dir, "line_feed").select(*keep, "line")
    times = with_word_key(tokens_of(feed, keep=keep)).groupBy("word_key").agg(F.min("arrived_at").alias("arrived_at"))
    lines = feed.join(times.select("arrived_at").distinct(), "arrived_at", "left_semi").distinct()
    keyed = with_word_key(tokens_of(lines, keep=keep)).join(times, ["word_key", "arrived_at"], "left_semi")
    first = first_match_per_group(keyed, ["word_key"], F.lit(True), TOKEN_ORDER, ["channel", "word"])
    return first.select(
        "word_key",
        F.col("first.line_id").alias("line_id"),
        F.col("first.pos").alias("pos"),
        F.col("first.channel").alias("channel"),
        F.col("first.arrived_at").alias("arrived_at"),
        F.col("first.word").alias("word"),
    )


def limit_first_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n results of the single-space running count in stream order.

    A token's running count depends only on the tokens at or before it, so the first n results
    are computed exactly from the first n tokens: a top-n over token order (per-partition top-n,
    then a merge of n rows per partition) and a running count over those n rows alone.
    """
    tokens = feed_tokens(spark, data_dir, "space", keep=("line_id", "arrived_at"))
    head = tokens.orderBy(*TOKEN_ORDER).limit(n)
    # At most n rows: an ordinary window is cheap here.
    counted = head.withColumn(
        "count", F.row_number().over(Window.partitionBy("word").orderBy(*TOKEN_ORDER)).cast("long")
    )
    return counted.orderBy(*TOKEN_ORDER).select("line_id", "pos", "word", "count")
