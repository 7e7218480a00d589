"""Word totals, top words, vocabulary and size statistics over the distinct feed lines.

All totals are hash aggregates with map-side partial aggregation: a hot word holding a large
share of tokens is pre-counted inside every map task, so only (task, word) partial counts move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import first_word_upper, hash_bucket, java_string_hash, word_key
from linetally.operators import top_k, top_k_per_group
from linetally.plans.feed import duck_lower, duck_upper, feed_lines, feed_tokens, line_token_counts

# Reference SQL (DuckDB) for the word totals of whitespace tokens of distinct lines; the views
# are the input tables under their own names.
FEED_TOKENS_SQL = r"""
WITH lines AS (
  SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
         any_value(line) AS line
  FROM line_feed GROUP BY line_id),
stripped AS (
  SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM lines WHERE line IS NOT NULL),
arrays AS (
  SELECT *, CASE WHEN s = '' AND line <> '' THEN []::VARCHAR[]
                 ELSE string_split_regex(s, '[ \t\n\x0B\f\r]+') END AS toks FROM stripped),
tokens AS (
  SELECT line_id, channel, arrived_at, unnest(toks) AS word,
         unnest(generate_series(0, len(toks) - 1)) AS pos FROM arrays)
"""

AGG_WORD_TOTALS_SQL = FEED_TOKENS_SQL + """
SELECT """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS total FROM tokens GROUP BY 1
"""

WORD_TOTALS_CASE_SENSITIVE_SQL = FEED_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS total FROM tokens GROUP BY 1
"""

WORD_TOTALS_BY_CHANNEL_SQL = FEED_TOKENS_SQL + """
SELECT channel, """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS total FROM tokens GROUP BY 1, 2
"""

TOP_WORDS_OVERALL_SQL = FEED_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, word_key) AS INTEGER) AS rank, word_key, total
FROM (SELECT """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS total FROM tokens GROUP BY 1)
ORDER BY total DESC, word_key LIMIT 20
"""

TOP_WORDS_PER_CHANNEL_SQL = FEED_TOKENS_SQL + """
SELECT channel, rank, word_key, total FROM (
  SELECT channel, word_key, total,
         CAST(row_number() OVER (PARTITION BY channel ORDER BY total DESC, word_key) AS INTEGER) AS rank
  FROM (SELECT channel, """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS total FROM tokens GROUP BY 1, 2))
WHERE rank <= 10
"""

DISTINCT_WORDS_PER_CHANNEL_SQL = FEED_TOKENS_SQL + """
SELECT l.channel, l.lines, coalesce(t.tokens, 0)::BIGINT AS tokens,
       coalesce(t.distinct_words, 0)::BIGINT AS distinct_words
FROM (SELECT channel, count(*)::BIGINT AS lines FROM lines GROUP BY 1) l
LEFT JOIN (SELECT channel, count(*)::BIGINT AS tokens, count(DISTINCT """ + duck_lower("word") + """)::BIGINT AS distinct_words
           FROM tokens GROUP BY 1) t USING (channel)
"""

CASE_VARIANT_REPORT_SQL = FEED_TOKENS_SQL + """
, spellings AS (SELECT """ + duck_lower("word") + """ AS word_key, word, count(*) AS n FROM tokens GROUP BY 1, 2)
SELECT word_key, sum(n)::BIGINT AS total, count(*)::BIGINT AS spellings,
       arg_min(word, (-n, word)) AS top_spelling
FROM spellings GROUP BY 1
"""

DAILY_WORD_TOTALS_SQL = FEED_TOKENS_SQL + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS total
FROM tokens GROUP BY 1, 2
"""

LINE_LENGTH_STATS_SQL = FEED_TOKENS_SQL + """
SELECT a.channel, count(*)::BIGINT AS lines, max(length(a.line))::BIGINT AS max_chars,
       max(len(a.toks))::BIGINT AS max_tokens, avg(length(a.line))::DOUBLE AS avg_chars,
       avg(len(a.toks))::DOUBLE AS avg_tokens
FROM arrays a GROUP BY 1
"""

CHANNEL_ACTIVITY_WINDOWS_SQL = r"""
WITH lines AS (
  SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
         any_value(line) AS line FROM line_feed GROUP BY line_id),
sized AS (
  SELECT channel, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start, line,
         CASE WHEN line IS NULL THEN 0 WHEN line = '' THEN 1
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN 0
              ELSE len(string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                          '[ \t\n\x0B\f\r]+')) END AS tokens
  FROM lines)
SELECT channel, window_start, count(*)::BIGINT AS lines, count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       sum(tokens)::BIGINT AS tokens
FROM sized GROUP BY 1, 2
"""

# Java's String.hashCode in DuckDB: code points become UTF-16 units (surrogate pairs above
# U+FFFF), folded as h = (31*h + unit) mod 2^32, then read as a signed 32-bit integer.
DUCK_JAVA_HASH_SQL = """
CASE WHEN k = '' THEN 0 ELSE (
  SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
    SELECT list_reduce(list_prepend(0::BIGINT, flatten(list_transform(string_split(k, ''), lambda c:
      CASE WHEN unicode(c) > 65535
           THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
           ELSE [unicode(c)] END)))::BIGINT[], lambda acc, u: (acc * 31 + u) % 4294967296) AS h))
END
"""

KEY_HASH_BUCKET_SQL = FEED_TOKENS_SQL + """
, keys AS (SELECT DISTINCT """ + duck_lower("word") + """ AS k FROM tokens),
hashed AS (SELECT k, (""" + DUCK_JAVA_HASH_SQL + """)::INTEGER AS hash FROM keys)
SELECT k AS word_key, hash, (hash % 2)::INTEGER AS bucket FROM hashed
"""

AGG_BUCKET_COUNTS_SQL = FEED_TOKENS_SQL + """
, totals AS (SELECT """ + duck_lower("word") + """ AS k, count(*)::BIGINT AS total FROM tokens GROUP BY 1),
hashed AS (SELECT k, total, (""" + DUCK_JAVA_HASH_SQL + """)::INTEGER AS hash FROM totals)
SELECT (hash % 2)::INTEGER AS bucket, k AS word_key, total FROM hashed
"""

AGG_FIRST_WORD_COUNT_SQL = """
WITH lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id)
SELECT """ + duck_upper("split_part(line, ' ', 1)") + """ AS word, count(*)::BIGINT AS counted
FROM lines WHERE line IS NOT NULL GROUP BY 1
"""


def word_totals(tokens: DataFrame) -> DataFrame:
    """(word_key, total): tokens per lower-cased word."""
    return tokens.groupBy(word_key("word").alias("word_key")).agg(F.count(F.lit(1)).alias("total"))


def agg_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per lower-cased word over the whole feed (the case-insensitive counter's totals)."""
    return word_totals(feed_tokens(spark, data_dir, keep=()))


def agg_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals with their two-way routing bucket.

    The bucket is a function of the word key, so it is computed once per distinct key after the
    totals are aggregated rather than once per token.
    """
    totals = agg_word_totals(spark, data_dir)
    return totals.select(hash_bucket(java_string_hash("word_key")).alias("bucket"), "word_key", "total")


def key_hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing hash (Java string hash of the lower-cased word) and bucket per distinct word key."""
    keys = feed_tokens(spark, data_dir, keep=()).select(word_key("word").alias("word_key")).distinct()
    hashed = keys.withColumn("hash", java_string_hash("word_key"))
    return hashed.select("word_key", "hash", hash_bucket("hash").alias("bucket"))


def agg_first_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-null lines per upper-cased first word ('' included)."""
    lines = feed_lines(spark, data_dir).select("line").filter(F.col("line").isNotNull())
    return lines.groupBy(first_word_upper("line").alias("word")).agg(F.count(F.lit(1)).alias("counted"))


def word_totals_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per exact word (case and code points matter); the empty token is a word."""
    tokens = feed_tokens(spark, data_dir, keep=())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def word_totals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per (channel, lower-cased word), every channel including unlisted ones."""
    tokens = feed_tokens(spark, data_dir, keep=("channel",))
    return tokens.groupBy("channel", word_key("word").alias("word_key")).agg(F.count(F.lit(1)).alias("total"))


def top_words_overall(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent lower-cased words; ties by word key in code point order."""
    ranked = top_k(agg_word_totals(spark, data_dir), [F.col("total").desc(), F.col("word_key").asc()], k)
    return ranked.select("rank", "word_key", "total")


def top_words_per_channel(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent lower-cased words of each channel."""
    totals = word_totals_by_channel(spark, data_dir)
    ranked = top_k_per_group(totals, ["channel"], [F.col("total").desc(), F.col("word_key").asc()], k)
    return ranked.select("channel", "rank", "word_key", "total")


def distinct_words_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel with a line: distinct lines, tokens and exact vocabulary size."""
    lines = feed_lines(spark, data_dir).select("channel", "line")
    per_line = lines.groupBy("channel").agg(F.count(F.lit(1)).alias("lines"))
    vocab = (
        word_totals_by_channel(spark, data_dir)
        .groupBy("channel")
        .agg(F.sum("total").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))
    )
    return per_line.join(vocab, "channel", "left").select(
        "channel",
        "lines",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
    )


def case_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased word: total, number of spellings and the most frequent spelling.

    Two partial aggregations: exact spellings first, then per key. Ties for the top spelling go
    to the smallest text in code point order (the minimum of (-count, text)).
    """
    spellings = word_totals_case_sensitive(spark, data_dir)
    per_key = spellings.groupBy(word_key("word").alias("word_key")).agg(
        F.sum("total").cast("long").alias("total"),
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("word").alias("word"))).alias("_top"),
    )
    return per_key.select("word_key", "total", "spellings", F.col("_top.word").alias("top_spelling"))


def daily_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per (UTC day of arrival, lower-cased word)."""
    tokens = feed_tokens(spark, data_dir, keep=("arrived_at",))
    # Days since the epoch in UTC, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    return tokens.groupBy(day.alias("day"), word_key("word").alias("word_key")).agg(
        F.count(F.lit(1)).alias("total")
    )


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel over non-null distinct lines: line count, max and mean characters and tokens.

    Characters are Unicode code points. Token counts come from the token array size, so no
    per-token rows are produced.
    """
    lines = feed_lines(spark, data_dir).select("channel", "line").filter(F.col("line").isNotNull())
    sized = line_token_counts(lines).withColumn("chars", F.char_length("line").cast("long"))
    return sized.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("chars").alias("max_chars"),
        F.max("tokens").alias("max_tokens"),
        F.avg("chars").cast("double").alias("avg_chars"),
        F.avg("tokens").cast("double").alias("avg_tokens"),
    )


def channel_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, null lines and tokens per channel per whole UTC minute of arrival."""
    lines = line_token_counts(feed_lines(spark, data_dir).select("channel", "arrived_at", "line"))
    minute = F.window("arrived_at", "1 minute").getField("start")
    return lines.groupBy("channel", minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.sum("tokens").cast("long").alias("tokens"),
    )
