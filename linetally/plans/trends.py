"""Trends: the words whose use rose most, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import word_key
from linetally.operators import top_k_per_group
from linetally.plans.counts import FEED_TOKENS_SQL
from linetally.plans.feed import duck_lower, feed_tokens
from linetally.sources import read_table

_HOUR = 3_600_000_000  # microseconds

TRENDING_WORDS_SQL = FEED_TOKENS_SQL + """
, counted AS (
  SELECT epoch_us(arrived_at) // 3600000000 AS h, """ + duck_lower("word") + """ AS word_key, count(*)::BIGINT AS count
  FROM tokens WHERE word <> '' GROUP BY 1, 2),
compared AS (
  SELECT *, coalesce(sum(count) OVER (PARTITION BY word_key ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)::BIGINT
         AS previous FROM counted),
scored AS (SELECT *, (count - previous / 24 - 1) / sqrt(previous / 24 + 1) AS score FROM compared)
SELECT make_timestamptz(h * 3600000000) AS hour, word_key, count, previous, score FROM scored
WHERE score > 0 AND h >= (SELECT epoch_us(min(arrived_at)) // 3600000000 + 24 FROM line_feed)
QUALIFY row_number() OVER (PARTITION BY h ORDER BY score DESC, word_key) <= 10
"""


def trending_words_job(spark: SparkSession, data_dir: str, history: int = 24, k: int = 10) -> DataFrame:
    """Per hour of arrival, the ``k`` words used most above their level of the ``history`` hours before.

    Words are compared without case. ``previous`` is a word's number of tokens in those hours. One more
    than their hourly mean is expected, and ``score`` is the surplus over that, divided by its square
    root. Equal scores go by the word. Hours without a full history are left out.

    Tokens are counted by hour and word first, so a word has one row for each hour, however common it is.
    """
    hour = F.floor(F.unix_micros("arrived_at") / _HOUR)
    tokens = feed_tokens(spark, data_dir, keep=("arrived_at",)).filter("word <> ''")
    counted = tokens.groupBy(hour.alias("_hour"), word_key("word").alias("word_key")).agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("word_key").orderBy("_hour").rangeBetween(-history, -1)
    expected = F.col("previous") / history + 1
    first = read_table(spark, data_dir, "line_feed").agg(F.min(hour)).scalar()
    scored = (
        counted.withColumn("previous", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .withColumn("score", (F.col("count") - expected) / F.sqrt(expected))
        .filter((F.col("score") > 0) & (F.col("_hour") >= first + history))
    )
    best = top_k_per_group(scored, ["_hour"], [F.desc("score"), F.asc("word_key")], k)
    return best.select(F.timestamp_micros(F.col("_hour") * _HOUR).alias("hour"), "word_key", "count", "previous", "score")
