"""Phrases: pairs of words that stand together far more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import whitespace_tokens, word_key
from linetally.plans.counts import FEED_TOKENS_SQL
from linetally.plans.feed import duck_lower, feed_lines
from linetally.session import new_work_dir

FEED_PHRASES_SQL = FEED_TOKENS_SQL + """
, keys AS (SELECT line_id, pos, """ + duck_lower("word") + """ AS first FROM tokens),
followed AS (SELECT first, lead(first) OVER (PARTITION BY line_id ORDER BY pos) AS second FROM keys),
pairs AS (SELECT first, second, count(*)::DOUBLE AS a FROM followed WHERE first <> '' AND second <> '' GROUP BY ALL),
cells AS (
  SELECT *, sum(a) OVER (PARTITION BY first) AS l, sum(a) OVER (PARTITION BY second) AS r, sum(a) OVER () AS n FROM pairs),
scored AS (
  SELECT first, second, a::BIGINT AS count, 2 * (a * ln(a * n / (l * r))
    + CASE WHEN l > a THEN (l - a) * ln((l - a) * n / (l * (n - r))) ELSE 0 END
    + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / ((n - l) * r)) ELSE 0 END
    + CASE WHEN n - l - r + a > 0 THEN (n - l - r + a) * ln((n - l - r + a) * n / ((n - l) * (n - r))) ELSE 0 END) AS score
  FROM cells WHERE a >= 5 AND a * n > l * r)
SELECT * FROM scored ORDER BY score DESC, first, second LIMIT 1000
"""


def feed_phrases_job(spark: SparkSession, data_dir: str, k: int = 1000, min_count: int = 5) -> DataFrame:
    """The ``k`` pairs of successive words that are most over-used, by log-likelihood ratio.

    Words are compared without case, and pairs do not cross lines. A pair must occur ``min_count`` times
    and more often than its words would meet by chance. Equal scores go by the words.

    The feed is read once, to count its distinct pairs; all else is computed from those counts.
    """
    keys = F.transform(whitespace_tokens("line"), word_key)
    pairs = F.arrays_zip(F.slice("keys", 1, F.size("keys") - 1).alias("first"), F.slice("keys", 2, F.size("keys")).alias("second"))
    folder = new_work_dir(spark, "word-pairs")
    (
        feed_lines(spark, data_dir)
        .select(keys.alias("keys"))
        .where(F.size("keys") > 1)
        .select(F.inline(pairs).alias("first", "second"))
        .where("first <> '' AND second <> ''")
        .groupBy("first", "second")
        .agg(F.count("*").alias("count"))
        .write.parquet(folder)
    )
    counted = spark.read.parquet(folder)
    starting = counted.groupBy("first").agg(F.sum("count").cast("double").alias("_l"))
    ending = counted.groupBy("second").agg(F.sum("count").cast("double").alias("_r"))
    a, left, right, n = F.col("count").cast("double"), F.col("_l"), F.col("_r"), F.col("_n")

    def part(seen, row, column):
        return F.when(seen > 0, seen * F.ln(seen * n / (row * column))).otherwise(0.0)

    score = 2 * (
        part(a, left, right)
        + part(left - a, left, n - right)
        + part(right - a, n - left, right)
        + part(n - left - right + a, n - left, n - right)
    )
    return (
        counted.where(F.col("count") >= min_count)
        .join(starting, "first")
        .join(ending, "second")
        .withColumn("_n", counted.agg(F.sum("count").cast("double")).scalar())
        .where(a * n > left * right)
        .select("first", "second", "count", score.alias("score"))
        .orderBy(F.desc("score"), "first", "second")
        .limit(k)
    )
