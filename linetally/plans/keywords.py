"""Keywords: the words that set each channel apart from all the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.ranking import top_k_per_group
from linetally.plans.counts import word_totals_by_channel
from linetally.session import new_work_dir


def _part(count: Column, expected: Column) -> Column:
    return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)


def channel_keywords_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words of each channel that are most over-used there, by log-likelihood ratio.

    Words are compared without case. Only words that are more frequent in the channel than in all
    others together qualify. ``count`` is a word's number of tokens in the channel, ``elsewhere`` in
    the others; equal scores go by the word. The feed is read once, to count words by channel.
    """
    folder = new_work_dir(spark, "words-by-channel")
    word_totals_by_channel(spark, data_dir).filter("word_key <> ''").write.parquet(folder)
    counted = spark.read.parquet(folder)
    # One entry for each channel.
    sizes = counted.groupBy("channel").agg(F.sum("total").alias("n"))
    size_of = sizes.filter("channel IS NOT NULL").agg(F.map_from_entries(F.collect_list(F.struct("channel", "n")))).scalar()
    a, b, c, d = (F.col(name) for name in ("count", "elsewhere", "_here", "_there"))
    words = (
        counted.withColumnRenamed("total", "count")
        .withColumn("elsewhere", F.sum("count").over(Window.partitionBy("word_key")) - a)
        .withColumn("_here", size_of[F.col("channel")].cast("double"))
        .withColumn("_there", counted.agg(F.sum("total")).scalar() - c)
    )
    share = (a + b) / (c + d)
    scored = words.filter(a * d > b * c).withColumn("score", 2 * (_part(a, c * share) + _part(b, d * share)))
    best = top_k_per_group(scored, ["channel"], [F.desc("score"), F.asc("word_key")], k)
    return best.select("channel", "word_key", "count", "elsewhere", "score")
