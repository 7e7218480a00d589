"""Approximate answers with stated error bounds: distinct words, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import word_key
from linetally.operators import distinct_estimate, distinct_sketches, frequent_keys, merged_estimate, rank_quantiles
from linetally.plans.feed import feed_lines, feed_tokens, line_token_counts

# lg_k = 16 gives a relative standard error near 0.4%: the 2% bound overall and 5% per channel
# are then five or more standard errors wide.
SKETCH_LG_K = 16


def channel_word_sketches(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HLL sketch of lower-cased words per channel (built map-side)."""
    tokens = feed_tokens(spark, data_dir, keep=("channel",))
    return distinct_sketches(tokens, word_key("word"), ["channel"], lg_k)


def approx_distinct_words_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size per channel with a line.

    Channels whose lines hold no token still get a row, with estimate 0.
    """
    sketches = channel_word_sketches(spark, data_dir)
    channels = feed_lines(spark, data_dir).select("channel").distinct()
    est = sketches.select("channel", distinct_estimate("sketch").alias("estimate"))
    return channels.join(est, "channel", "left").select(
        "channel", F.coalesce("estimate", F.lit(0.0)).alias("estimate")
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct lower-cased words: the union of the per-channel sketches.

    Merging the channel sketches gives the same estimate as sketching all tokens at once, so the
    overall figure and the per-channel figures come from one pass.
    """
    return merged_estimate(channel_word_sketches(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Lower-cased words holding at least ``threshold`` of all tokens, with their share.

    A frequent-items sketch proposes at most about 1/support candidates (support slightly below
    the threshold so no true heavy hitter is missed); their exact counts come from one more pass
    that joins tokens against that bounded candidate list. Shares are exact, so every key at or
    above the threshold is reported and no key below it.
    """
    tokens = feed_tokens(spark, data_dir, keep=()).select(word_key("word").alias("word_key"))
    candidates = frequent_keys(tokens, "word_key", threshold * 0.9)
    total = tokens.select(F.count(F.lit(1))).scalar()
    hits = (
        tokens.join(F.broadcast(candidates), "word_key")
        .groupBy("word_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("word_key", (F.col("n") / total).cast("double").alias("share"))
    )
    return hits.filter(F.col("share") >= F.lit(threshold))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of whitespace tokens per non-null line, per channel."""
    lines = feed_lines(spark, data_dir).select("channel", "line").filter(F.col("line").isNotNull())
    sized = line_token_counts(lines)
    return rank_quantiles(sized, "tokens", ["channel"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)
