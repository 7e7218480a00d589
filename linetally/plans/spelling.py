"""Spelling: rare words that are one change away from a far more common one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.counts import agg_word_totals
from linetally.session import new_work_dir


def _shortened(words: DataFrame) -> DataFrame:
    """Each word as it is (``cut`` 0), and without its character number ``cut``, which is ``gone``."""
    cut = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("cut")
    rest = F.when(F.col("cut") == 0, F.col("word")).otherwise(
        F.concat(F.expr("substring(word, 1, cut - 1)"), F.expr("substring(word, cut + 1)"))
    )
    gone = F.when(F.col("cut") > 0, F.expr("substring(word, cut, 1)"))
    return words.select("word", "total", cut).select("word", "total", "cut", rest.alias("rest"), gone.alias("gone"))


def spelling_suggestions_job(spark: SparkSession, data_dir: str, ratio: int = 100, min_length: int = 4) -> DataFrame:
    """Words of the feed that are probably misspelt, each with the common word that was meant.

    A suggestion is one change away (a character added, removed or replaced, or two neighbours swapped)
    and at least ``ratio`` times as frequent. The most frequent one is taken; equals go by the word. Words
    are compared without case, and only those made of letters alone take part.

    Two words one change apart are equal once each has lost one character at most. So words meet in a
    join on what is left of them, and only common words are on one side of it.
    """
    folder = new_work_dir(spark, "letter-words")
    totals = agg_word_totals(spark, data_dir).select(F.col("word_key").alias("word"), "total")
    totals.where(F.col("word").rlike(r"\A\p{L}+\z")).write.parquet(folder)
    words = spark.read.parquet(folder)
    rare = _shortened(words.where(F.char_length("word") >= min_length)).alias("a")
    common = _shortened(words.where(F.col("total") >= ratio)).alias("b")
    one_change = F.expr(
        "a.cut = 0 OR b.cut = 0 OR a.cut = b.cut OR (abs(a.cut - b.cut) = 1 AND a.gone = b.gone)"
    )
    best = F.min(F.struct((-F.col("b.total")).alias("less"), F.col("b.word").alias("word")))
    return (
        rare.join(common, F.expr(f"a.rest = b.rest AND a.word <> b.word AND b.total >= {int(ratio)} * a.total") & one_change)
        .groupBy(F.col("a.word").alias("word_key"), F.col("a.total").alias("total"))
        .agg(best.alias("best"))
        .select("word_key", "total", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_total"))
    )
