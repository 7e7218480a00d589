"""Silences: stretches in which a channel sent nothing for far longer than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.feed import feed_lines
from linetally.sources import read_table

CHANNEL_SILENCES_SQL = """
WITH lines AS (
  SELECT any_value(channel) AS channel, epoch_us(any_value(arrived_at)) AS us FROM line_feed GROUP BY line_id),
usual AS (SELECT channel, (max(us) - min(us)) / (count(*) - 1) AS gap FROM lines GROUP BY channel HAVING count(*) > 1),
steps AS (SELECT channel, us, lead(us) OVER (PARTITION BY channel ORDER BY us) AS next FROM lines)
SELECT channel, make_timestamptz(us) AS silent_from, make_timestamptz(next) AS resumed_at, gap / 1e6 AS usual_seconds
FROM steps JOIN usual USING (channel) WHERE coalesce(next, (SELECT max(us) FROM lines)) - us > 10 * gap
UNION ALL
SELECT channel, opened_at, NULL, NULL FROM channels WHERE channel NOT IN (SELECT channel FROM lines)
"""


def channel_silences_job(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Every silence of a channel longer than ``factor`` times its usual gap, and channels that never sent.

    The usual gap is the mean time between two lines of the channel. A silence that lasts to the end of
    the feed has no ``resumed_at``. A configured channel without any line is silent from its opening on.

    Time is cut into cells as long as the shortest silence, so no silence lies within a cell. Lines
    shrink to the first and last of each cell, and only cells next to a silence are put in order. A busy
    channel is thus spread over its cells.
    """
    lines = feed_lines(spark, data_dir).select("channel", F.unix_micros("arrived_at").alias("at"))
    usual = (
        lines.groupBy("channel")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n"))
        .withColumn("gap", F.when(F.col("n") > 1, (F.col("end") - F.col("start")) / (F.col("n") - 1)))
        .withColumn("limit", F.col("gap") * factor)
    )
    cell = F.when(F.col("limit") > 0, F.floor((F.col("at") - F.col("start")) / F.col("limit"))).otherwise(0)
    cells = (
        lines.join(usual.where("n > 1").select("channel", "start", "limit"), "channel")
        .groupBy("channel", "limit", cell.alias("cell"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    # Each cell with the last line of the one before it; either may be missing.
    missing = F.lit(None).cast("long")
    ends = cells.select("channel", "limit", (F.col("cell") + 1).alias("cell"), missing.alias("first"), "last")
    borders = (
        cells.select("channel", "limit", "cell", "first", missing.alias("last"))
        .unionByName(ends)
        .groupBy("channel", "limit", "cell")
        .agg(F.max("first").alias("first"), F.max("last").alias("last"))
        .where("first IS NULL OR last IS NULL OR first - last > limit")
    )
    following = F.lead("first").over(Window.partitionBy("channel").orderBy("cell"))
    latest = usual.agg(F.max("end")).scalar()
    silences = (
        borders.withColumn("next", F.coalesce("first", following))
        .where(F.coalesce("next", latest) - F.col("last") > F.col("limit"))
        .join(usual.select("channel", "gap"), "channel")
        .select(
            "channel",
            F.timestamp_micros("last").alias("silent_from"),
            F.timestamp_micros("next").alias("resumed_at"),
            (F.col("gap") / 1e6).alias("usual_seconds"),
        )
    )
    never = read_table(spark, data_dir, "channels").join(usual, "channel", "left_anti")
    nothing = (F.lit(None).cast("timestamp").alias("resumed_at"), F.lit(None).cast("double").alias("usual_seconds"))
    return silences.unionByName(never.select("channel", F.col("opened_at").alias("silent_from"), *nothing))
