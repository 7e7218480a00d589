"""Saved counter state: compare snapshots and merge new totals into a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.counts import agg_word_totals
from linetally.plans.feed import duck_lower
from linetally.session import work_root
from linetally.sinks.snapshots import write_snapshot
from linetally.sources import read_table

SNAPSHOT_GROWTH_SQL = """
WITH ids AS (SELECT DISTINCT snapshot_id FROM saved_counts),
l AS (SELECT max(snapshot_id) AS id FROM ids),
p AS (SELECT max(snapshot_id) AS id FROM ids WHERE snapshot_id < (SELECT id FROM l)),
last AS (SELECT word, count FROM saved_counts WHERE snapshot_id = (SELECT id FROM l)),
prev AS (SELECT word, count FROM saved_counts WHERE snapshot_id = (SELECT id FROM p))
SELECT coalesce(last.word, prev.word) AS word, coalesce(prev.count, 0)::BIGINT AS count_prev,
       coalesce(last.count, 0)::BIGINT AS count_last,
       (coalesce(last.count, 0) - coalesce(prev.count, 0))::BIGINT AS growth
FROM last FULL OUTER JOIN prev ON last.word = prev.word
"""


def latest_snapshot_id(saved: DataFrame):
    """Scalar column: the largest snapshot_id."""
    return saved.select(F.max("snapshot_id")).scalar()


def latest_snapshot(saved: DataFrame) -> DataFrame:
    """The rows of the largest snapshot_id (each snapshot is complete on its own)."""
    return saved.filter(F.col("snapshot_id") == latest_snapshot_id(saved))


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-by-word comparison of the two latest snapshots (0 where a word is absent)."""
    saved = read_table(spark, data_dir, "saved_counts")
    last_id = latest_snapshot_id(saved)
    prev_id = saved.filter(F.col("snapshot_id") < last_id).select(F.max("snapshot_id")).scalar()
    last = saved.filter(F.col("snapshot_id") == last_id).select("word", F.col("count").alias("count_last"))
    prev = saved.filter(F.col("snapshot_id") == prev_id).select("word", F.col("count").alias("count_prev"))
    both = last.join(prev, "word", "full_outer")
    return both.select(
        "word",
        F.coalesce("count_prev", F.lit(0)).cast("long").alias("count_prev"),
        F.coalesce("count_last", F.lit(0)).cast("long").alias("count_last"),
        (F.coalesce("count_last", F.lit(0)) - F.coalesce("count_prev", F.lit(0))).cast("long").alias("growth"),
    )


def merged_snapshot(saved: DataFrame, totals: DataFrame, taken_at) -> DataFrame:
    """Latest snapshot plus new totals as the next snapshot: snapshot_id, word, count, taken_at.

    ``totals`` has (word_key, total). Words of either side appear; absent counts are 0.
    """
    base = latest_snapshot(saved)
    next_id = latest_snapshot_id(saved) + 1
    merged = base.select("word", F.col("count").alias("_saved")).join(
        totals.select(F.col("word_key").alias("word"), F.col("total").alias("_new")), "word", "full_outer"
    )
    return merged.select(
        next_id.cast("long").alias("snapshot_id"),
        "word",
        (F.coalesce("_saved", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("count"),
        taken_at.alias("taken_at"),
    )


def snapshot_upsert_counts(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Merge the feed's word totals into the latest saved snapshot and write it as a new snapshot.

    The input snapshots are never modified. The new snapshot is written under ``snapshot_dir``
    (``snapshots`` in the shared work area by default) by replacing exactly its own
    ``snapshot_id`` partition, so rerunning on the same inputs leaves one identical snapshot.
    """
    saved = read_table(spark, data_dir, "saved_counts")
    taken_at = read_table(spark, data_dir, "line_feed").select(F.max("arrived_at")).scalar()
    new = merged_snapshot(saved, agg_word_totals(spark, data_dir), taken_at)
    latest = saved.select(F.max("snapshot_id")).scalar()
    return write_snapshot(new, latest + 1, snapshot_dir or f"{work_root(spark)}/snapshots")


SNAPSHOT_UPSERT_COUNTS_SQL = r"""
WITH s AS (SELECT * FROM saved_counts WHERE snapshot_id = (SELECT max(snapshot_id) FROM saved_counts)),
lines AS (SELECT line_id, any_value(line) AS line FROM line_feed GROUP BY line_id),
stripped AS (SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS st FROM lines WHERE line IS NOT NULL),
arrays AS (SELECT CASE WHEN st = '' AND line <> '' THEN []::VARCHAR[]
                       ELSE string_split_regex(st, '[ \t\n\x0B\f\r]+') END AS toks FROM stripped),
tokens AS (SELECT unnest(toks) AS word FROM arrays),
totals AS (SELECT """ + duck_lower("word") + r""" AS word, count(*) AS total FROM tokens GROUP BY 1)
SELECT (SELECT max(snapshot_id) FROM saved_counts) + 1 AS snapshot_id, coalesce(s.word, t.word) AS word,
       (coalesce(s.count, 0) + coalesce(t.total, 0))::BIGINT AS count,
       (SELECT max(arrived_at) FROM line_feed) AS taken_at
FROM s FULL OUTER JOIN totals t ON s.word = t.word
"""
