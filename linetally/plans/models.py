"""Multinomial naive Bayes: learn each channel's word use from earlier lines, predict later lines.

score(c) = ln(lines_c / lines) + sum over the line's in-vocabulary tokens w of
ln((n(c, w) + 1) / (N_c + V)). Splitting the log gives
score(c) = prior(c) - m * ln(N_c + V) + sum_w ln(n(c, w) + 1), where m counts the line's
in-vocabulary tokens. The word table has one row per word with a column for each channel, so a token
meets one row however many channels use its word, and a line's sums need no row per channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linetally.functions import whitespace_tokens, word_key
from linetally.operators import explode_tokens, materialize
from linetally.plans.feed import duck_lower, feed_lines
from linetally.session import new_work_dir
from linetally.sources import read_table

TRAIN_BEFORE = "2026-03-07 00:00:00+00:00"
#: At most this many words are broadcast: those that are frequent enough to overload a task.
COMMON = 50_000


def _features(lines: DataFrame) -> DataFrame:
    """Non-empty whitespace tokens lower-cased: (line_id, channel, w)."""
    toks = explode_tokens(lines, whitespace_tokens("line"), ["line_id", "channel"])
    return toks.filter(F.col("word") != "").select("line_id", "channel", word_key("word").alias("w"))


def train(lines: DataFrame) -> tuple[list[Row], DataFrame]:
    """(classes: channel, prior, log_den; word table: w, n, and for class i the column ``c<i>``, ln(n(c, w) + 1)).

    The classes are sorted by channel; there is one for each channel with lines.
    """
    spark = lines.sparkSession
    feats = _features(lines)
    pairs = materialize(feats.groupBy("channel", "w").agg(F.count(F.lit(1)).alias("n")), new_work_dir(spark, "word-use"))
    vocab = pairs.select("w").distinct().select(F.count(F.lit(1))).scalar()
    per_class_tokens = pairs.groupBy("channel").agg(F.sum("n").alias("n_tokens"))
    per_class_lines = lines.groupBy("channel").agg(F.count(F.lit(1)).alias("n_lines"))
    all_lines = lines.select(F.count(F.lit(1))).scalar()
    table = per_class_lines.join(per_class_tokens, "channel", "left").select(
        "channel",
        F.ln(F.col("n_lines") / all_lines).alias("prior"),
        F.ln(F.coalesce("n_tokens", F.lit(0)) + vocab).alias("log_den"),
    )
    classes = sorted(table.collect(), key=lambda c: c.channel)  # one row per channel
    own = [F.sum(F.when(F.col("channel") == c.channel, F.col("n"))) for c in classes]
    logs = [F.ln(F.coalesce(n, F.lit(0)) + 1).alias(f"c{i}") for i, n in enumerate(own)]
    return classes, pairs.groupBy("w").agg(F.sum("n").alias("n"), *logs)


def predict(lines: DataFrame, classes: list[Row], words: DataFrame) -> DataFrame:
    """Most likely channel per line: (line_id, channel, predicted), ties to the smallest name.

    Words that make up more than a ``COMMON``-th of the training tokens are fewer than ``COMMON``. They are
    broadcast, so the many tokens of a frequent word stay where they are; only tokens of rare words move.
    """
    if not classes:
        return lines.select("line_id", "channel", F.lit(None).cast("string").alias("predicted"))
    words = materialize(words, new_work_dir(lines.sparkSession, "word-table"))
    is_common = F.col("n") * COMMON > words.select(F.sum("n")).scalar()
    common, rare = F.broadcast(words.where(is_common)), words.where(~is_common)
    tokens = _features(lines).select("line_id", "w")
    scored = lines.select("line_id", "channel")
    parts = {"common": tokens.join(common, "w"), "rare": tokens.join(common.select("w"), "w", "left_anti").join(rare, "w")}
    for part, known in parts.items():
        sums = [F.sum(f"c{i}").alias(f"{part}{i}") for i in range(len(classes))]
        scored = scored.join(known.groupBy("line_id").agg(F.count(F.lit(1)).alias(f"{part}_m"), *sums), "line_id", "left")

    def both(name: str) -> Column:
        return F.coalesce(f"common{name}", F.lit(0)) + F.coalesce(f"rare{name}", F.lit(0))

    scores = F.array(
        *(
            F.struct(
                F.lit(c.channel).alias("channel"),
                (F.lit(c.prior) - F.col("m") * F.lit(c.log_den) + both(str(i))).alias("score"),
            )
            for i, c in enumerate(classes)
        )
    )
    scored = scored.withColumn("m", both("_m")).withColumn("scores", scores)
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    winner = F.array_min(F.filter("scores", lambda s: s["score"] == best))
    return scored.select("line_id", "channel", winner["channel"].alias("predicted"))


def channel_naive_bayes(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Predict the channel of each line arriving after ``train_before`` from earlier lines."""
    listed = read_table(spark, data_dir, "channels").select("channel")
    lines = (
        feed_lines(spark, data_dir)
        .select("line_id", "channel", "arrived_at", "line")
        .filter(F.col("line").isNotNull())
        .join(listed, "channel", "left_semi")
    )
    early = F.col("arrived_at") < F.to_timestamp(F.lit(train_before))
    classes, words = train(lines.filter(early))
    return predict(lines.filter(~early), classes, words)


CHANNEL_NAIVE_BAYES_SQL = r"""
WITH d AS (SELECT line_id, any_value(channel) AS channel, any_value(arrived_at) AS arrived_at,
                  any_value(line) AS line FROM line_feed GROUP BY line_id),
lines AS (SELECT * FROM d WHERE line IS NOT NULL AND channel IN (SELECT channel FROM channels)),
arrays AS (SELECT *, CASE WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
                     END AS toks,
                  arrived_at < TIMESTAMPTZ '2026-03-07 00:00:00+00' AS is_train FROM lines),
feats AS (SELECT line_id, channel, is_train, """ + duck_lower("w") + r""" AS w
          FROM (SELECT line_id, channel, is_train, unnest(toks) AS w FROM arrays) WHERE w <> ''),
n AS (SELECT channel, w, count(*) AS n FROM feats WHERE is_train GROUP BY 1, 2),
v AS (SELECT count(DISTINCT w) AS v FROM n),
cls AS (SELECT l.channel, ln(l.c / (SELECT count(*) FROM arrays WHERE is_train)) AS prior,
               ln(coalesce(t.nt, 0) + (SELECT v FROM v)) AS log_den
        FROM (SELECT channel, count(*) AS c FROM arrays WHERE is_train GROUP BY 1) l
        LEFT JOIN (SELECT channel, sum(n) AS nt FROM n GROUP BY 1) t USING (channel)),
test_feats AS (SELECT line_id, w, count(*) AS k FROM feats WHERE NOT is_train
               AND w IN (SELECT w FROM n) GROUP BY 1, 2),
m AS (SELECT line_id, sum(k) AS m FROM test_feats GROUP BY 1),
s AS (SELECT t.line_id, n.channel, sum(t.k * ln(n.n + 1)) AS s FROM test_feats t JOIN n USING (w) GROUP BY 1, 2),
scores AS (SELECT a.line_id, a.channel AS truth, c.channel,
                  c.prior - coalesce(m.m, 0) * c.log_den + coalesce(s.s, 0) AS score
           FROM arrays a CROSS JOIN cls c LEFT JOIN m ON m.line_id = a.line_id
           LEFT JOIN s ON s.line_id = a.line_id AND s.channel = c.channel WHERE NOT a.is_train)
SELECT line_id, any_value(truth) AS channel, arg_max(channel, (score, -rank)) AS predicted FROM (
  SELECT *, dense_rank() OVER (ORDER BY channel) AS rank FROM scores) GROUP BY line_id
"""
