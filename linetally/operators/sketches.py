"""Mergeable sketches: distinct counts, frequent keys and rank quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sketch_input(key: Column) -> Column:
    # The HLL sketch ignores empty strings; a fixed prefix makes '' a countable key while
    # keeping every other key distinct.
    return F.concat(F.lit("#"), key)


def distinct_sketches(df: DataFrame, key: Column, group: Sequence[str] = (), lg_k: int = 16) -> DataFrame:
    """One HLL sketch (column ``sketch``) of the distinct values of ``key`` per group.

    The relative standard error is about 1.04 / sqrt(2^lg_k): 0.4% at the default 16. Sketches
    are built map-side and merged, and duplicates never raise an estimate.
    """
    agg = F.hll_sketch_agg(_sketch_input(key), lg_k).alias("sketch")
    return df.groupBy(*group).agg(agg) if group else df.agg(agg)


def distinct_estimate(sketch: Column | str = "sketch") -> Column:
    """The distinct-count estimate held by a sketch column, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")


def merged_estimate(sketches: DataFrame) -> DataFrame:
    """Union the sketches of all groups into one estimate (one row, column ``estimate``)."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("estimate"))


def frequent_keys(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys whose share of rows may exceed ``support``: a superset of the true frequent keys.

    Uses Spark's single-pass frequent-items sketch (map-side counters, merged), which returns at
    most about 1/support candidates, so the result is small by construction.
    """
    items = df.select(key).stat.freqItems([key], support)
    return items.select(F.explode(F.col(f"{key}_freqItems")).alias(key))


def rank_quantiles(
    df: DataFrame, value: str, group: Sequence[str], probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, each an actual value of the data.

    The returned value's rank is within ``n / accuracy`` of the target rank.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*group).agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])
