"""Collapse repeated deliveries of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for inputs whose rows that share a key are identical copies.

    Spark plans this as an aggregate with a map-side partial step (a sorting one if other columns are
    strings), so a key delivered very many times is collapsed inside each map task before the
    shuffle and cannot overload a reducer.
    """
    return df.dropDuplicates(list(keys))


def with_copies(df: DataFrame, keys: Sequence[str], copies: str = "copies") -> DataFrame:
    """One row per key with the other columns of its (identical) copies and how many there were."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in others],
        F.count(F.lit(1)).alias(copies),
    )
