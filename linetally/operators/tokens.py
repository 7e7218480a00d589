"""Explode token arrays into one row per token with its 0-based position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_tokens(
    df: DataFrame,
    tokens: Column,
    keep: Sequence[str],
    pos: str = "pos",
    word: str = "word",
) -> DataFrame:
    """One row per element of ``tokens`` with columns ``keep``, ``pos`` (INT) and ``word``.

    A null or empty token array gives no rows, so null lines produce no tokens.
    """
    return df.select(*keep, F.posexplode(tokens).alias(pos, word))
