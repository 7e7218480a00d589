"""Find the first row that matches a condition in a global (or per-group) order.

Used for stop words: the stream ends at its first stop token. The first match is a ``min`` of a
struct whose leading fields are the order key, so it is an ordinary partial aggregate over the
matching rows only, never a sort of the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(df: DataFrame, condition: Column, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row, column ``first``: a struct of ``order`` + ``carry`` of the earliest matching row.

    ``first`` is null when no row matches.
    """
    key = F.struct(*[F.col(c) for c in [*order, *carry]])
    return df.filter(condition).agg(F.min(key).alias("first"))


def first_match_per_group(
    df: DataFrame, group: Sequence[str], condition: Column, order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Per group that has a match: ``group`` columns and ``first`` as in :func:`first_match`."""
    key = F.struct(*[F.col(c) for c in [*order, *carry]])
    return df.filter(condition).groupBy(*group).agg(F.min(key).alias("first"))


def at_or_before(order: Sequence[str], bound: Column) -> Column:
    """True where the row's order key is at or before ``bound`` (a struct led by the same fields).

    A null bound (no match) keeps every row.
    """
    key = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)])
    limit = F.struct(*[bound.getField(c).alias(f"_k{i}") for i, c in enumerate(order)])
    return bound.isNull() | (key <= limit)
