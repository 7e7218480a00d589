"""Top-k overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per
    partition, so it never sorts the whole input. ``order`` must be a total order.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one ordered window is cheap.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based ``rank``.

    Spark inserts a partial per-group limit before the shuffle for ``row_number() <= k``, so a
    group with a huge number of rows still ships at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
