"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import new_work_dir, shuffles_released


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Joins rows to a table with one row for each group, whatever share of the rows a group holds.

    Groups whose ``size`` is over a thousandth of all ``total`` rows are fewer than a thousand. They are
    broadcast, so that their rows stay where they are; only those of other groups are shuffled.
    """
    large = F.col(size) * 1000 > total
    few = F.broadcast(groups.where(large))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(few, key).unionByName(rest)


def _written(edges: DataFrame) -> DataFrame:
    folder = new_work_dir(edges.sparkSession, "components")
    with shuffles_released(edges.sparkSession):
        edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def _star(edges: DataFrame, total: int, larger: bool) -> DataFrame:
    """Ties a node's larger (or smaller) neighbours to the smallest node next to it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
    tied = join_groups(both, least, "a", "n", total)
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates large-star and small-star steps, each written to the shared folder, until a step
    changes nothing. Loops and repeated edges do no harm.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        now = _written(now)
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = _star(_written(_star(now, 2 * mark[0], True)), mark[0], False)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
