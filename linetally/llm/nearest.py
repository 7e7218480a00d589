"""Exact search for the vectors with the highest inner products.

Each vector is summed up by the mean and deviation of its segments, at several resolutions. Those
bound the distance of two vectors from below, and with their lengths the product from above. A task
goes from one segment to many, and computes exact products only for what could still rank among the
best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import new_work_dir, shuffles_released

#: Queries that one pass over the candidates answers; they are the only rows that reach the driver.
QUERY_BLOCK = 4096
_LEVELS = (1, 4, 16)
_CANDIDATES = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each level, figures whose inner product is no less than that of the vectors."""
    out = []
    for count in _LEVELS:
        parts = np.array_split(vectors, min(count, vectors.shape[1]), axis=1)
        root = np.sqrt([p.shape[1] for p in parts])
        out.append(np.hstack([np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root]))
    return out


class _Best:
    """The best ``k`` candidates of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = _summaries(vectors)
        self.found = [np.zeros(0, np.int64)] * 3  # query, candidate id, score
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, columns = np.arange(len(self.ids)), np.arange(len(ids))
        for own, theirs in zip(self.summaries, _summaries(vectors)):
            bound = own[rows] @ theirs[columns].T
            alive = bound * (1 + 1e-9) + 1 >= self.least[rows][:, None]
            rows, columns = rows[alive.any(1)], columns[alive.any(0)]
            if not len(rows):
                return
        score = self.vectors[rows] @ vectors[columns].T  # whole numbers below 2**53, so exact
        score[self.ids[rows][:, None] == ids[columns]] = -np.inf
        limit = self.least[rows]
        if len(columns) > self.k:
            limit = np.maximum(limit, np.partition(score, len(columns) - self.k, axis=1)[:, -self.k])
        a, b = np.nonzero((score >= limit[:, None]) & (score > -np.inf))
        query, other, value = (np.concatenate(x) for x in zip(self.found, (rows[a], ids[columns[b]], score[a, b].astype(np.int64))))
        order = np.lexsort((other, -value, query))
        query, other, value = query[order], other[order], value[order]
        heads = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1]))) if len(query) else np.zeros(0, int)
        rank = np.arange(len(query)) - np.repeat(heads, np.diff(np.append(heads, len(query))))
        keep = rank < self.k
        self.found = [query[keep], other[keep], value[keep]]
        full = keep & (rank == self.k - 1)
        self.least[query[full]] = value[full]


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner product, ties to the smaller id.

    Components become whole numbers, floor(scale * x); products must stay below 2**53. Returns
    ``query_id``, ``rank`` from 1, the id column and ``score``. Null vectors, and vectors that hold
    null or non-finite components or none at all, take no part; of two lengths, the shorter vector
    counts as ending in zeros. Rows that repeat an id are each a candidate, but never for their own id.
    """
    spark = vectors.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        limit = F.lit(float("inf"))
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
        numbers = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
        return df.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & good).select(F.col(vec_id).cast("long").alias("id"), numbers.alias("numbers"))

    candidates, asked = whole(vectors), whole(queries)
    count, width = asked.agg(F.count("*"), F.max(F.size("numbers"))).first()
    width = max(width or 1, candidates.agg(F.max(F.size("numbers"))).first()[0] or 1)
    blocks = max(1, -(-count // QUERY_BLOCK))
    results = []
    for turn in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == turn).dropDuplicates(["id"]).toArrow()
        own_ids, own = some.column("id").to_numpy(), _matrix(some.column("numbers").combine_chunks(), width)

        def search(batches: Iterator[pa.RecordBatch], own_ids: np.ndarray = own_ids, own: np.ndarray = own) -> Iterator[pa.RecordBatch]:
            best = _Best(own_ids, own, k)
            for batch in batches:
                for begin in range(0, batch.num_rows, _CANDIDATES):
                    part = batch.slice(begin, _CANDIDATES)
                    best.add(part.column(0).to_numpy(), _matrix(part.column(1), width))
            query, other, value = best.found
            yield pa.RecordBatch.from_arrays([pa.array(own_ids[query], pa.int64()), pa.array(other), pa.array(value)], names=["query_id", "other", "score"])

        partial = candidates.mapInArrow(search, "query_id long, other long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
        ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.select("query_id", "rank", F.col("other").alias(vec_id), "score")
        if blocks > 1:
            folder = new_work_dir(spark, "nearest")
            with shuffles_released(spark):
                ranked.write.parquet(folder)
            results.append(folder)
    return spark.read.parquet(*results) if results else ranked
