"""Running counts that go on from micro-batch to micro-batch: one output row per input token.

Inside a batch the count is the skew-safe batch operator. Across batches the totals so far are kept as
changes: each batch writes only the words that it holds, and from time to time all changes are merged
into one table. What a batch reads depends on its id alone, so a retried batch starts from the same
totals and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import running_total, running_word_count
from linetally.session import remove_folder


class CarriedCounts:
    """Totals per key below ``folder``; ``start`` (key, before) holds totals from before the first batch.

    Every ``merge_every`` batches the changes are merged. The versions that a merge replaces are removed
    once a later batch runs, if this object wrote them.
    """

    def __init__(self, folder: str, key: str, start: DataFrame | None = None, merge_every: int = 16):
        self.folder, self.key, self.start, self.merge_every = folder, key, start, merge_every
        self.written: dict[str, int] = {}

    def _version(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}-{batch_id:012d}"

    def _total(self, spark: SparkSession, merged: int, upto: int) -> DataFrame | None:
        """Sums of all batches below ``upto``; those below ``merged`` are in one merged version."""
        paths = [self._version("changes", batch_id) for batch_id in range(merged, upto)]
        paths += [self._version("merged", merged - 1)] if merged else []
        found = spark.read.schema(f"{self.key} STRING, change BIGINT").parquet(*paths) if paths else None
        if self.start is not None and not merged:
            start = self.start.select(self.key, F.col("before").alias("change"))
            found = start if found is None else found.union(start)
        return None if found is None else found.groupBy(self.key).agg(F.sum("change").alias("before"))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """(key, before): the totals of all earlier batches, or None if there can be none."""
        return self._total(spark, batch_id - batch_id % self.merge_every, batch_id)

    def count(self, tokens: DataFrame, batch_id: int, order: Sequence[str], value: str | None = None, out: str = "count") -> DataFrame:
        """Adds ``out``, the count (or sum of ``value``) so far of each row's key; ``tokens`` carries ``chunk``."""
        return running_total(tokens, [self.key], order, value=value, out=out, before=self.before(tokens.sparkSession, batch_id))

    def count_words(self, lines: DataFrame, words: Column, batch_id: int, order: Sequence[str], keep: Sequence[str], fold: Callable[[Column], Column] = lambda word: word) -> DataFrame:
        """One row per token of ``lines`` with its word's ``count`` so far; see :func:`running_word_count`."""
        before = self.before(lines.sparkSession, batch_id)
        return running_word_count(lines, words, order, keep, fold, before=before, key=self.key)

    def _write(self, totals: DataFrame, kind: str, batch_id: int) -> None:
        path = self._version(kind, batch_id)
        totals.write.mode("overwrite").parquet(path)
        self.written[path] = batch_id

    def carry(self, counted: DataFrame, batch_id: int, change: Column | None = None) -> None:
        """Saves how much each key of the batch's written rows has changed: by their number, or by ``change``."""
        spark = counted.sparkSession
        merged = batch_id - batch_id % self.merge_every
        replaced = [p for p, b in self.written.items() if b < merged and p != self._version("merged", merged - 1)]
        for path in replaced:  # the batch that merged them is complete, as this one runs
            remove_folder(spark, path)
            del self.written[path]
        changes = counted.groupBy(self.key).agg((F.count(F.lit(1)) if change is None else change).alias("change"))
        self._write(changes.where("change <> 0"), "changes", batch_id)
        if batch_id + 1 - merged == self.merge_every:
            totals = self._total(spark, merged, batch_id + 1)
            self._write(totals.select(self.key, F.col("before").alias("change")), "merged", batch_id)
