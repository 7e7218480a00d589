"""Running aggregates in a global order that stay balanced when one key dominates.

A running count ("the n-th occurrence of this word so far") is naturally a window function
partitioned by the key. That puts every row of a key into one task: a word holding 7% of all
tokens, or a channel holding a third of all lines, would become one straggler task. Here the order
key is first cut into contiguous ranges ("chunks") by a range exchange, and the running value is
computed in two parts:

* inside each (chunk, key) group with an ordinary window, and
* an offset per (chunk, key): the key's total over all earlier chunks, from a small
  pre-aggregated table (at most chunks x distinct keys rows) with a prefix-sum window.

The sum of both is exact. A hot key is spread over all chunks, the pre-aggregation is
partial (map-side), and the big side is shuffled once on (chunk, key).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.tokens import explode_tokens
from linetally.session import default_chunks, write_compact

ColumnOrName = Column | str


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a frame reading it back.

    The folder belongs to this one step of a job: a retry of the step replaces what it left there.

    Used where a frame with nondeterministic parts (sampled range bounds, partition ids) is
    consumed by more than one branch of a plan: every branch then reads the same rows. It also
    cuts the lineage, so a lost executor never recomputes the upstream shuffles.
    """
    write_compact(df, path)
    return df.sparkSession.read.parquet(path)


def order_ranges(
    df: DataFrame, order: Sequence[ColumnOrName], chunks: int, path: str, chunk: str = "chunk", distinct: bool = False
) -> DataFrame:
    """Range-partition ``df`` into ``chunks`` contiguous ranges of ``order``, tag each row, and
    materialize the result at ``path``.

    The chunk index is the range index, so chunk i holds only rows ordered before those of
    chunk i+1. Range bounds come from sampling the full composite key, so even a single order
    value holding a large share of rows is split by the later key columns. A repartition with an
    explicit count is never coalesced by adaptive execution, which keeps the indexes exact.
    Sampling differs between two executions of a range exchange, so the tagged rows are written
    once and read back (see :func:`materialize`).

    With ``distinct``, equal rows become one. They lie in the same range, so that takes no shuffle of its own.
    """
    ranged = df.repartitionByRange(chunks, *order)
    ranged = ranged.distinct() if distinct else ranged
    return materialize(ranged.withColumn(chunk, F.spark_partition_id()), path)


def _offsets(df: DataFrame, keys: list[str], chunk: str, total: Column, before: DataFrame | None) -> DataFrame:
    """(chunk, keys, ``_offset``): each key's total over all earlier chunks, and ``before`` the first one."""
    per_chunk = df.groupBy(chunk, *keys).agg(total.cast("long").alias("_chunk_total"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).cast("long")
    offsets = per_chunk.select(chunk, *keys, sums.alias("_offset"))
    if before is not None:
        start = F.col("_offset") + F.coalesce(F.col("before"), F.lit(0))
        offsets = offsets.join(before, keys, "left").select(chunk, *keys, start.alias("_offset"))
    return offsets


def running_word_count(
    lines: DataFrame,
    words: Column,
    order: Sequence[str],
    keep: Sequence[str],
    fold: Callable[[Column], Column] = lambda word: word,
    by: Sequence[str] = (),
    kept: Column | None = None,
    before: DataFrame | None = None,
    key: str = "word_key",
    chunk: str = "chunk",
) -> DataFrame:
    """One row per token of ``lines`` with ``count``, how often its word came so far.

    The result has the columns ``keep`` and ``by``, ``pos``, ``word``, ``key`` and ``count``. ``words`` is the array of a
    line's tokens; ``fold`` turns a word into the key it is counted by, within the columns ``by``. Only tokens
    that meet ``kept`` take part. ``lines`` carry ``chunk`` from :func:`order_ranges`; ``order`` is theirs and never null.

    This is :func:`running_total` for tokens, but only lines are shuffled, never their tokens: each chunk
    gets its keys' totals so far as rows that come before its lines. The tokens of a task are sorted and
    take many times the space of its lines, so chunks are never put together because their lines are small.
    """
    by = list(by)
    needed = list(dict.fromkeys([*keep, *by, *order]))
    others = [c for c in lines.columns if c not in (*needed, chunk)]

    def tokens(rows: DataFrame, array: Column, extra: Sequence[str], own: Column) -> DataFrame:
        found = explode_tokens(rows, array, [*needed, *others, chunk, *extra])
        return found if kept is None else found.filter(own | kept)

    counted = tokens(lines, words, [], F.lit(False)).select(chunk, *by, fold(F.col("word")).alias(key))
    starts = _offsets(counted, [*by, key], chunk, F.count(F.lit(1)), before).filter("_offset > 0")
    starts = starts.withColumnRenamed(key, "_start")
    rows = lines.unionByName(starts, allowMissingColumns=True).repartitionByRange(default_chunks(lines.sparkSession), chunk)
    is_start = F.col("_offset").isNotNull()
    placed = tokens(rows, F.when(is_start, F.array("_start")).otherwise(words), ["_offset", "_start"], is_start).select(
        *needed, chunk, "pos", "word", "_offset", F.coalesce("_start", fold(F.col("word"))).alias(key)
    )
    so_far = Window.partitionBy(chunk, *by, key).orderBy(F.isnull("_offset"), *order, "pos")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.coalesce("_offset", F.lit(1))).over(so_far).cast("long")
    out = list(dict.fromkeys([*keep, *by, "pos", "word", key, "count"]))
    return placed.withColumn("count", total).filter(F.isnull("_offset")).select(out)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: str = "chunk",
    value: ColumnOrName | None = None,
    out: str = "count",
    before: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the running count (or running sum of ``value``) per ``keys`` in ``order``.

    ``df`` must carry a chunk column from :func:`order_ranges` (any function of the order key
    that never decreases works). ``order`` must be unique within a key so the result is
    deterministic; key columns must not be null. ``before`` (the keys and ``before``) holds totals
    to go on from; it is joined to the small table of offsets, so hot keys stay spread.
    """
    keys = list(keys)
    part = [chunk, *keys]
    if value is None:
        local = F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long")
        chunk_total = F.count(F.lit(1))
    else:
        frame = (
            Window.partitionBy(*part)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local = F.sum(value).over(frame).cast("long")
        chunk_total = F.sum(value)
    with_local = df.withColumn("_local", local)
    offsets = _offsets(df, keys, chunk, chunk_total, before)
    return (
        with_local.join(offsets, part)
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_offset", "_local")
    )


def running_max(
    df: DataFrame, order: Sequence[ColumnOrName], value: str, out: str, chunk: str = "chunk", before: Column | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of all rows at or before this one in ``order``, nulls left aside.

    ``df`` must carry a chunk column from :func:`order_ranges`. Each chunk is scanned by itself; the
    greatest values of the chunks before it, one row per chunk, are broadcast. ``before`` is a value from
    before the first row.
    """
    here = Window.partitionBy(chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(chunk).agg(F.max(value).alias("_max"))
    starts = chunks.select(chunk, F.max("_max").over(earlier).alias("_before"))
    parts = [F.max(value).over(here), F.col("_before"), F.lit(None) if before is None else before]
    return df.join(F.broadcast(starts), chunk).withColumn(out, F.greatest(*parts)).drop("_before")


_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def dense_sequence(
    df: DataFrame, order: Sequence[ColumnOrName], chunks: int, path: str, out: str = "seq"
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in ``order`` over the whole frame, without gaps.

    A global ``row_number()`` would run in a single task. Instead rows are range-partitioned on
    the order key and sorted within each range; ``monotonically_increasing_id`` then encodes
    (range index, row index within range). The tagged rows are materialized at ``path`` so that
    the per-range counts and the rows agree. Per-range row counts (one row per range, so their
    number is bounded by ``chunks``) are prefix-summed and broadcast to turn that into a dense
    rank. ``order`` must be unique.
    """
    tagged = (
        df.repartitionByRange(chunks, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_in_range", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_mid")
    )
    tagged = materialize(tagged, path)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # At most `chunks` rows, so a single ordered window is cheap here.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_range")
        .withColumn(out, (F.col("_start") + F.col("_in_range") + 1).cast("long"))
        .drop("_range", "_in_range", "_start")
    )
