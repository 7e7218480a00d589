"""Removes byte strings that repeat earlier text, however far apart the two places are.

The method is the bucket-pointer refinement of suffix sorting, stopped at the depth that matters
(``length`` bytes). Positions start in buckets of short byte grams; a bucket of 2q-grams is named by
the pair (bucket here, bucket q bytes on), and those new names are used again for the next depth.
Buckets of one member are final, and no deeper name is ever compared for them.

Spark sorts only a sparse set of positions. Every window of ``length`` bytes has an anchor, the
gram of lowest name in it, which depends on the window's bytes alone. A run of neighbouring windows
with one anchor travels as one row, and the same step settles runs at every level:

1. Runs are sorted by (bucket, name of the whole run). A run whose whole bytes occurred earlier is
   settled. A run alone in its bucket is new text.
2. Runs that share a bucket but differ somewhere are cut into short runs. Their bucket is the core
   that all windows of the short run contain, so only those next to a difference stay open.
3. What is open still is settled window by window. The marks meet the texts, and each is cut once.

No step holds a bucket in memory: rows arrive sorted, and one row is carried from batch to batch.
Passages that very many texts share do not fill one task either: a run equal to an earlier one of the
same batch is settled before the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import BYTE_IDS, MULTIPLIERS, mixed, ranges, text_bytes
from linetally.llm.numbers import KEY, numbered, with_key
from linetally.session import new_work_dir, shuffles_released

#: Positions worked on at once; numpy's intermediate arrays then stay near the processor.
_SLICE = 1 << 20
_LOW = np.uint64(_SLICE - 1)
_RUNS = "bucket int, name long, doc long, at long"
_MARKS = "doc long, at long"


def _pair(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    return left * MULTIPLIERS[depth % 12] + right


class _Names:
    """Bucket names of one slice of bytes, doubled up to half of the wanted depth or more."""

    def __init__(self, data: np.ndarray, length: int):
        self.length = length
        self.windows = 1 << int(np.log2(max(2, length * 2 // 3)))  # windows that share one anchor at most
        gram = length - self.windows + 1
        names, depth, level = BYTE_IDS[data], 1, 0
        self.anchors = None
        while True:
            if depth <= gram < 2 * depth:
                self.anchors = mixed(_pair(names[: len(names) - (gram - depth)], names[gram - depth :], 12))
            if 2 * depth > length:
                break
            names = _pair(names[:-depth], names[depth:], level)
            if depth == 4:
                names ^= names >> np.uint64(31)
            depth, level = 2 * depth, level + 1
        self._names, self._depth = names, depth

    def at(self, starts: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Names of the strings that start there, of full or nearly full length."""
        return mixed(_pair(self._names[starts], self._names[starts + (depth or self.length) - self._depth], 11))

    def anchor(self) -> np.ndarray:
        """The place of the anchor of each window; the leftmost of equal grams."""
        least = (self.anchors & ~_LOW) | np.arange(len(self.anchors), dtype=np.uint64)
        reach = 1
        while reach < self.windows:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        return (least & _LOW).astype(np.int64)

    def whole(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Names of all bytes of runs of windows."""
        return mixed(_pair(self.at(first), self.at(first + size - 1), 10) + size.astype(np.uint64))


def _runs(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, name, first window and number of windows of each run in a slice."""
    names = _Names(data, length)
    count = len(data) - length + 1
    anchor = names.anchor()[:count]
    anchor[~valid[:count]] = -1
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    size = np.diff(np.append(first, count))
    real = anchor[first] >= 0
    first, size = first[real], size[real]
    return names.anchors[anchor[first]], names.whole(first, size), first, size


def _rows(bucket: np.ndarray, name: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Runs to be sorted. Half a bucket's name will do: two buckets in one only cost a closer look.

    A run that repeats an earlier one of these is settled. It is told by the complement of its place,
    and leaves its bucket for any other.
    """
    half = (bucket >> np.uint64(32)).astype(np.uint32).view(np.int32)
    order = np.lexsort((at, doc, name, half))
    half, name, doc, at = half[order], name[order], doc[order], at[order]
    first = np.append(True, (half[1:] != half[:-1]) | (name[1:] != name[:-1]))[: len(at)]
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    settled = (doc != doc[head]) | (at != at[head])
    half = np.where(settled, mixed((doc ^ at).view(np.uint64)).astype(np.uint32).view(np.int32), half)
    at = np.where(settled, ~at, at)
    kept = first | settled  # the others are one run of a row that comes twice
    return pa.RecordBatch.from_arrays(
        [pa.array(half[kept]), pa.array(name.view(np.int64)[kept]), pa.array(doc[kept]), pa.array(at[kept])],
        names=["bucket", "name", "doc", "at"],
    )


def _packed(start: np.ndarray, size: np.ndarray | int, open_: np.ndarray | int = 0) -> np.ndarray:
    return (start.astype(np.int64) << 20) | (np.asarray(size, np.int64) << 1) | open_


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        valid = np.ones(len(data), bool)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            valid[max(begin, end - length + 1) : end] = False
        for begin in range(0, len(data) - length + 1, _SLICE - length + 1):
            end = min(len(data), begin + _SLICE)
            anchor, name, first, size = _runs(data[begin:end], valid[begin:end], length)
            owner = np.searchsorted(offsets, first + begin, side="right") - 1
            yield _rows(anchor, name, docs[owner], _packed(first + begin - offsets[owner], size))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks from runs sorted by bucket, name, document and place.

    A run equal to an earlier one is marked as repeated. The first run of each name is marked as open
    if its bucket holds another name. The newest such run waits for the next batch. Runs that were
    settled before the sort only pass through.
    """
    last = None  # bucket, name, doc and place of the newest first run, and whether it is open already
    for batch in batches:
        bucket, name, doc, at = (batch.column(i).to_numpy() for i in range(4))
        settled = at < 0
        if settled.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc[settled]), pa.array(~at[settled])], names=["doc", "at"])
            bucket, name, doc, at = (x[~settled] for x in (bucket, name, doc, at))
        if not len(at):
            continue
        if last is not None:
            bucket, name, doc, at = (np.concatenate(([x], y)) for x, y in zip(last[:4], (bucket, name, doc, at)))
        new_bucket = np.concatenate(([True], bucket[1:] != bucket[:-1]))
        new_name = new_bucket | np.concatenate(([True], name[1:] != name[:-1]))
        heads = np.flatnonzero(new_name)
        head = heads[np.cumsum(new_name) - 1]
        repeated = ~new_name & ((doc != doc[head]) | (at != at[head]))  # a repeated row is no earlier place
        joined = ~new_bucket[heads]
        if last is not None:
            joined[0] = last[4]
        open_ = joined | np.append(~new_bucket[heads][1:], False)
        newest = heads[-1]
        last = (bucket[newest], name[newest], doc[newest], at[newest], bool(joined[-1]))
        out = np.flatnonzero(repeated)
        loose = heads[:-1][open_[:-1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((doc[out], doc[loose]))), pa.array(np.concatenate((at[out], at[loose] | 1)))],
            names=["doc", "at"],
        )
    if last is not None and last[4]:
        yield pa.RecordBatch.from_arrays([pa.array([last[2]], pa.int64()), pa.array([last[3] | 1], pa.int64())], names=["doc", "at"])


def _marks(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of one text's marks."""
    value = column[row].values
    packed = np.zeros(0, np.int64) if value is None else value.to_numpy(zero_copy_only=False)
    return packed >> 20, (packed >> 1) & ((1 << 19) - 1)


def _finer_runs(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    """The open runs of each text in pieces of at most ``block`` windows, cut at fixed steps from the anchor."""
    for batch in batches:
        found, count = [], 0
        data, offsets = text_bytes(batch.column(1))
        for row, doc in enumerate(batch.column(0).to_pylist()):
            start, size = _marks(batch.column(2), row)
            starts = np.sort(ranges(start, size))
            text = data[offsets[row] : offsets[row + 1]]
            while len(starts):
                begin = starts[0]
                now = starts[: np.searchsorted(starts, begin + _SLICE - length + 1)]
                starts = starts[len(now) :]
                names = _Names(text[begin : now[-1] + length], length)
                now = now - begin
                anchor = names.anchor()[now]
                step = (anchor - now) // block
                new = (np.diff(now) != 1) | (np.diff(anchor) != 0) | (np.diff(step) != 0)
                first = np.flatnonzero(np.concatenate(([True], new)))
                size = np.diff(np.append(first, len(now)))
                core = names.at(anchor[first] - step[first] * block, length - block + 1)
                at = _packed(now[first] + begin, size)
                found.append((core, names.whole(now[first], size), np.full(len(first), doc), at))
                count += len(first)
                if count >= _SLICE:
                    yield _rows(*map(np.concatenate, zip(*found)))
                    found, count = [], 0
        if found:
            yield _rows(*map(np.concatenate, zip(*found)))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Replaces each text by what is left of it and adds the figures of the cut."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        texts, figures = [], []
        for row in range(batch.num_rows):
            text = data[offsets[row] : offsets[row + 1]]
            spans = removed = 0
            edges = np.zeros(len(text) + 1, np.int32)
            start, size = _marks(batch.column(1), row)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + size + length - 1, -1)
            if edges.any():
                gone = np.cumsum(edges[:-1]) > 0
                removed = int(gone.sum())
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = text[~gone].tobytes()
            else:
                kept = text.tobytes()
            texts.append(kept.decode("utf-8", "ignore") if batch.column(0)[row].is_valid else None)
            figures.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest()))
        n_bytes, n_removed, n_spans, digest = zip(*figures) if figures else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(2),
                pa.array(texts, pa.string()),
                pa.array(n_bytes, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(n_spans, pa.int64()),
                pa.array(digest, pa.string()),
            ],
            names=["_row", "cut", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _is_open() -> Column:
    return F.col("at").bitwiseAND(F.lit(1)) == 1


def _by_doc(marks: DataFrame, numbers: DataFrame) -> DataFrame:
    """The marks of each text, with its key and number."""
    return marks.groupBy(F.col("doc").alias("number")).agg(F.collect_list("at").alias("marks")).join(numbers, "number")


def _settled(runs: DataFrame) -> DataFrame:
    """Marks of the runs, written to the shared folder; what was sorted for them is then given up."""
    folder = new_work_dir(runs.sparkSession, "repeats")
    marks = runs.repartition("bucket").sortWithinPartitions("bucket", "name", "doc", "at").mapInArrow(_settle, _MARKS)
    with shuffles_released(runs.sparkSession):
        marks.write.parquet(folder)
    return runs.sparkSession.read.parquet(folder)


def cut_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a text of smaller id, or further left in the same text. All strings are judged
    on the texts as given, and none crosses from one text to the next. ``docs`` keeps its rows and
    columns; ``text`` becomes what is left (a character cut in half goes too), and these are added:
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) and ``kept_sha256``, the digest of the
    remaining bytes. Columns of ``docs`` with those names are replaced.

    A null text counts as empty and stays null. Ids are whole numbers, and a null id comes before all
    others. Different texts of one id, or without any, are texts of their own, in an order that only
    depends on what they hold. A row that repeats an id and its text gets the same result as the first.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    rest = [c for c in docs.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept_sha256")]
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), F.struct(*rest).alias("_row"))
    own = with_key(own, "id")
    texts, numbers = own.select(*KEY, "text"), numbered(own)
    first = texts.join(numbers, KEY).select("number", "text")
    marks = [_settled(first.mapInArrow(lambda batches: _find_runs(batches, length), _RUNS))]
    short = min(8, length - (1 << int(np.log2(length))) + 1)
    for block in (short, 1):
        loose = texts.join(_by_doc(marks[-1].where(_is_open()), numbers), KEY)
        finer = loose.select("number", "text", "marks").mapInArrow(lambda x, n=block: _finer_runs(x, length, n), _RUNS)
        marks.append(_settled(finer))

    found = _by_doc(reduce(DataFrame.union, marks).where(~_is_open()), numbers)
    joined = own.join(found, KEY, "left").select("text", "marks", "_row")
    row_type = own.schema["_row"].dataType.simpleString()
    cut = joined.mapInArrow(
        lambda batches: _cut(batches, length),
        f"_row {row_type}, cut string, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
    kept = {c: F.col(f"_row.`{c}`").alias(c) for c in rest} | {text: F.col("cut").alias(text)}
    return cut.select(
        *(kept[c] for c in docs.columns if c in kept), "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
