"""Finds short test items inside long documents.

An item is far smaller than the documents that may hold it, so a MinHash of a whole document says
nothing about it. Items are therefore partitioned by size, and for each size class the documents are
read in overlapping windows of at most twice that size. If an item lies in a window, their minima
agree under some of the hash functions. The smallest items have too few shingles for that to be sure,
so each of their shingles is looked up. Every hit is then checked exactly: the share of the item's
shingles that occur in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import ranges, runs_of_words, shingle_sets, slices, text_bytes, without_marks, word_ids

_HASHES = np.random.default_rng(11).integers(1, 2**62, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles in the smallest block that minima are taken over. Items of no more are looked up directly.
_BLOCK = 8
#: Items are held by every task, so one pass over the documents takes at most this many bytes of them.
MAX_ITEM_BYTES = 32 << 20


class ItemIndex:
    """Shingles of the smallest items; minima of the others' under each hash function, by size class."""

    def __init__(self, ids: list[int], texts: pa.Array, words: int):
        data, offsets = text_bytes(texts)
        self.words, self.ids = words, ids
        self.sets = shingle_sets(without_marks(data), offsets, words)
        sizes = np.array([len(x) for x in self.sets], np.int64)
        small = np.flatnonzero(sizes <= _BLOCK)
        shingles = np.concatenate([np.zeros(0, np.uint64), *(self.sets[i] for i in small)])
        order = np.argsort(shingles)
        self.shingles, self.holders = shingles[order], np.repeat(small, sizes[small])[order]
        self.classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        kinds = np.ceil(np.log2(np.maximum(sizes, _BLOCK) / _BLOCK)).astype(int)
        for kind in np.unique(kinds[sizes > _BLOCK]).tolist():
            rows = np.flatnonzero((kinds == kind) & (sizes > _BLOCK))
            minima = np.array([[(self.sets[i] * h).min() for h in _HASHES] for i in rows])
            known = np.zeros((len(_HASHES), 1 << 16), bool)
            for h in range(len(_HASHES)):
                known[h, (minima[:, h] >> np.uint64(40)) & np.uint64(0xFFFF)] = True
            self.classes[kind] = rows, minima, known

    def search(self, data: np.ndarray, offsets: np.ndarray, share: float) -> list[tuple[int, int, float]]:
        """(text, item, share of the item's shingles in the text) for all items found."""
        data = without_marks(data)
        ids, at = word_ids(data, offsets)
        run = runs_of_words(ids, self.words)
        count = np.maximum(np.diff(at) - self.words + 1, 0)
        blocks = -(-count // _BLOCK)
        first = np.cumsum(blocks) - blocks
        text = np.repeat(np.arange(len(count)), blocks)
        place = (np.arange(len(text)) - first[text]) * _BLOCK
        starts = at[text] + place
        ends = np.minimum(starts + _BLOCK, at[text] + count[text])
        hits: set[tuple[int, int]] = set()
        if len(self.shingles):
            own = run[ranges(at[:-1], count)]
            begin = np.searchsorted(self.shingles, own)
            same = np.flatnonzero(self.shingles.take(begin, mode="clip") == own)
            begin, size = begin[same], np.searchsorted(self.shingles, own[same], side="right") - begin[same]
            owner = np.repeat(np.repeat(np.arange(len(count)), count)[same], size)
            pairs = np.unique(owner * len(self.sets) + self.holders[ranges(begin, size)])
            hits.update(zip((pairs // len(self.sets)).tolist(), (pairs % len(self.sets)).tolist()))
        if len(starts) and self.classes:
            edges = np.stack((starts, ends), 1).reshape(-1)
            padded = np.append(run[: ends[-1]], np.uint64(0))
            for h, factor in enumerate(_HASHES):
                low = np.minimum.reduceat(padded * factor, edges)[::2]
                for kind in range(max(self.classes, default=-1) + 1):
                    reach = 1 << kind  # blocks in half a window of this class
                    wide = np.minimum(low, np.append(low[reach:], np.full(min(reach, len(low)), 2**64 - 1, np.uint64)))
                    same = np.append(text[reach:], np.full(min(reach, len(text)), -1)) == text
                    low = np.where(same, wide, low)
                    if kind in self.classes:
                        rows, minima, known = self.classes[kind]
                        maybe = np.flatnonzero(known[h][(low >> np.uint64(40)) & np.uint64(0xFFFF)])
                        for block in maybe.tolist():
                            for item in rows[minima[:, h] == low[block]].tolist():
                                hits.add((int(text[block]), item))
        found = []
        for row, item in sorted(hits):
            own = run[at[row] : at[row] + count[row]]
            part = float(np.isin(self.sets[item], own).mean())
            if part >= share:
                found.append((row, item, part))
        return found


def find_leaks(
    docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``share`` or more.

    Texts are compared by shingles of ``words`` words, without regard to A-Z case and punctuation.
    Returns the two id columns and ``containment``. Null and blank texts hold nothing and are in
    nothing. An item of fewer words has no shingle and is not searched for. Rows that repeat appear
    as often as they are given.
    """
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // MAX_ITEM_BYTES
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    found = None
    for turn in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).toArrow()
        index = ItemIndex(some.column("item").to_pylist(), some.column("text").combine_chunks(), words)

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for begin, end in slices(offsets):
                    hits = index.search(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin], share)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([begin + row for row, _, _ in hits], pa.int64())),
                            pa.array([index.ids[item] for _, item, _ in hits], pa.int64()),
                            pa.array([part for _, _, part in hits], pa.float64()),
                        ],
                        names=["doc", "item", "containment"],
                    )

        new = rows.mapInArrow(search, f"doc {kind}, item long, containment double")
        found = new if found is None else found.union(new)
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "containment")
