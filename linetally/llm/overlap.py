"""Links documents whose sets of word n-grams overlap, and groups the linked ones.

Overlaps are the entries of a sparse product: the matrix of documents by n-grams times its own
transpose. The product is taken in blocks that can hold a link at all:

1. Sizes bound how far two linked sets can differ. With more parts of the n-gram space than that
   bound, one part at least is the same in both. Documents that agree in no part never meet.
2. Documents that agree are gathered into blocks of limited size. A larger group is cut into bands by
   the size of the sets, and only blocks of bands that a link can span are paired.
3. In a block, shared n-grams add up to overlap counts. Pairs below the bound set by their sizes go.

Equal sets are one row of the matrix from the start, so copies are never paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import MULTIPLIERS, mixed, shingle_sets, text_bytes
from linetally.llm.components import components, join_groups
from linetally.session import new_work_dir, shuffles_released

#: Documents, and n-grams, that one block of the product holds at most.
BLOCK_DOCS, BLOCK_GRAMS = 1024, 2_000_000
#: Up to this many documents of candidate groups are sent to every task as a list of ids, about 60 MB.
FEW_MEMBERS = 2_000_000
#: Bands of set sizes that a link spans at most. More of them pair fewer sets that are too unlike in size.
_REACH = 3
#: An n-gram in more documents of a block than this is multiplied as a dense column.
_DENSE = 48
#: Sets of up to this many n-grams meet by their lowest n-grams; they are too small to be cut in parts.
_SMALL = 40


class _Sizes:
    """Size classes: linked sets lie in the same class or in neighbouring ones."""

    def __init__(self, share: Fraction):
        self.share = share
        self.upper = np.zeros(1, np.int64)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class of each size; the number of parts of every class, and how many are to spare.

        Linked sets of a class differ in ``bound`` n-grams at most, so with ``bound + 1 + spare``
        parts more than ``spare`` of them are the same in both.
        """
        most = int(sizes.max(initial=1))
        upper = self.upper.tolist()
        while len(upper) < 3 or upper[-2] < most:
            upper.append(max(upper[-1] + 1, math.floor((upper[-1] + 1) / self.share)))
        self.upper = np.array(upper)
        bound = np.array([2 * top * (1 - self.share) // (1 + self.share) for top in upper], np.int64)
        # The looser the links, the fewer n-grams a part holds, and the more parts are thin by chance.
        spare = 4 + (bound * (3 - 3 * self.share)).astype(np.int64)
        return np.searchsorted(self.upper, sizes), bound + 1 + spare, spare


def _meeting_points(sets: list[np.ndarray], sizes: np.ndarray, classes: _Sizes) -> tuple[np.ndarray, np.ndarray]:
    """(point, row of the set): any two linked sets have a point in common that one is at home at.

    A set is at home in its own size class and a guest in the next. Two guests need not meet, since
    they do so at home. Sets meet by the parts of their n-grams. Parts of fewer than two n-grams say
    little and are left out. Sets with more of those than there are parts to spare, and small sets,
    meet by their lowest n-grams as well: two linked sets share one of them. The lowest bit of a point is
    set for guests.
    """
    own, parts_of, spare_of = classes.of(sizes)
    last_small = int(np.searchsorted(classes.upper, _SMALL))
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lowest = place < (sizes + 1 + -sizes * classes.share.numerator // classes.share.denominator)[rows]
    low = lowest & (own <= last_small)[rows]
    out = [(mixed(grams[low] * MULTIPLIERS[5]) & ~np.uint64(1), rows[low])]
    for guest, kind in enumerate((own, own + 1)):
        big = kind[rows] > last_small
        if not big.any():
            continue
        row, gram = rows[big], grams[big]
        part = ((gram >> np.uint64(32)) * parts_of[kind][row].astype(np.uint64)) >> np.uint64(32)
        new = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (row[1:] != row[:-1]))))
        strong = np.diff(np.append(new, len(gram))) > 1
        row = row[new]
        spot = kind[row].astype(np.uint64) * MULTIPLIERS[1] + part[new]
        names = mixed(np.add.reduceat(gram, new) * MULTIPLIERS[2] + spot)[strong]
        out.append((names & ~np.uint64(1) | np.uint64(guest), row[strong]))
        weak = parts_of[kind] - np.bincount(row[strong], minlength=len(sets))
        low = lowest & ((weak > spare_of[kind]) & (kind > last_small))[rows]
        names = mixed(grams[low] * MULTIPLIERS[6] + kind[rows[low]].astype(np.uint64))
        out.append((names & ~np.uint64(1) | np.uint64(guest), rows[low]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit name of each document's set."""
    for batch in batches:
        sets = shingle_sets(*text_bytes(batch.column(1)), words)
        names = [
            np.array([sum_(x * MULTIPLIERS[4]), sum_(mixed(x))], np.uint64).view(np.int64) for x in sets
        ]
        one, two = np.array(names, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(one), pa.array(two)],
            names=["doc", "size", "one", "two"],
        )


def sum_(values: np.ndarray) -> np.uint64:
    return np.add.reduce(values, dtype=np.uint64)


def _points(batches: Iterator[pa.RecordBatch], words: int, share: Fraction) -> Iterator[pa.RecordBatch]:
    classes = _Sizes(share)
    for batch in batches:
        docs = batch.column(0).to_numpy()
        sets = shingle_sets(*text_bytes(batch.column(1)), words)
        first: dict[bytes, int] = {}
        for row in np.argsort(docs, kind="stable").tolist():  # copies within a batch would only agree with each other
            if len(sets[row]):
                first.setdefault(sets[row].tobytes() if len(sets[row]) < 64 else sets[row][:63].tobytes() + sum_(mixed(sets[row])).tobytes(), row)
        rows = sorted(first.values())
        for begin in range(0, len(rows), 500):
            some = rows[begin : begin + 500]
            names, owner = _meeting_points([sets[i] for i in some], np.array([len(sets[i]) for i in some]), classes)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(docs[np.array(some)[owner]])], names=["point", "doc"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties each document of a point to the first one there, if that one is at home.

    Rows come sorted by point, with those at home first.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        point, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if last is not None:
            point, doc = (np.concatenate(([x], y)) for x, y in zip(last, (point, doc)))
        guest = (point & 1).astype(bool)
        new = np.concatenate(([True], point[1:] >> 1 != point[:-1] >> 1))
        heads = np.flatnonzero(new)
        head = heads[np.cumsum(new) - 1]
        last = point[heads[-1]], doc[heads[-1]]
        tied = (doc != doc[head]) & ~guest[head]
        pairs = np.unique(np.stack((doc, doc[head]), 1)[tied], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share: the product of their incidence matrix with its transpose."""
    count = len(sets)
    grams = np.concatenate(sets)
    rows = np.repeat(np.arange(count), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    heads = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    width = np.diff(np.append(heads, len(grams)))
    total = np.zeros((count, count), np.float32)
    dense = np.flatnonzero(width > _DENSE)
    for begin in range(0, len(dense), 1024):
        some = dense[begin : begin + 1024]
        block = np.zeros((count, len(some)), np.float32)
        for column, (head, size) in enumerate(zip(heads[some].tolist(), width[some].tolist())):
            block[rows[head : head + size], column] = 1
        total += block @ block.T
    width = np.repeat(width, width)
    sparse = (width > 1) & (width <= _DENSE)
    grams, rows = grams[sparse], rows[sparse]
    here, lag = np.arange(len(grams)), 1
    above = np.zeros(count * count, np.int64)  # rows of an n-gram ascend, so only pairs above the diagonal occur
    while True:
        here = here[here + lag < len(grams)]
        here = here[grams[here] == grams[here + lag]]
        if not len(here):
            break
        np.add.at(above, rows[here] * count + rows[here + lag], 1)
        lag += 1
    above = above.reshape(count, count)
    return total + above + above.T


def _link(docs: np.ndarray, sets: list[np.ndarray], share: Fraction) -> pa.RecordBatch:
    """Ties each document of a block to the smallest one that links lead to."""
    size = np.array([len(x) for x in sets], np.float64)
    shared = overlaps(sets).astype(np.float64)
    linked = shared * share.denominator >= share.numerator * (size[:, None] + size[None, :] - shared)
    a, b = np.nonzero(linked)
    order = np.argsort(docs, kind="stable")
    rank = np.empty(len(docs), np.int64)
    rank[order] = np.arange(len(docs))
    label = rank.copy()
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[order[lower]]
        if (lower == label).all():
            break
        label = lower
    moved = label != rank
    return pa.RecordBatch.from_arrays([pa.array(docs[moved]), pa.array(docs[order[label[moved]]])], names=["a", "b"])


def _multiply(batches: Iterator[pa.RecordBatch], words: int, share: Fraction) -> Iterator[pa.RecordBatch]:
    """Multiplies block after block; rows come sorted by cell, and small cells share a block."""
    docs: list[int] = []
    sets: list[np.ndarray] = []
    cell, grams = None, 0
    for batch in batches:
        new = shingle_sets(*text_bytes(batch.column(2)), words)
        for now, doc, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), new):
            if now != cell and docs and (len(docs) >= BLOCK_DOCS // 2 or grams >= BLOCK_GRAMS // 2):
                yield _link(np.array(docs), sets, share)
                docs, sets, grams = [], [], 0
            cell = now
            docs.append(doc)
            sets.append(one)
            grams += len(one)
    if docs:
        yield _link(np.array(docs), sets, share)


def _cells(members: DataFrame, share: Fraction, total: int) -> DataFrame:
    """(node, cell): any two documents of a candidate group that can be linked by their sizes have a cell in common.

    A group of one block is one cell. In a larger one each band of sizes has blocks of its own, and each
    document goes to the pairs of its block with all blocks at most ``_REACH`` bands away.
    """
    width = max(-math.log(share), 1e-9) / _REACH * (1 + 1e-9)  # a little wider, so that rounding parts no link
    members = members.withColumn("band", F.floor(F.log("size") / width))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_GRAMS))
    slot = lambda block: F.shiftleft("band", 32) + block
    bands = members.groupBy("component", "band").agg(blocks.alias("blocks"), F.count("*").alias("n"), F.sum("size").alias("size"))
    slots = F.flatten(F.collect_list(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), slot)))
    single = (F.sum("n") <= BLOCK_DOCS) & (F.sum("size") <= BLOCK_GRAMS)
    groups = bands.groupBy("component").agg(F.when(~single, slots).alias("slots"), F.sum("n").alias("n")).where("n > 1")
    away = lambda s: F.abs(F.shiftright(s, 32) - F.col("band"))
    own = F.filter("slots", lambda s: away(s) == 0)
    own = F.get(own, F.pmod(F.xxhash64("node"), F.size(own)).cast("int"))
    near = F.coalesce(F.filter("slots", lambda s: away(s) <= _REACH), F.array(F.lit(0).cast("long")))
    return (
        join_groups(members, groups, "component", "n", total)
        .select("node", "component", F.coalesce(own, F.lit(0)).alias("own"), F.explode(near).alias("other"))
        .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )


def overlap_groups(
    docs: DataFrame, words: int = 5, share: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles have a Jaccard similarity of ``share`` or more.

    Words are runs of characters other than ASCII blanks, with A-Z read as a-z. A text with fewer
    words is one shingle as a whole. Returns one row per row of ``docs``: the id column,
    ``n_shingles`` (size of the set) and ``component_id``, the smallest id that links lead to, its own
    included. A null or blank text has an empty set and no links. Rows that repeat an id count as one
    document; a null id stands for the smallest number.
    """
    ratio = Fraction(str(share))
    spark = docs.sparkSession
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))
    texts = docs.select(key.alias("doc"), F.col(text).cast("string").alias("text"))
    folder = new_work_dir(spark, "overlap")
    texts.mapInArrow(lambda x: _describe(x, words), "doc long, size long, one long, two long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    firsts = sets.where("size > 0").groupBy("one", "two").agg(F.min("doc").alias("first"), F.max("size").alias("size"))

    points = texts.mapInArrow(lambda x: _points(x, words, ratio), "point long, doc long")
    near = components(
        points.repartition(F.shiftright("point", 1)).sortWithinPartitions("point", "doc").mapInArrow(_agreeing, "a long, b long")
    )
    with shuffles_released(spark):
        near.join(firsts.select(F.col("first").alias("node"), "size"), "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    total = members.count()
    if total <= FEW_MEMBERS:  # then the texts of all other documents can stay where they are
        texts = texts.join(F.broadcast(members.select(F.col("node").alias("doc"))), "doc", "left_semi")
    cells = _cells(members, ratio, total)
    links = (
        cells.join(texts, F.col("node") == F.col("doc"))
        .select("cell", "doc", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda x: _multiply(x, words, ratio), "a long, b long")
    )
    groups = components(links)
    found = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "one", "two", F.coalesce("component", "first").alias("group")
    )
    return sets.join(found, ["one", "two"], "left").select(
        F.when(F.col("doc") > -(2**63), F.col("doc")).alias(doc_id),
        F.col("size").alias("n_shingles"),
        F.coalesce("group", "doc").alias("component_id"),
    )
