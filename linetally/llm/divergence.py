"""Audits how far the word use of each source strays from the other sources of its language.

The counts form a sparse matrix of sources by terms, kept term by term: a row of the index is a term
with the sources that use it. A task takes a part of the terms and works through its sources one by
one (Gustavson's row order): each scatters its terms through the index into an accumulator with one
place for each peer, so no pair of postings is ever written. Terms that one or both sides lack have a
share as well, that of a count of zero. They are added for all peers at once, from how many terms of
each count a source has.

All arithmetic is in whole numbers. The driver and the tasks hold the list of sources, and each task a
square of them per language; the result itself has a row for each pair of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import ranges
from linetally.operators import top_k_per_group
from linetally.session import new_work_dir, shuffles_released

#: Bytes that end a term become blanks; A-Z become a-z.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Terms that a task counts, source by source, before it passes them on, and bytes of text split at once.
_KEPT, _SLICE = 300_000, 1 << 20

Sources = dict[str, dict[str, int]]


def _terms(text: bytes) -> Iterator[list[bytes]]:
    letters, start = text.translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + _SLICE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def _count_terms(sources: Sources):
    kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
        docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in uses.items():
                size, holding = len(own), docs[lang, source]
                columns = ([lang] * size, list(own), [sources[lang][source]] * size, list(own.values()), [holding[t] for t in own])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "term", "source", "uses", "docs"])
            uses.clear()
            docs.clear()

        kept = 0
        for batch in batches:
            for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].cast(pa.large_binary())):
                found: set[bytes] = set()
                own = uses[lang, source]
                kept -= len(own)
                for words in _terms(text.as_py()):
                    own.update(words)
                    found.update(words)
                docs[lang, source].update(found)
                kept += len(own)
                if kept >= _KEPT:
                    yield from counted()
                    kept = 0
        yield from counted()

    return run


def _index_terms(min_docs: int):
    """Joins the counts of each term, which arrive next to each other, and drops rare terms."""

    def joined(rows: pa.Table) -> pa.RecordBatch:
        new = np.ones(len(rows), bool)
        for name in ("lang", "term"):
            column = rows[name].combine_chunks()
            differs = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[1:] = differs if name == "lang" else new[1:] | differs
        starts = np.flatnonzero(new)
        kept = np.add.reduceat(rows["docs"].to_numpy(), starts) >= min_docs
        term = np.cumsum(new) - 1
        mine = np.flatnonzero(kept[term])
        source, uses = rows["source"].to_numpy()[mine].astype(np.int64), rows["uses"].to_numpy()[mine]
        order = np.lexsort((source, term[mine]))
        key = np.stack([term[mine], source])[:, order]
        first = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)])[: len(order)])
        uses = np.add.reduceat(uses[order], first) if len(first) else uses
        at = np.searchsorted(key[0][first], np.flatnonzero(kept))
        offsets = pa.array(np.append(at, len(first)), pa.int32())
        named = rows.select(["lang", "term"]).take(pa.array(starts[kept])).combine_chunks()
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, k)) for v, k in ((key[1][first], pa.int32()), (uses, pa.int64()))]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (named["lang"], named["term"].cast(pa.string()))]
        return pa.RecordBatch.from_arrays([*columns, *lists], names=["lang", "term", "sources", "uses"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            same = pc.and_(pc.equal(rows["term"], rows["term"][-1]), pc.equal(rows["lang"], rows["lang"][-1]))
            whole = len(rows) - pc.sum(same).as_py()  # the last term may go on in the next batch
            if whole:
                yield joined(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield joined(rest)

    return run


def _share(uses: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(10**9 * (uses + 1) / size), by long division, so that no product grows too large."""
    share, rest = np.divmod(np.asarray(uses, np.int64) + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def _gap(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


class _Sizes:
    """For each language, what its sources' uses are divided by, and the same for all of them together."""

    def __init__(self, sources: Sources, index: DataFrame):
        uses = index.select("lang", F.posexplode(F.arrays_zip("sources", "uses"))).groupBy("lang", "col.sources")
        self.of = {lang: np.zeros(len(names), np.int64) for lang, names in sources.items()}
        for lang, source, total in uses.agg(F.sum("col.uses")).collect():
            self.of[lang][source] = total
        self.all = {lang: int(sizes.sum()) for lang, sizes in self.of.items()}
        for lang, terms in index.groupBy("lang").count().collect():
            self.of[lang] += terms
            self.all[lang] += terms


def _gaps_to_peers(sizes: _Sizes):
    """Sums the gaps of all pairs of sources over a task's terms: rows (lang, source, gaps to each peer)."""

    def add(sums: np.ndarray, size: np.ndarray, source: np.ndarray, uses: np.ndarray, begins: np.ndarray) -> None:
        none = _share(np.zeros(len(size)), size)
        lengths = np.diff(np.append(begins, len(source)))
        term = np.repeat(np.arange(len(begins)), lengths)
        shares = _share(uses, size[source])
        by_count, terms = np.unique(np.stack([source, uses]), axis=1, return_counts=True)
        share_of_count = _share(by_count[1], size[by_count[0]])
        order = np.argsort(source, kind="stable")
        ends = np.searchsorted(source[order], np.arange(len(size) + 1))
        counts = np.searchsorted(by_count[0], np.arange(len(size) + 1))
        for own, row in enumerate(sums):
            both_none = _gap(none[own], none)
            row += len(begins) * both_none
            np.add.at(row, by_count[0], terms * (_gap(none[own], share_of_count) - both_none[by_count[0]]))
            mine = slice(counts[own], counts[own + 1])
            row += terms[mine] @ (_gap(share_of_count[mine, None], none) - both_none)
            mine = order[ends[own] : ends[own + 1]]
            size_of_list = lengths[term[mine]]
            met = ranges(begins[term[mine]], size_of_list)
            share, peer = np.repeat(shares[mine], size_of_list), source[met]
            both = _gap(share, shares[met]) - _gap(share, none[peer]) - _gap(none[own], shares[met]) + both_none[peer]
            np.add.at(row, peer, both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                part, size = batch.filter(pc.equal(batch["lang"], lang)), sizes.of[lang]
                lengths = part["uses"].value_lengths().to_numpy()
                source, uses = (part[name].flatten().to_numpy().astype(np.int64) for name in ("sources", "uses"))
                add(sums.setdefault(lang, np.zeros((len(size), len(size)), np.int64)), size, source, uses, np.cumsum(lengths) - lengths)
        for lang, square in sums.items():
            for own, row in enumerate(square):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "own": pa.array([own], pa.int32()), "gaps": pa.array([row])})

    return run


def _gaps_to_all(sizes: _Sizes):
    """Terms that a source uses more than its language does: rows (lang, source, term, gap)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))
                lengths = part["uses"].value_lengths().to_numpy()
                source, uses = (part[name].flatten().to_numpy().astype(np.int64) for name in ("sources", "uses"))
                term = np.repeat(np.arange(len(lengths)), lengths)
                overall = _share(np.add.reduceat(uses, np.cumsum(lengths) - lengths), sizes.all[lang])[term]
                own = _share(uses, sizes.of[lang][source])
                more = np.flatnonzero(own > overall)
                columns = [pa.array([lang] * len(more)), pa.array(source[more], pa.int32()), part["term"].take(pa.array(term[more])), pa.array(_gap(own, overall)[more])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "own", "item", "value"])

    return run


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares every source (columns ``lang``, ``source``) with each peer and with its whole language.

    Terms are runs of letters and of characters outside ASCII in ``text``; only A-Z lose their case. Terms
    in at least ``min_docs`` documents of a language count. With N uses of such terms, V of them, and c uses
    of a term, its share is 1 + floor(10**9 * (c + 1) / (N + V)), and the gap between two shares p and q is
    floor((p - q)**2 / q). Rows of part ``pair`` hold the summed gaps to another source of the language, and
    rows of part ``term`` the ``top_terms`` largest gaps of terms that the source uses more than its language
    does. Each part is ranked by falling value, ties by item.

    A null text, language or source counts as empty. Rows that are repeated count as often as they occur.
    A source without terms is compared all the same, and an only source has no pairs. No other columns are read.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sources: Sources = defaultdict(dict)
    for lang, source in sorted(map(tuple, rows.select("lang", "source").distinct().collect())):
        sources[lang][source] = len(sources[lang])
    sources = dict(sources)

    folder = new_work_dir(spark, "term-index")
    counted = rows.mapInArrow(_count_terms(sources), "lang string, term binary, source int, uses long, docs long")
    gathered = counted.repartition("lang", "term").sortWithinPartitions("term", "lang")
    with shuffles_released(spark):
        gathered.mapInArrow(_index_terms(min_docs), "lang string, term string, sources array<int>, uses array<long>").write.parquet(folder)
    index = spark.read.parquet(folder)
    sizes = _Sizes(sources, index)

    names = spark.createDataFrame([(lang, own, source) for lang, of in sources.items() for source, own in of.items()], "lang string, own int, source string")
    peers = names.select("lang", F.col("own").alias("peer"), F.col("source").alias("item"))
    gaps = index.mapInArrow(_gaps_to_peers(sizes), "lang string, own int, gaps array<long>")
    summed = gaps.select("lang", "own", F.posexplode("gaps").alias("peer", "gap")).groupBy("lang", "own", "peer").agg(F.sum("gap").alias("gap"))
    pairs = names.join(peers, "lang").where("own <> peer").join(summed, ["lang", "own", "peer"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("gap", F.lit(0)).alias("value"))

    over = index.mapInArrow(_gaps_to_all(sizes), "lang string, own int, item string, value long")
    order = [F.desc("value"), F.asc("item")]
    most = top_k_per_group(over, ["lang", "own"], order, top_terms).drop("rank").join(names, ["lang", "own"])
    both = pairs.unionByName(most.select("lang", "source", F.lit("term").alias("part"), "item", "value"))
    return top_k_per_group(both, ["lang", "source", "part"], order, 2**31 - 1)
