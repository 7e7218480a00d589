"""Writes a corpus as files of token ids in document order, and reads them back.

The order is global: texts are dealt out by ranges of their ids, so each task writes one stretch of
the order. It writes chunks of whole documents, compressed by :mod:`linetally.llm.idcoder`, together
with the documents' ids and sizes. Where a document starts follows from the sizes of the chunks
before its own, so no task and no driver ever holds more than a chunk.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm import idcoder

#: Ids in a chunk; the last document of a chunk may go beyond.
CHUNK = 1 << 20
#: Words kept in memory before all but the latest are forgotten.
_KEPT = 400_000
#: Bytes of text whose words are looked up together; a longer text is looked up alone.
_SLICE = 1 << 20
_BLANK = r"\s\x0b\x1c-\x1f\x{85}\pZ"
_UNUSUAL = rf"[{_BLANK}][{_BLANK}]|^[{_BLANK}]|[{_BLANK}]$|\x00|<\||^$"
#: A comma or full stop that does not follow a letter or digit, or that another mark follows.
_ODD_STOP = rf"(?:^|[^\pL\pN])[,.]|[,.][^\pL\pN{_BLANK}]"


class WordCache:
    """Encodes with a byte-level BPE tokenizer, asking the library once for each word.

    Such a tokenizer parts text before every blank or line feed that stands alone between words, so
    the words' ids can be put together. It also parts words from a comma or full stop after them, so most
    words are learned only once. What does not follow a blank, such as these stops and the first word of a
    text, is marked by a zero character. Words not met before go to the library in one string for many
    texts; their ids come apart where a token begins with a blank. Texts with other blanks go there whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token[0] in "\u0120\u010a"]] = True  # blank, line feed
        self.words: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, missing: list[str]) -> None:
        marked = [word for word in missing if word[:1] == "\0"]
        self.words.update(zip(marked, self.whole([word[1:] for word in marked]), strict=True))
        words = [word for word in missing if word[:1] != "\0"]
        for a in range(0, len(words), 10_000):
            some = words[a : a + 10_000]
            found = self.whole(["".join([word if word[0] == "\n" else " " + word for word in some])])[0]
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(found, np.uint32)])).tolist()
            for word, start, end in zip(some, starts, [*starts[1:], len(found)], strict=True):
                self.words[word] = found[start:end]

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stops = pc.replace_substring(pc.replace_substring(texts, ",", " \0,"), ".", " \0.")
        texts = pc.if_else(pc.match_substring_regex(texts, _ODD_STOP), texts, stops)
        parts = pc.split_pattern(pc.binary_join_element_wise("\0", pc.replace_substring(texts, "\n", " \n"), ""), " ")
        words = parts.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.words.get, different))
        if missing := [word for word, ids in zip(different, found) if ids is None]:
            self._learn(missing)
            found = [self.words[word] if ids is None else ids for word, ids in zip(different, found)]
        if len(self.words) > _KEPT:
            self.words = dict(zip(different, found))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        used = words.indices.to_numpy()
        sizes, starts = lengths[used], (np.cumsum(lengths) - lengths)[used]
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places))
        last = np.cumsum(parts.value_lengths().to_numpy()) - 1
        return np.frombuffer(b"".join(found), np.uint32)[places], np.diff(ends[last], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        unusual = pc.match_substring_regex(texts, _UNUSUAL)
        ids, sizes = self._by_words(texts.filter(pc.invert(unusual)))
        apart = self.whole(texts.filter(unusual).to_pylist())
        if not apart:
            return ids, sizes
        usual, others = iter(np.split(ids, np.cumsum(sizes)[:-1])), iter(apart)
        every = [np.frombuffer(next(others), np.uint32) if odd else next(usual) for odd in unusual.to_pylist()]
        return np.concatenate(every), np.array([len(x) for x in every])


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of at most ``_SLICE`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
        yield slice(start, end)
        start = end


_caches: dict[str, WordCache] = {}


def _cache(definition: str) -> WordCache:
    if definition not in _caches:
        _caches.clear()
        _caches[definition] = WordCache(definition)
    return _caches[definition]


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, adds ``end_id`` and writes all ids to a new folder in ascending id order.

    Only the calling program reads ``tokenizer_file``, a byte-level BPE definition of the tokenizers
    library. A null text counts as empty, a null id comes first, and rows that repeat an id follow
    one another.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, number = _cache(definition), TaskContext.get().partitionId(), 0
        names, ids, sizes = pa.array([], pa.int64()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def chunk(docs: int) -> pa.RecordBatch:
            size = sizes[:docs]
            found = ids[: size.sum()]
            row = {"part": [part], "chunk": [number], "ids": [len(found)], "docs": [names[:docs]], "sizes": [size], "data": [idcoder.encode(found)]}
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            texts = batch.column(1).fill_null("")
            for some in _slices(texts):
                found, size = cache.encode(texts[some])
                ids = np.concatenate((ids, np.insert(found, np.cumsum(size), end_id)))
                names, sizes = pa.concat_arrays([names, batch.column(0)[some]]), np.concatenate((sizes, size + 1))
                while len(ids) >= CHUNK:
                    docs = int(np.searchsorted(np.cumsum(sizes), CHUNK)) + 1
                    yield chunk(docs)
                    names, ids, sizes, number = names[docs:], ids[sizes[:docs].sum() :], sizes[docs:], number + 1
        if len(names):
            yield chunk(len(names))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc")
    ordered.mapInArrow(encode, "part int, chunk int, ids long, docs array<long>, sizes array<long>, data binary").write.parquet(folder)


def read_ids(spark: SparkSession, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a folder of ids: id column, ``start`` in the whole order, and ``ids``."""
    chunks = spark.read.parquet(folder)
    parts = chunks.groupBy("part").agg(F.sum("ids").alias("all"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    own = F.sum("ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("ids")
    starts = chunks.select("part", "chunk", "ids").select("part", "chunk", own.alias("own")).join(before, "part")
    placed = chunks.join(starts.select("part", "chunk", (F.col("own") + F.col("before")).alias("start")), ["part", "chunk"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, sizes, data in zip(*(batch.column(i) for i in range(4))):
                ids = idcoder.decode(data.as_py())
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                for a in range(0, len(size), 1000):
                    some = slice(a, a + 1000)
                    first = ends[a] - size[a]
                    offsets = np.concatenate(([0], ends[some] - first))
                    values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[first : first + offsets[-1]].astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([docs.values[some], pa.array(start.as_py() + ends[some] - size[some]), values], names=["doc", "start", "ids"])

    found = placed.select("start", "docs", "sizes", "data").mapInArrow(decode, "doc long, start long, ids array<int>")
    return found.select(F.col("doc").alias(doc_id), "start", "ids")


def checksums(found: DataFrame, ids: str = "ids") -> DataFrame:
    """Replaces each array of ids by ``n_tokens`` and ``ids_crc32``, the CRC-32 of little-endian 32-bit integers."""
    rest = [c for c in found.columns if c not in (ids, "n_tokens", "ids_crc32")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = column.value_lengths().fill_null(0).to_numpy()
            numbers, ends = column.flatten().to_numpy().astype("<u4"), np.cumsum(sizes)
            sums = [zlib.crc32(numbers[end - size : end]) for end, size in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], names=["_row", "n_tokens", "ids_crc32"])

    rows = found.select(F.struct(*rest).alias("_row"), F.col(ids).alias("_ids"))
    out = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, n_tokens long, ids_crc32 long")
    return out.select("_row.*", "n_tokens", "ids_crc32")
