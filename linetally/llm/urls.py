"""Judges urls by rules, and stores the outcome as a cascade of Bloom filters.

The first filter holds the listed keys. Some unlisted keys of the corpus pass it by accident; a
second filter holds just those, a third the listed keys that pass the second, and so on until no key
is wrong. Since the cascade was built over every key that occurs, its answers for them are exact, and
judging the corpus takes no join.

Keys are dealt out to shards by a hash. Each shard's cascade is built in one task from a limited
number of keys, and all cascades together are held by the tasks that judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import MULTIPLIERS, mixed

#: Keys per shard on average, and bytes of filters that a task holds at most; more take further passes.
SHARD_KEYS, MAX_FILTER_BYTES = 200_000, 128 << 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule ``example.org/news/`` fits that host and its subdomains where the path starts with ``/news/``.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def _places(one: np.ndarray, two: np.ndarray, level: int, hashes: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    salt = MULTIPLIERS[level % 16] + np.uint64(level)
    first, step = mixed(one * salt), mixed(two * salt) | np.uint64(1)
    for k in range(hashes):
        yield ((first + np.uint64(k) * step) >> np.uint64(8)) % np.asarray(bits, np.uint64)


def _passes(filters: np.ndarray, one: np.ndarray, two: np.ndarray, level: int, hashes: int) -> np.ndarray:
    good = np.ones(len(one), bool)
    for place in _places(one, two, level, hashes, len(filters)):
        good &= filters[place]
    return good


def build(one: np.ndarray, two: np.ndarray, listed: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Levels of (hash functions, bits) that tell listed keys from the others without error."""
    inside, outside = (one[listed], two[listed]), (one[~listed], two[~listed])
    levels: list[tuple[int, np.ndarray]] = []
    while len(inside[0]):
        if len(levels) == 64:
            raise ValueError("a listed key and another one have the same hashes")
        hashes = 1
        if not levels:  # the first filter is the sparser, the more keys are to be kept out
            hashes = int(np.clip(np.ceil(np.log2((len(outside[0]) + 1) / len(inside[0]))), 1, 12))
        filters = np.zeros(max(64, int(1.44 * hashes * len(inside[0])) + 1), bool)
        for place in _places(*inside, len(levels), hashes, len(filters)):
            filters[place] = True
        wrong = _passes(filters, *outside, len(levels), hashes)
        levels.append((hashes, filters))
        inside, outside = (outside[0][wrong], outside[1][wrong]), inside
    return levels


class Cascades:
    """The cascades of all shards, answered for many keys at once."""

    def __init__(self, shards: int, rows: list[tuple[int, int, int, int, bytes]]):
        self.shards = shards
        depth = 1 + max((row[1] for row in rows), default=-1)
        self.start, self.size, self.hashes = (np.zeros((depth + 1, shards), np.int64) for _ in range(3))
        self.levels = np.zeros(shards, np.int64)
        at, parts = 0, []
        for shard, level, hashes, size, data in rows:
            self.start[level, shard], self.size[level, shard], self.hashes[level, shard] = at, size, hashes
            self.levels[shard] = max(self.levels[shard], level + 1)
            parts.append(data)
            at += 8 * len(data)
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        shard = (one % np.uint64(self.shards)).astype(np.int64)
        passed = np.zeros(len(one), np.int64)
        left = np.flatnonzero(self.levels[shard] > 0)
        for level in range(len(self.start) - 1):
            own = shard[left]
            good = np.ones(len(left), bool)
            hashes = self.hashes[level, own]
            for k, place in enumerate(_places(one[left], two[left], level, int(hashes.max(initial=0)), np.maximum(self.size[level, own], 1))):
                bit = self.start[level, own] + place.astype(np.int64)
                good &= ((self.data[bit >> 3] >> (7 - (bit & 7))) & 1).astype(bool) | (k >= hashes)
            left = left[good]
            passed[left] += 1
            left = left[self.levels[shard[left]] > level + 1]
        return passed % 2 == 1


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit("second"))


def judge(urls: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each url.

    The addresses that a rule blocks make up the list, and every verdict is read from its cascade:
    block for listed addresses, allow for all others, with or without a rule. Null urls, and those
    without ``://``, have an empty host and path. Columns with those names are replaced.
    """
    host, path = split_url(F.coalesce(F.col(url), F.lit("")))
    split = urls.select(*(c for c in urls.columns if c not in ("host", "path", "rule", "verdict")), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    one, two = _hashes(F.concat_ws("/", "host", "path"))
    ruled = split.withColumns({"rule": rule, "_one": one, "_two": two})

    keys = ruled.select("_one", "_two", F.coalesce(verdict == "block", F.lit(False)).alias("listed")).distinct()
    shards = 1 + keys.count() // SHARD_KEYS

    def cascade(table: pa.Table) -> pa.Table:
        one, two = (table.column(i).to_numpy().view(np.uint64) for i in range(2))
        levels = build(one, two, table.column(2).to_numpy(zero_copy_only=False))
        rows = [[int(one[0] % np.uint64(shards)), i, h, len(bits), np.packbits(bits).tobytes()] for i, (h, bits) in enumerate(levels)]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=["shard", "level", "hashes", "size", "data"])

    def shard(column: str) -> Column:  # the unsigned remainder
        return F.pmod(F.pmod(F.shiftrightunsigned(column, 1), F.lit(shards)) * 2 + F.col(column).bitwiseAND(F.lit(1)), F.lit(shards))

    filters = keys.groupBy(shard("_one").alias("own")).applyInArrow(cascade, "shard int, level int, hashes int, size long, data binary").persist()
    passes = 1 + (filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // MAX_FILTER_BYTES
    found = None
    for turn in range(passes):
        own = Cascades(shards, [tuple(row) for row in filters.where(F.col("shard") % passes == turn).collect()])

        def look(batches: Iterator[pa.RecordBatch], own: Cascades = own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                listed = own.holds(*(batch.column(i).to_numpy().view(np.uint64) for i in (1, 2)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(listed, "block", "allow"))], names=["_row", "verdict"])

        part = ruled if passes == 1 else ruled.where(shard("_one") % passes == turn)
        rows = part.select(F.struct(*(c for c in ruled.columns if c not in ("_one", "_two"))).alias("_row"), "_one", "_two")
        new = rows.mapInArrow(look, f"_row {rows.schema['_row'].dataType.simpleString()}, verdict string")
        found = new if found is None else found.union(new)
    filters.unpersist()
    return found.select("_row.*", "verdict")
