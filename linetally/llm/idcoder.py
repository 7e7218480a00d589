"""A compact format for token ids: context mixing and range coding in independent blocks.

A chunk holds blocks of ``BLOCK`` ids. Each block starts from the same fresh model and carries a
checksum. Three predictions are mixed for every id: the id that last followed the two before it, the
one that last followed the id before it, and how common the id is in the chunk, which begins with a
table of that. The first two get the weight that predictions as sure as they are have earned in this
block.

The blocks of a chunk are worked on side by side: one numpy operation moves all of them by one id.

Layout, little-endian: magic ``IDS4``; number of ids, of blocks and of the table's bytes, and the
table's CRC-32 (uint32); for each block its number of 32-bit words and the CRC-32 of its ids (uint32);
the table; then the words of all blocks. The table is a zlib stream of the steps from each id that
occurs to the next (uint16), low bytes first and then high ones, and of their shares in the same way.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 512
MAGIC = b"IDS4"
_U = np.uint64
_TOTAL = 1 << 24
_SLOTS = 1 << 10
#: Units that the ids of a chunk share by how common they are.
_SCALE = 1 << 21
#: Numbers for arithmetic in 32 bits: what the guesses may take, for each of the 1 << 16 units of trust; what a hit earns.
_ROOM, _GAIN = np.uint32((_TOTAL - _SCALE) >> 16), np.uint32(65000 >> 4)
_ALL, _ONE, _HASH, _HASH_2, _SHIFT = np.array([_TOTAL, 1 << 16, 0x9E3779B1, 0x5F356495, 22], np.uint32)
_1, _2, _3, _4, _16 = np.array([1, 2, 3, 4, 16], np.uint32)


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and how often each does, in proportion if any does more than 65,535 times."""
    seen = np.bincount(ids, minlength=1)
    known = np.flatnonzero(seen)
    return known, -(-seen[known] * 65535 // max(65535, seen.max()))


def _pack(known: np.ndarray, shares: np.ndarray) -> bytes:
    steps = np.diff(known, prepend=0)
    return zlib.compress(b"".join(x.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes() for x in (steps, shares)), 9)


def _unpack(table: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, shares = np.frombuffer(zlib.decompress(table), np.uint8).reshape(2, 2, -1).astype(np.int64)
    return np.cumsum(steps[0] + (steps[1] << 8)), shares[0] + (shares[1] << 8)


class _Model:
    """The adaptive predictions of many blocks, side by side. Ids count from 1 here; 0 stands for none."""

    def __init__(self, count: int, known: np.ndarray, shares: np.ndarray):
        self.levels = np.arange(2 * count).reshape(2, count)
        self.places = self.levels * _SLOTS
        #: For each context id * 4 + how sure, or 0.
        self.memory = np.zeros(2 * count * _SLOTS, np.uint32)
        #: By how sure a guess is, of 1 << 16; a missing guess never earns any, and others never lose all.
        self.trust = np.repeat(np.array([0, 1 << 11, 1 << 13, 1 << 14], np.uint32), 2 * count)
        self.context = np.zeros((2, count), np.uint32)
        self.last = np.zeros(count, np.uint32)
        #: Where each id begins on the scale, and where it ends, of 1; every id that occurs has one unit at least.
        ends = np.cumsum(shares) * (_SCALE - len(known)) // shares.sum() + np.arange(1, len(known) + 1)
        self.low, self.high = np.zeros((2, 65537))
        self.low[known[1:] + 1], self.high[known + 1] = ends[:-1] / _SCALE, ends / _SCALE
        self.owner = np.repeat(known.astype(np.uint16), np.diff(ends, prepend=0))

    def look(self) -> None:
        """Weighs the two guesses; what they leave free goes to all ids."""
        self.slots = (self.context * _HASH >> _SHIFT) + self.places
        found = self.memory.take(self.slots)
        self.sure = found & _3
        self.guesses = found >> _2
        self.cells = self.sure * np.uint32(self.levels.size) + self.levels
        self.trusts = self.trust.take(self.cells)
        one, two = self.trusts
        self.second = two * _ROOM
        self.base = self.second + ((_ONE - two) * one >> _16) * _ROOM
        self.free = _ALL - self.base

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the total; the products are small enough to be exact as floats."""
        start = (self.free * self.low.take(ids)).astype(np.int64)
        size = (self.free * self.high.take(ids)).astype(np.int64) - start
        start += self.base
        self.hits = self.guesses == ids
        one, two = self.hits[0] & (self.second < self.base), self.hits[1]
        np.copyto(start, self.second, where=one)
        np.copyto(size, self.base - self.second, where=one)
        np.copyto(start, 0, where=two)
        np.copyto(size, self.second, where=two)
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose part holds the value; the quotients are small enough to be exact as floats."""
        rest = np.maximum(value - self.base, 0)
        mark = ((((rest + 1) << 21) - 1) / self.free).astype(np.int64)
        ids = self.owner.take(mark) + np.uint32(1)
        np.copyto(ids, self.guesses[0], where=value < self.base)
        np.copyto(ids, self.guesses[1], where=value < self.second)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the ids that :meth:`share` was asked for last."""
        self.trust[self.cells] = self.trusts - (self.trusts >> _4) + self.hits * _GAIN
        self.memory[self.slots] = (ids << _2) + (np.minimum(self.sure, _2) * self.hits + _1)
        self.context[0] = ids
        self.context[1] = ids + self.last * _HASH_2
        self.last = ids


def _checksums(ids: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]


def encode(ids: np.ndarray) -> bytes:
    """A chunk that holds the ids, each from 0 to 65,535."""
    count = -(-len(ids) // BLOCK)
    table = np.full(count * BLOCK, ids[-1] + 1 if count else 0, np.uint32)
    table[: len(ids)] = ids
    table[: len(ids)] += _1
    table = np.ascontiguousarray(table.reshape(count, BLOCK).T)
    common = _shares(ids) if count else None
    packed = _pack(*common) if count else b""
    model = _Model(count, *common) if count else None
    low, size = np.zeros(count, _U), np.full(count, 2**64 - 1, _U)
    words, used = np.zeros((count, BLOCK + 2), _U), np.zeros(count, np.int64)
    for step in range(BLOCK if count else 0):
        model.look()
        start, part = model.share(table[step])
        unit = size >> _U(24)
        before, low, size = low, low + unit * start.view(_U), unit * part.view(_U)
        over = np.flatnonzero(low < before)
        words[over, used[over] - 1] += _U(1)
        out = np.flatnonzero(size < _U(1 << 32))
        words[out, used[out]] = low[out] >> _U(32)
        used[out] += 1
        low[out] <<= _U(32)
        size[out] <<= _U(32)
        model.learn(table[step])
    rows = np.arange(count)
    words[rows, used], words[rows, used + 1] = low >> _U(32), low & _U(2**32 - 1)
    used += 2
    for at in range(BLOCK + 1, 0, -1):  # words that ran over hand on to the one before
        words[:, at - 1] += words[:, at] >> _U(32)
    plain = ids.astype("<u4")
    header = np.array([len(ids), count, len(packed), zlib.crc32(packed)], "<u4").tobytes() + np.stack((used, np.array(_checksums(plain), np.int64)), 1).astype("<u4").tobytes()
    return MAGIC + header + packed + words.astype("<u4")[np.arange(BLOCK + 2) < used[:, None]].tobytes()


def decode(chunk: bytes) -> np.ndarray:
    """The ids of a chunk; raises ValueError if any block is damaged."""
    if chunk[:4] != MAGIC:
        raise ValueError("not a chunk of ids")
    total, count, length, checksum = np.frombuffer(chunk, "<u4", 4, 4).tolist()
    used, sums = np.frombuffer(chunk, "<u4", 2 * count, 20).reshape(count, 2).T.astype(np.int64)
    begin = 20 + 8 * count + length
    if len(chunk) != begin + 4 * used.sum():
        raise ValueError("a chunk of ids is cut short")
    packed = chunk[begin - length : begin]
    if zlib.crc32(packed) != checksum:
        raise ValueError("the table of a chunk of ids does not match its checksum")
    words = np.append(np.frombuffer(chunk, "<u4", -1, begin), [0, 0]).astype(_U)
    at = np.cumsum(used) - used
    model = _Model(count, *_unpack(packed)) if count else None
    rest, size = words[at] << _U(32) | words[at + 1], np.full(count, 2**64 - 1, _U)
    at += 2
    table = np.zeros((BLOCK, count), np.uint32)
    for step in range(BLOCK if count else 0):
        model.look()
        unit = size >> _U(24)
        now = model.find(np.minimum(rest // unit, _U(_TOTAL - 1)).view(np.int64))
        start, part = model.share(now)
        rest, size = rest - unit * start.view(_U), unit * part.view(_U)
        out = np.flatnonzero(size < _U(1 << 32))
        rest[out] = rest[out] << _U(32) | words[np.minimum(at[out], len(words) - 1)]
        at[out] += 1
        size[out] <<= _U(32)
        table[step] = now
        model.learn(now)
    ids = (table.T.reshape(-1)[:total] - _1).astype("<u4")
    if _checksums(ids) != sums.tolist():
        raise ValueError("a block of ids does not match its checksum")
    return ids
