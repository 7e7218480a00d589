"""Numpy views of Arrow text columns, shared by the operators that read whole texts as bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20240229)
#: One random 64-bit value for each byte, and odd multipliers that join two identifiers.
BYTE_IDS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIERS = _RANDOM.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(4) + np.uint64(3)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its texts; a null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mixed(ids: np.ndarray) -> np.ndarray:
    """The 64-bit values with their high bits carried into the low ones and back."""
    ids = ids ^ (ids >> np.uint64(29))
    ids = ids * MULTIPLIERS[14]
    return ids ^ (ids >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


_STEP = int(MULTIPLIERS[15])
_BACK = pow(_STEP, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_BYTES = BYTE_IDS.copy()
_WORD_BYTES[65:91] = _WORD_BYTES[97:123]  # A-Z count as a-z
_WORD_BYTES[_SPACE] = 0
_SLICE = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_STEP, _SLICE), _powers(_BACK, _SLICE)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word of the texts begins; ASCII blanks, and the ends of texts, part words."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = word[begins]
    return np.flatnonzero(first)


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit identifier for each word, A-Z read as a-z, and the offsets of the texts' words."""
    starts = word_starts(data, offsets)
    ids = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(starts, begin + _SLICE, side="right")) - 1)
        end = starts[upto] if upto < len(starts) else len(data)
        if upto == len(starts) - 1 and len(data) - begin <= _SLICE:
            upto, end = len(starts), len(data)
        power, inverse = _POWERS, _INVERSES
        if end - begin > _SLICE:  # one word longer than a slice
            power, inverse = _powers(_STEP, end - begin), _powers(_BACK, 1)
        sums = np.add.reduceat(_WORD_BYTES[data[begin:end]] * power[: end - begin], starts[done:upto] - begin)
        ids[done:upto] = mixed(sums * inverse[starts[done:upto] - begin])
        done = upto
    return ids, np.searchsorted(starts, offsets)


def runs_of_words(ids: np.ndarray, words: int) -> np.ndarray:
    """Identifiers of the runs of ``words`` words that start at each word."""
    run = ids.copy()
    for k in range(1, words):
        run = mixed(run[:-1] * MULTIPLIERS[k]) + ids[k:] if len(run) > 1 else run[:0]
    return run


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text, the sorted identifiers of its distinct runs of ``words`` words.

    A text of fewer words is one run as a whole; a text without words has an empty set.
    """
    ids, at = word_ids(data, offsets)
    run = runs_of_words(ids, words)
    out = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= words:
            own = np.sort(run[begin : end - words + 1])
            new = np.empty(len(own), bool)
            new[0] = True
            np.not_equal(own[1:], own[:-1], out=new[1:])
            out.append(own if new.all() else own[new])
        elif end > begin:
            whole = end - begin
            for value in ids[begin:end].tolist():
                whole = hash((whole, value))
            out.append(np.array([whole % 2**64], np.uint64))
        else:
            out.append(run[:0])
    return out


_MARKS = np.isin(np.arange(256), list(b".,;:!?'\"-()[]{}*_"))


def without_marks(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII punctuation as blanks, so that words match with or without it."""
    return np.where(_MARKS[data], np.uint8(32), data)


def slices(offsets: np.ndarray, limit: int = _SLICE) -> list[tuple[int, int]]:
    """Ranges of whole texts that hold up to ``limit`` bytes each, or one longer text."""
    out, begin = [], 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1)
        out.append((begin, end))
        begin = end
    return out
