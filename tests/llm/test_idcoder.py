"""Round trips of the id format, and its checksums."""

from __future__ import annotations

import numpy as np
import pytest

from linetally.llm import idcoder

RNG = np.random.default_rng(1)


@pytest.mark.parametrize(
    "ids",
    [
        np.zeros(0, int), np.array([65535]), np.zeros(5000, int), np.arange(65536), RNG.integers(0, 65536, 20_001),
        np.minimum(RNG.zipf(1.2, 30_000), 50_256), np.tile(RNG.integers(0, 50_257, 37), 400), np.full(4096, 65535),
    ],
)
def test_round_trip(ids):
    chunk = idcoder.encode(ids)
    assert (idcoder.decode(chunk) == ids).all()
    if len(ids) > 10_000 and len(np.unique(ids)) < 100:
        assert len(chunk) < len(ids) // 2


def test_common_ids_take_fewer_bits():
    seen = 200_000 // np.arange(2, 2_000)  # how often each id occurs; all have as many binary digits
    ids = RNG.permutation(np.repeat(40_000 + RNG.permutation(len(seen)), seen))
    chunk = idcoder.encode(ids)
    assert (idcoder.decode(chunk) == ids).all()
    assert 8 * len(chunk) < 1.05 * -(seen * np.log2(seen / seen.sum())).sum()


def test_damage_is_noticed():
    chunk = bytearray(idcoder.encode(RNG.integers(0, 50_257, 9_000)))
    chunk[len(chunk) // 2] ^= 1
    table = bytearray(idcoder.encode(np.arange(9_000)))
    table[200] ^= 1
    for bad in (bytes(table), bytes(chunk), bytes(chunk[:-2]), b"else" + bytes(chunk[4:])):
        with pytest.raises(ValueError):
            idcoder.decode(bad)


def test_ids_that_only_an_unlikely_guess_expects():
    # A walk that takes each step between two of eight ids once and ends where it began.
    walk = [x for a in range(8) for b in range(a, 8) for x in ((a,) if a == b else (a, b))]
    # The same walk over and over: the two ids before tell the next one, the last id alone never does. Then chance.
    blocks = [np.concatenate((np.resize(walk, idcoder.BLOCK - 60), RNG.integers(0, 8, 60))) for _ in range(400)]
    ids = np.concatenate(blocks)
    assert (idcoder.decode(idcoder.encode(ids)) == ids).all()
