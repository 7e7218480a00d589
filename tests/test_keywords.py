"""Channel keywords against a plain computation over all word counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from linetally.plans.counts import word_totals_by_channel
from linetally.plans.keywords import channel_keywords_job


def test_keywords_are_the_highest_ratios(spark, sf001):
    counts = {(r.channel, r.word_key): r.total for r in word_totals_by_channel(spark, sf001).collect() if r.word_key}
    words, sizes = Counter(), Counter()
    for (channel, word), n in counts.items():
        words[word] += n
        sizes[channel] += n
    everything, want = sum(sizes.values()), {}
    for (channel, word), a in counts.items():
        b, c = words[word] - a, sizes[channel]
        d = everything - c
        if a * d > b * c:
            x, y = c * (a + b) / (c + d), d * (a + b) / (c + d)
            score = 2 * (a * math.log(a / x) + (b * math.log(b / y) if b else 0))
            want.setdefault(channel, {})[word] = (a, b, score)
    got = {}
    for r in channel_keywords_job(spark, sf001).collect():
        got.setdefault(r.channel, []).append(r.score)
        a, b, score = want[r.channel][r.word_key]
        assert (r["count"], r.elsewhere) == (a, b) and r.score == pytest.approx(score)
    assert got.keys() == want.keys()
    for channel, scores in got.items():
        best = sorted((s for *_, s in want[channel].values()), reverse=True)[:20]
        assert sorted(scores, reverse=True) == pytest.approx(best)
