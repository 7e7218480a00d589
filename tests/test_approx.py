"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest

from linetally.plans import approx, counts, running


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = counts.agg_word_totals(spark, data_dir).count()
    est = approx.approx_distinct_words(spark, data_dir).collect()[0]["estimate"]
    assert abs(est - exact) <= 0.02 * exact
    per = {r.channel: r.estimate for r in approx.approx_distinct_words_per_channel(spark, data_dir).collect()}
    truth = {r.channel: r.distinct_words for r in counts.distinct_words_per_channel(spark, data_dir).collect()}
    assert per.keys() == truth.keys()
    for ch, n in truth.items():
        assert abs(per[ch] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = {r.word_key: r.total for r in counts.agg_word_totals(spark, data_dir).collect()}
    n = sum(totals.values())
    got = {r.word_key: r.share for r in approx.approx_heavy_hitters(spark, data_dir).collect()}
    for key, total in totals.items():
        share = total / n
        if share >= 0.011:
            assert key in got
        if share < 0.009:
            assert key not in got
    for key, share in got.items():
        assert abs(share - totals[key] / n) <= 0.001


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_length_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes: dict[str, list[int]] = {}
    lines = running.feed_lines(spark, data_dir).filter("line IS NOT NULL")
    for r in running.line_token_counts(lines).select("channel", "tokens").collect():
        sizes.setdefault(r.channel, []).append(r.tokens)
    got = {r.channel: r for r in approx.approx_line_length_quantiles(spark, data_dir).collect()}
    assert got.keys() == sizes.keys()
    for ch, values in sizes.items():
        values.sort()
        k = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[ch][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * k) for r in ranks) <= 0.01 * k + 1
