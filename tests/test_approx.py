"""Approximate word statistics stay within their stated error bounds of
the exact ones."""

from __future__ import annotations

import os

import pytest

from immolytics.plans import text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {r.word: r.occurrences for r in text.corpus_word_frequencies(spark, path).collect()}
    total = sum(exact.values())
    approx = {r.word: r.occurrences for r in text.approx_corpus_word_frequencies(spark, path).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in approx
        if n < 0.0005 * total:
            assert word not in approx
    for word, n in approx.items():
        assert abs(n - exact[word]) <= 0.0001 * total


def test_heavy_hitters_with_small_summaries(spark, data_root):
    # A coarse error forces the summaries to drop counters, exercising the bound.
    path = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.occurrences for r in text.corpus_word_frequencies(spark, path).collect()}
    total = sum(exact.values())
    approx = {
        r.word: r.occurrences
        for r in text.approx_corpus_word_frequencies(spark, path, support=0.02, error=0.005).collect()
    }
    for word, n in exact.items():
        if n >= 0.02 * total:
            assert word in approx
        if n < 0.01 * total:
            assert word not in approx
    for word, n in approx.items():
        assert exact[word] - 0.005 * total <= n <= exact[word]


def test_distinct_words_within_five_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in text.state_word_frequencies(spark, path).collect():
        exact[r.state] = exact.get(r.state, 0) + 1
    approx = {r.state: r.distinctWords for r in text.approx_distinct_words_by_state(spark, path).collect()}
    assert set(approx) >= set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n
