"""Approximate jobs stay inside their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from gamecat.plans import catalogue, common, text, titles


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_titles_estimate(spark, data_dir):
    exact = titles.count_distinct_titles(spark, data_dir).first().n_titles
    est = titles.approx_distinct_titles(spark, data_dir).first().n_titles_est
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_words_estimate(spark, data_dir):
    exact = text.content_word_frequencies(spark, data_dir).count()
    est = text.approx_distinct_content_words(spark, data_dir).first().n_words_est
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_estimate(spark, data_dir):
    freq = {r.word: r.n_occurrences for r in text.content_word_frequencies(spark, data_dir).collect()}
    total = sum(freq.values())
    got = text.approx_top_content_words(spark, data_dir).collect()
    assert len(got) <= 20 and len({r.word for r in got}) == len(got)
    for r in got:
        assert abs(r.est_occurrences - freq.get(r.word, 0)) <= 0.001 * total
    c20 = sorted(freq.values(), reverse=True)[19]
    must = {w for w, c in freq.items() if c > c20 + 0.002 * total}
    assert must <= {r.word for r in got}


def test_price_quartiles(spark, data_dir):
    valid = common.valid_listings(spark, data_dir).where(~F.isnan("priceinitial"))
    groups = {}
    for r in valid.select("metacritic", "priceinitial").collect():
        groups.setdefault(r.metacritic, []).append(r.priceinitial)
    got = {r.metacritic: r for r in catalogue.approx_price_quantiles_by_score(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for score, prices in groups.items():
        xs = sorted(prices)
        n = len(xs)
        assert got[score].n_prices == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.25, got[score].p25), (0.5, got[score].p50), (0.75, got[score].p75)):
            exact_pos = max(1, math.ceil(q * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - exact_pos) for p in positions) <= tol
