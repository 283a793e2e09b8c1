"""Title jobs stay exact when one title holds a third of all rows (and null titles repeat)."""

from __future__ import annotations

import random

import pytest

from gamecat.plans import titles
from tests.builders import land, listing


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for n in range(1, 1501):
        pick = rng.random()
        title = "Hot Title" if pick < 1 / 3 else (None if pick < 0.4 else f"Title {rng.randrange(200)}")
        recs = rng.randrange(0, 1000)
        rows.append(listing(n, responsename=title, recommendationcount=str(recs)))
        expected.setdefault(title, []).append((n, recs))
    return land(spark, rows), expected


def test_latest_row_per_title(spark, skewed):
    folder, expected = skewed
    got = {r.title: r.row_no for r in titles.latest_listing_per_title(spark, folder).collect()}
    assert got == {t: max(n for n, _ in rs) for t, rs in expected.items()}


def test_listing_counts_and_lists(spark, skewed):
    folder, expected = skewed
    counts = {r.title: (r.n_rows, r.max_recs, r.first_row_no, r.last_row_no)
              for r in titles.title_listing_counts(spark, folder).collect()}
    assert counts == {
        t: (len(rs), max(c for _, c in rs), min(n for n, _ in rs), max(n for n, _ in rs)) for t, rs in expected.items()
    }
    lists = {r.title: r.row_nos for r in titles.listings_by_title(spark, folder).collect()}
    assert lists == {t: sorted(n for n, _ in rs) for t, rs in expected.items()}
    assert len(lists["Hot Title"]) > 400


def test_top_unique_titles(spark, skewed):
    folder, expected = skewed
    latest = sorted(((max(rs)[1], max(rs)[0], t) for t, rs in expected.items()), key=lambda x: (-x[0], -x[1]))
    got = [(r.recommendationcount, r.row_no, r.title)
           for r in titles.top_recommended_unique_titles(spark, folder).orderBy("rank").collect()]
    assert got == latest[:10]
