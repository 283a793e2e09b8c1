"""Graph jobs against brute-force Python over the same tables."""

from __future__ import annotations

import os

import pytest

from gamecat.plans import common, graph, text
from gamecat.sources import tables
from tests.test_operators import jaccard, union_find_components


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_id_components(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pairs = [(r.queryid, r.responseid) for r in common.valid_listings(spark, data_dir).select("queryid", "responseid").collect()]
    nodes = {x for p in pairs for x in p}
    got = {r.id: r.component for r in graph.listing_id_components(spark, data_dir).collect()}
    assert got == union_find_components(nodes, pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_alias_components(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = tables.raw_listings(spark, data_dir).select("queryname", "responsename").collect()
    nodes = {x for r in rows for x in r if x is not None}
    edges = [(r.queryname, r.responsename) for r in rows if r.queryname is not None and r.responsename is not None]
    got = {r.name: r.component for r in graph.title_alias_components(spark, data_dir).collect()}
    assert got == union_find_components(nodes, edges)


def word_sets(spark, data_dir, table):
    """Word sets of at least ten content words by row number, in plain Python."""
    stop = set(r.word for r in text.load_stopwords(spark, data_dir).collect())
    sets = {}
    for r in common.valid_listings(spark, data_dir, table).select("row_no", "detaileddescrip").collect():
        d = r.detaileddescrip
        if d is None:
            continue
        toks = [""] if d == "" else ([] if d.rstrip(" ") == "" else d.rstrip(" ").split(" "))
        words = {t.lower() for t in toks if t != "" and t.lower() not in stop}
        if len(words) >= 10:
            sets[r.row_no] = words
    return sets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_pairs(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sets = {
        (source, row_no): words
        for source, table in (("base", tables.LISTINGS), ("revised", tables.LISTING_REVISIONS))
        for row_no, words in word_sets(spark, data_dir, table).items()
    }
    ids = sorted(sets)
    expected = {
        (*a, *b, round(jaccard(sets[a], sets[b]), 9))
        for i, a in enumerate(ids) for b in ids[i + 1:] if jaccard(sets[a], sets[b]) >= 0.9
    }
    got = [(*r[:4], round(r.similarity, 9)) for r in graph.near_duplicate_listing_pairs(spark, data_dir).collect()]
    assert expected and sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_clusters(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sets = word_sets(spark, data_dir, tables.LISTINGS)
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if jaccard(sets[a], sets[b]) >= 0.9]
    linked = {x for p in links for x in p}
    expected = {k: v for k, v in union_find_components(linked, links).items()}
    got = {r.row_no: r.cluster for r in graph.near_duplicate_description_clusters(spark, data_dir).collect()}
    assert got == expected
