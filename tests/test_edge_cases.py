"""Exact results on a hand-built eight-row catalogue with ties, nulls and awkward text."""

from __future__ import annotations

import pytest

from gamecat.functions.platforms import platform_label
from gamecat.plans import catalogue, common, text, titles
from tests.builders import edge_rows, land, listing


@pytest.fixture(scope="module")
def edge_dir(spark):
    return land(spark, edge_rows())


def ids(df, col="row_no"):
    return [r[col] for r in df.collect()]


def test_ranking_breaks_ties_to_later_row(spark, edge_dir):
    got = catalogue.most_recommended(spark, edge_dir).orderBy("rank")
    assert ids(got) == [2, 6, 4, 1, 3, 5, 8, 7]
    assert [r["rank"] for r in got.collect()] == list(range(1, 9))


def test_platform_ranking_and_counts(spark, edge_dir):
    got = catalogue.most_recommended_on_platform(spark, edge_dir).orderBy("rank").collect()
    assert [r.row_no for r in got] == [6, 4, 1, 3, 8]
    assert {(r.n_valid, r.n_kept) for r in got} == {(8, 5)}


def test_mean_scores_count_zero_scores(spark, edge_dir):
    mac = catalogue.avg_score_on_platform(spark, edge_dir).first()
    win = catalogue.avg_score_on_platform(spark, edge_dir, pc=True, mac=False).first()
    assert (mac.n_rows, mac.score_sum, mac.avg_score) == (5, 370, 74.0)
    assert win.avg_score == 62.0


def test_no_rows_gives_zero_count_and_null_mean(spark):
    folder = land(spark, [listing(1, platformmac="False")])
    got = catalogue.avg_score_on_platform(spark, folder).first()
    assert (got.n_rows, got.score_sum, got.avg_score) == (0, None, None)


def test_both_grouped_means_agree(spark, edge_dir):
    expected = {0: 10.0, 60: 22.5, 80: 9.875, 90: 26.25}
    a = {r.metacritic: r.avg_price for r in catalogue.avg_price_by_score(spark, edge_dir).collect()}
    b = {r.metacritic: r.avg_price for r in catalogue.price_totals_by_score(spark, edge_dir).collect()}
    assert a == expected and b == expected


def test_platform_labels_in_row_order(spark, edge_dir):
    df = common.valid_listings(spark, edge_dir).orderBy("row_no").select(platform_label().alias("l"))
    assert [r.l for r in df.collect()] == ["WinMac", "Win", "WinMacLnx", "Mac", "", "WinMacLnx", "WinLnx", "MacLnx"]


def test_all_eight_requests(spark, edge_dir):
    got = {(r.pc, r.linux, r.mac): r.n_kept for r in catalogue.platform_filter_counts(spark, edge_dir).collect()}
    assert got[(False, False, False)] == 8
    assert got[(False, False, True)] == 5
    assert got[(True, True, True)] == 2
    assert len(got) == 8


def test_priced_statistics_use_two_denominators(spark, edge_dir):
    got = text.priced_description_stats(spark, edge_dir).first()
    assert (got.kept_rows, got.descriptions, got.mac_descriptions, got.mac_words) == (6, 5, 3, 5)
    assert got.words_per_description == 1.0
    assert got.words_per_mac_description == pytest.approx(5 / 3)


def test_latest_row_per_title_wins_and_null_is_a_title(spark, edge_dir):
    got = titles.unique_titles_by_requirement(spark, edge_dir).orderBy("rank")
    assert ids(got) == [2, 3, 5, 8]
    assert [r["rank"] for r in got.collect()] == [1, 2, 3, 4]


def test_clean_text_keeps_trailing_space_and_nulls(spark, edge_dir):
    got = {r.row_no: r for r in text.clean_descriptions(spark, edge_dir).collect()}
    assert [got[i].cleaned for i in range(1, 9)] == [
        "Story hero ", "co-op  CO-OP fun ", "story. history ", None, "", " big\nstory ", "", " ",
    ]
    assert [i for i in range(1, 9) if got[i].has_coop] == [2]
    assert [i for i in range(1, 9) if got[i].has_story] == [1]


def test_token_statistics(spark, edge_dir):
    got = {r.row_no: r for r in text.description_token_stats(spark, edge_dir).collect()}
    assert (got[2].n_tokens, got[2].n_stopwords, got[2].n_content, got[2].n_empty) == (4, 0, 4, 1)
    assert (got[4].n_tokens, got[4].n_content) == (None, None)
    assert (got[7].n_tokens, got[8].n_tokens, got[8].n_empty) == (0, 1, 1)
    assert (got[5].n_stopwords, got[5].n_content) == (2, 0)


def test_stopword_entries_are_not_normalised(spark):
    # Made-up list: an upper-case entry and one with a trailing space never match.
    folder = land(spark, [listing(1, detaileddescrip="And with the AND")], stopwords=["AND", "with ", "the", "the"])
    assert sorted(r.word for r in text.load_stopwords(spark, folder).collect()) == ["AND", "the", "with "]
    assert text.clean_descriptions(spark, folder).first().cleaned == "And with AND "


def test_term_counts_normalise_terms(spark, edge_dir):
    folder = land(spark, edge_rows(), terms=["Story ", " co-op", "story", None, "", "open world", "fun"])
    got = {r.term: r.n_docs for r in text.tracked_term_doc_counts(spark, folder).collect()}
    assert got == {"story": 1, "co-op": 1, "open world": 0, "fun": 1}


def test_invalid_numbers_are_left_out(spark):
    rows = [
        listing(1), listing(2, metacritic=" 7"), listing(3, recommendationcount="2147483648"),
        listing(4, metacritic="٣"), listing(5, priceinitial="NaN"), listing(6, pricefinal="1,99"),
        listing(7, priceinitial=" 4.99 "), listing(8, queryid=None), listing(9, dlccount="12.0"),
        listing(10, priceinitial="1e1"), listing(11, pricefinal="inf"),
    ]
    folder = land(spark, rows)
    assert sorted(ids(common.valid_listings(spark, folder))) == [1, 4, 5, 7, 10]
    from gamecat.plans import quality

    bad = {r.row_no: r.bad_fields for r in quality.quarantine_invalid_listings(spark, folder).collect()}
    assert bad == {
        2: ["metacritic"], 3: ["recommendationcount"], 6: ["pricefinal"], 8: ["queryid"], 9: ["dlccount"],
        11: ["pricefinal"],
    }


def test_strict_ingest_fails_on_unparsable_numbers(spark):
    from pyspark.errors import PySparkException

    from gamecat.operators.ingest import ingest
    from gamecat.sources import tables

    good = land(spark, [listing(1), listing(2)])
    assert ingest(tables.raw_listings(spark, good), on_invalid="fail").count() == 2
    bad = land(spark, [listing(1), listing(2, metacritic="N/A")])
    with pytest.raises(PySparkException, match="metacritic"):
        ingest(tables.raw_listings(spark, bad), on_invalid="fail").collect()
