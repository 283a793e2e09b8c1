"""Every job with a plain-SQL statement of its result matches that SQL in DuckDB."""

from __future__ import annotations

import pytest

from gamecat.plans import catalogue, graph, history, phrases, quality, refresh, text, titles, updates
from gamecat.streaming import delisted
from gamecat.streaming import jobs as streams
from tests.compare import assert_same, duck, spark_rows, sql_rows

CASES = {
    "most_recommended": (catalogue.most_recommended, catalogue.MOST_RECOMMENDED_SQL),
    "most_recommended_on_platform": (catalogue.most_recommended_on_platform, catalogue.MOST_RECOMMENDED_MAC_SQL),
    "avg_score_on_platform": (catalogue.avg_score_on_platform, catalogue.AVG_SCORE_MAC_SQL),
    "avg_score_by_platform_request": (
        catalogue.avg_score_by_platform_request, catalogue.AVG_SCORE_BY_PLATFORM_REQUEST_SQL,
    ),
    "platform_filter_counts": (catalogue.platform_filter_counts, catalogue.PLATFORM_FILTER_COUNTS_SQL),
    "listings_per_platform_label": (catalogue.listings_per_platform_label, catalogue.LISTINGS_PER_PLATFORM_LABEL_SQL),
    "platform_label_score_summary": (
        catalogue.platform_label_score_summary, catalogue.PLATFORM_LABEL_SCORE_SUMMARY_SQL,
    ),
    "avg_price_by_score": (catalogue.avg_price_by_score, catalogue.AVG_PRICE_BY_SCORE_SQL),
    "price_totals_by_score": (catalogue.price_totals_by_score, catalogue.PRICE_TOTALS_BY_SCORE_SQL),
    "recommendation_ranking": (catalogue.recommendation_ranking, catalogue.RECOMMENDATION_RANKING_SQL),
    "top_recommended_per_score": (catalogue.top_recommended_per_score, catalogue.TOP_RECOMMENDED_PER_SCORE_SQL),
    "top_recommended_per_platform_label": (
        catalogue.top_recommended_per_platform_label, catalogue.TOP_RECOMMENDED_PER_PLATFORM_LABEL_SQL,
    ),
    "latest_listing_per_title": (titles.latest_listing_per_title, titles.LATEST_LISTING_PER_TITLE_SQL),
    "count_distinct_titles": (titles.count_distinct_titles, titles.COUNT_DISTINCT_TITLES_SQL),
    "title_listing_counts": (titles.title_listing_counts, titles.TITLE_LISTING_COUNTS_SQL),
    "listings_by_title": (titles.listings_by_title, titles.LISTINGS_BY_TITLE_SQL),
    "title_case_variants": (titles.title_case_variants, titles.TITLE_CASE_VARIANTS_SQL),
    "top_recommended_unique_titles": (titles.top_recommended_unique_titles, titles.TOP_RECOMMENDED_UNIQUE_TITLES_SQL),
    "unique_titles_by_requirement": (titles.unique_titles_by_requirement, titles.UNIQUE_TITLES_BY_REQUIREMENT_SQL),
    "requirement_titles_after_dedup": (
        titles.requirement_titles_after_dedup, titles.REQUIREMENT_TITLES_AFTER_DEDUP_SQL,
    ),
    "requirement_phrase_counts": (titles.requirement_phrase_counts, titles.REQUIREMENT_PHRASE_COUNTS_SQL),
    "repeated_listing_groups": (titles.repeated_listing_groups, titles.REPEATED_LISTING_GROUPS_SQL),
    "load_stopwords": (text.load_stopwords, text.LOAD_STOPWORDS_SQL),
    "description_tokens": (text.description_tokens, text.DESCRIPTION_TOKENS_SQL),
    "content_token_rows": (text.content_token_rows, text.CONTENT_TOKEN_ROWS_SQL),
    "description_token_stats": (text.description_token_stats, text.DESCRIPTION_TOKEN_STATS_SQL),
    "clean_descriptions": (text.clean_descriptions, text.CLEAN_DESCRIPTIONS_SQL),
    "keyword_doc_counts_by_score": (text.keyword_doc_counts_by_score, text.KEYWORD_DOC_COUNTS_BY_SCORE_SQL),
    "description_term_search": (text.description_term_search, text.DESCRIPTION_TERM_SEARCH_SQL),
    "tracked_term_doc_counts": (text.tracked_term_doc_counts, text.TRACKED_TERM_DOC_COUNTS_SQL),
    "tracked_term_doc_counts_by_platform_label": (
        text.tracked_term_doc_counts_by_platform_label, text.TRACKED_TERM_DOC_COUNTS_BY_PLATFORM_LABEL_SQL,
    ),
    "content_word_frequencies": (text.content_word_frequencies, text.CONTENT_WORD_FREQUENCIES_SQL),
    "top_content_words": (text.top_content_words, text.TOP_CONTENT_WORDS_SQL),
    "priced_description_stats": (text.priced_description_stats, text.PRICED_DESCRIPTION_STATS_SQL),
    "word_stats_by_price_threshold": (text.word_stats_by_price_threshold, text.WORD_STATS_BY_PRICE_THRESHOLD_SQL),
    "word_stats_by_platform_label": (text.word_stats_by_platform_label, text.WORD_STATS_BY_PLATFORM_LABEL_SQL),
    "quarantine_invalid_listings": (quality.quarantine_invalid_listings, quality.QUARANTINE_INVALID_LISTINGS_SQL),
    "daily_listing_counts": (quality.daily_listing_counts, quality.DAILY_LISTING_COUNTS_SQL),
    "late_listing_rows": (quality.late_listing_rows, quality.LATE_LISTING_ROWS_SQL),
    "merge_listing_update": (updates.merge_listing_update, updates.MERGE_LISTING_UPDATE_SQL),
    "listing_update_changes": (updates.listing_update_changes, updates.LISTING_UPDATE_CHANGES_SQL),
    "new_titles_in_update": (updates.new_titles_in_update, updates.NEW_TITLES_IN_UPDATE_SQL),
    "conversion_error_counts": (quality.conversion_error_counts, quality.CONVERSION_ERROR_COUNTS_SQL),
    "listing_id_components": (graph.listing_id_components, graph.LISTING_ID_COMPONENTS_SQL),
    "title_alias_components": (graph.title_alias_components, graph.TITLE_ALIAS_COMPONENTS_SQL),
    "stream_keyword_doc_counts": (streams.stream_keyword_doc_counts, streams.STREAM_KEYWORD_DOC_COUNTS_SQL),
    "stream_clean_descriptions_sink": (
        streams.stream_clean_descriptions_sink, streams.STREAM_CLEAN_DESCRIPTIONS_SINK_SQL,
    ),
    "stream_requirement_titles": (streams.stream_requirement_titles, streams.STREAM_REQUIREMENT_TITLES_SQL),
    "stream_hourly_listing_counts": (streams.stream_hourly_listing_counts, streams.STREAM_HOURLY_LISTING_COUNTS_SQL),
    "stream_avg_price_by_score": (streams.stream_avg_price_by_score, catalogue.PRICE_TOTALS_BY_SCORE_SQL),
    "listings_by_release_year": (catalogue.listings_by_release_year, catalogue.LISTINGS_BY_RELEASE_YEAR_SQL),
    "genre_score_summary": (catalogue.genre_score_summary, catalogue.GENRE_SCORE_SUMMARY_SQL),
    "update_price_before_capture": (history.update_price_before_capture, history.UPDATE_PRICE_BEFORE_CAPTURE_SQL),
    "description_set_phrases": (phrases.description_set_phrases, phrases.DESCRIPTION_SET_PHRASES_SQL),
    "ranked_description_search": (phrases.ranked_description_search, phrases.RANKED_DESCRIPTION_SEARCH_SQL),
    "catalogue_refresh": (refresh.catalogue_refresh, refresh.CATALOGUE_REFRESH_SQL),
    "stream_delisted_titles": (delisted.stream_delisted_titles, delisted.STREAM_DELISTED_TITLES_SQL),
    "stream_top_recommended": (streams.stream_top_recommended, catalogue.MOST_RECOMMENDED_SQL),
    "stream_latest_listing_per_title": (streams.stream_latest_listing_per_title, updates.MERGE_LISTING_UPDATE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, data_dir)), sql_rows(duck(data_dir), sql))
