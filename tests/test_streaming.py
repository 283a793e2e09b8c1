"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gamecat.plans import catalogue, text, titles, updates
from gamecat.plans.common import load_stopword_set
from gamecat.sources import tables
from gamecat.streaming import jobs
from tests.compare import assert_same, spark_rows


def _land(spark, data_dir: str, table: str, landing: str, pieces: int, only: slice = slice(None)) -> None:
    """Write a table's rows into ``landing`` as ``pieces`` files split by row_no range."""
    raw = tables.raw_listings(spark, data_dir, table)
    bounds = raw.approxQuantile("row_no", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in list(range(pieces))[only]:
        lo, hi = edges[i], edges[i + 1]
        part = raw
        if lo is not None:
            part = part.where(F.col("row_no") > lo)
        if hi is not None:
            part = part.where(F.col("row_no") <= hi)
        part.coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gamecat-stream-")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_totals_survive_restart(spark, scratch, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(spark, data_dir, tables.LISTINGS, landing, 4, slice(0, 2))
    jobs.run_avg_price_by_score(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), state)
    _land(spark, data_dir, tables.LISTINGS, landing, 4, slice(2, 4))
    final = jobs.run_avg_price_by_score(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), state)
    assert_same(spark_rows(final), spark_rows(catalogue.price_totals_by_score(spark, data_dir)))


def test_keyword_totals_match_clean_descriptions(spark, scratch, sf0001):
    landing = f"{scratch}/landing"
    _land(spark, sf0001, tables.LISTINGS, landing, 3)
    final = jobs.run_keyword_doc_counts(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/s")
    expected = text.keyword_totals(text.clean_descriptions(spark, sf0001))
    assert_same(spark_rows(final), spark_rows(expected))


def test_top_ten_matches_batch(spark, scratch, sf0001):
    landing = f"{scratch}/landing"
    _land(spark, sf0001, tables.LISTINGS, landing, 5)
    final = jobs.run_top_recommended(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=2), f"{scratch}/s")
    assert_same(spark_rows(final), spark_rows(catalogue.most_recommended(spark, sf0001)))


def test_hourly_counts_include_late_rows(spark, scratch, sf0001):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(spark, sf0001, tables.LISTINGS, landing, 4, slice(0, 3))
    jobs.run_hourly_listing_counts(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), state)
    _land(spark, sf0001, tables.LISTINGS, landing, 4, slice(3, 4))
    final = jobs.run_hourly_listing_counts(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), state)
    raw = tables.raw_listings(spark, sf0001)
    from gamecat.operators.ingest import valid_rows

    expected = raw.groupBy(F.date_trunc("hour", "crawled_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid_rows()).alias("n_valid")
    )
    assert_same(spark_rows(final), spark_rows(expected))


def test_clean_sink_writes_each_row_once_across_restart(spark, scratch, sf0001):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    stop = load_stopword_set(spark, sf0001)
    _land(spark, sf0001, tables.LISTINGS, landing, 4, slice(0, 2))
    jobs.run_clean_descriptions_sink(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), stop, out)
    _land(spark, sf0001, tables.LISTINGS, landing, 4, slice(2, 4))
    final = jobs.run_clean_descriptions_sink(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), stop, out)
    expected = text.clean_descriptions(spark, sf0001).select("row_no", "cleaned")
    assert_same(spark_rows(final), spark_rows(expected))


def test_requirement_titles_match_batch(spark, scratch, sf0001):
    landing = f"{scratch}/landing"
    _land(spark, sf0001, tables.LISTINGS, landing, 4)
    final = jobs.run_requirement_titles(spark, jobs.listing_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/s")
    expected = titles.unique_titles_by_requirement(spark, sf0001).drop("rank")
    assert_same(spark_rows(final), spark_rows(expected))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_stream_equals_merge(spark, scratch, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    base_landing, upd_landing, state = f"{scratch}/base", f"{scratch}/upd", f"{scratch}/state"
    _land(spark, data_dir, tables.LISTINGS, base_landing, 3, slice(0, 2))
    _land(spark, data_dir, tables.LISTING_UPDATES, upd_landing, 2, slice(0, 1))

    def run():
        return jobs.run_latest_listing_per_title(
            spark,
            jobs.listing_stream(spark, base_landing, max_files_per_trigger=1),
            jobs.listing_stream(spark, upd_landing, max_files_per_trigger=1),
            state,
        )

    run()
    _land(spark, data_dir, tables.LISTINGS, base_landing, 3, slice(2, 3))
    _land(spark, data_dir, tables.LISTING_UPDATES, upd_landing, 2, slice(1, 2))
    final = run()
    expected = updates.merge_listing_update(spark, data_dir, store_dir=f"{scratch}/merge")
    assert_same(spark_rows(final), spark_rows(expected))


def test_stream_reads_table_stored_as_folder_and_continues(spark, scratch):
    """A table of several part files gives the batch result, and the same state folder goes on from there."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    _land(spark, data_dir, tables.LISTINGS, f"{scratch}/{tables.LISTINGS}.parquet", 3, slice(0, 2))
    jobs.stream_avg_price_by_score(spark, scratch, f"{scratch}/state")
    _land(spark, data_dir, tables.LISTINGS, f"{scratch}/{tables.LISTINGS}.parquet", 3, slice(2, 3))
    final = jobs.stream_avg_price_by_score(spark, scratch, f"{scratch}/state")
    expected = {x["metacritic"]: x["n_rows"] for x in catalogue.price_totals_by_score(spark, data_dir).collect()}
    assert {x["metacritic"]: x["n_rows"] for x in final.collect()} == expected
