"""Plan shape: built-in expressions only, top-k without a full sort, text not shuffled."""

from __future__ import annotations

import pytest

from gamecat.plans import catalogue, text, titles


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalogue.most_recommended, catalogue.avg_price_by_score, text.clean_descriptions, text.priced_description_stats,
     titles.latest_listing_per_title, text.content_word_frequencies],
)
def test_no_python_in_plan(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_top_k_has_no_full_sort(spark, sf001):
    p = plan(catalogue.most_recommended(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_clean_descriptions_do_not_shuffle_text(spark, sf001):
    exchanges = [ln for ln in plan(text.clean_descriptions(spark, sf001)).splitlines() if "Exchange" in ln]
    # A one-split input is only spread round-robin over the cores before tokenising.
    assert all("RoundRobinPartitioning" in ln for ln in exchanges)


def test_many_split_input_is_not_repartitioned(spark, sf001):
    import tempfile

    from tests.builders import TEST_STOPWORDS

    folder = tempfile.mkdtemp(prefix="gamecat-split-")
    spark.read.parquet(f"{sf001}/game_features.parquet").repartition(16).write.parquet(f"{folder}/game_features.parquet")
    spark.createDataFrame([(w,) for w in TEST_STOPWORDS], "line string").write.parquet(f"{folder}/stopword_lines.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert "Exchange" not in plan(text.clean_descriptions(spark, folder))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = catalogue.avg_score_on_platform(spark, sf001)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "detaileddescrip" not in p
    assert "PushedFilters" in p


def test_dedup_limits_each_title_before_the_shuffle(spark, sf001):
    p = plan(titles.latest_listing_per_title(spark, sf001))
    assert "WindowGroupLimit" in p
