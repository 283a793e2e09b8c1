"""Estimates within their stated error, totals at all levels, and phrases found as whole words."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from gamecat.functions.platforms import platform_label
from gamecat.operators.phrases import find_phrases
from gamecat.plans import levels, phrases, summaries
from gamecat.plans.common import valid_listings
from gamecat.functions.dates import release_date
from tests.builders import land, listing
from tests.compare import assert_same, duck, spark_rows


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_rolling_titles_from_stored_summaries(spark, data_dir, tmp_path):
    exact = dict(duck(data_dir).execute(summaries.ROLLING_DISTINCT_TITLES_SQL).fetchall())
    path = str(tmp_path / "summaries")
    found = {r.day: r.n_titles_est for r in summaries.rolling_distinct_titles(spark, data_dir, summary_dir=path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - n) <= 0.05 * n for day, n in exact.items())
    # Any other selection is answered by the same table.
    of_mac = summaries.distinct_titles(spark.read.parquet(path).where("label like '%Mac%'"), "metacritic")
    valid = valid_listings(spark, data_dir).where("platformmac").groupBy("metacritic").agg(F.count_distinct(F.struct("responsename")).alias("n"))
    true = {r.metacritic: r.n for r in valid.collect()}
    assert {r.metacritic: abs(r.n_titles_est - true[r.metacritic]) <= 0.05 * true[r.metacritic] for r in of_mac.collect()} == dict.fromkeys(true, True)


def test_standing_among_existing_listings(spark, data_dir):
    exact = {r[0]: r[2] for r in duck(data_dir).execute(summaries.UPDATE_RECOMMENDATION_STANDING_SQL).fetchall()}
    found = summaries.update_recommendation_standing(spark, data_dir).collect()
    assert {r.row_no for r in found} == exact.keys()
    assert all(abs(r.share_below - exact[r.row_no]) <= 0.005 for r in found)
    shares = [r.share_below for r in sorted(found, key=lambda r: r.recommendationcount)]
    assert shares == sorted(shares)


def test_standing_without_existing_listings(spark):
    found = summaries.update_recommendation_standing(spark, land(spark, [], update_rows=[listing(1)])).collect()
    assert [tuple(r) for r in found] == [(1, 0, None)]


def test_all_levels_equal_separate_totals(spark, data_dir):
    rows = valid_listings(spark, data_dir).withColumns(
        {"label": platform_label(), "release_year": F.year(release_date(F.col("releasedate"))[0]), "title": F.struct("responsename")}
    )
    found = levels.catalogue_totals_by_level(spark, data_dir)
    for level in range(8):
        own = {c: bool(level >> i & 1) for i, c in enumerate(("metacritic", "label", "release_year"))}
        cols = [c for c, used in own.items() if used]
        totals = rows.groupBy(*cols).agg(F.count("*").alias("n"), F.count_distinct("title").alias("t"), F.avg("priceinitial").alias("p"))
        by_score, by_label, by_year = own.values()
        part = found.where((F.col("by_score") == by_score) & (F.col("by_label") == by_label) & (F.col("by_year") == by_year))
        assert_same(spark_rows(part.select(*cols, "n_rows", "n_titles", "avg_price")), spark_rows(totals))
    assert levels.catalogue_totals_by_level(spark, land(spark, [])).count() == 0


def holds(text: str, phrase: str) -> int:
    edge = r"[\p{L}\p{Nd}]"
    return len(regex.findall(rf"(?<!{edge}){regex.escape(phrase)}(?!{edge})", text.lower(), overlapped=True))


def test_phrases_are_found_as_whole_words(spark):
    draw = random.Random(6)
    parts = ["half", "life", "Half", "2", "é", "-", "!", " ", " ", " ", "\\E", "$", "x"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(300)] + [None, "life half life half life"]
    wanted = {"".join(draw.choices(parts, k=draw.randint(1, 5))).lower() for _ in range(300)} | {"life half life", "! !", "never here"}
    wanted = {p for p in wanted if p.strip(" ")}
    found = find_phrases(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), spark.createDataFrame([(p,) for p in wanted], "phrase string"))
    expected = {(i, p, holds(text, p)) for i, text in enumerate(texts) if text for p in wanted}
    assert {tuple(r) for r in found.collect()} == {x for x in expected if x[2]}


def test_title_mentions(spark):
    rows = [
        listing(1, responsename="Half Life", detaileddescrip="Like half life 2: HALF LIFE."),
        listing(2, responsename=" half life 2 ", detaileddescrip="behalf life"),
        listing(3, responsename="Half Life 2: Episode One", detaileddescrip=None),
        listing(4, responsename=None, detaileddescrip="Doom, half life"),
        listing(5, responsename="Doom", detaileddescrip="doom"),
    ]
    found = {tuple(r) for r in phrases.title_mentions(spark, land(spark, rows)).collect()}
    assert found == {
        (1, "description", "half life 2", 1),
        (2, "title", "half life", 1),
        (3, "title", "half life", 1),
        (3, "title", "half life 2", 1),
        (4, "description", "half life", 1),
    }


def test_set_phrases_come_first(spark):
    """A planted phrase is found; two frequent words that meet by chance are not."""
    draw = random.Random(1)
    words = [f"w{i}" for i in range(50)] + ["big"] * 20 + ["new"] * 20
    texts = [" ".join(draw.choices(words, k=30)) + (" Open  World" if i % 4 == 0 else "") for i in range(120)]
    rows = [listing(i + 1, responsename=f"t{i}", detaileddescrip=text) for i, text in enumerate(texts)]
    found = phrases.description_set_phrases(spark, land(spark, rows)).collect()
    best = max(found, key=lambda r: r.score)
    assert (best.first_word, best.second_word, best.n_pairs) == ("open", "world", 30)
    assert not {("big", "new"), ("new", "big")} & {(r.first_word, r.second_word) for r in found}
    assert max(Counter((r.first_word, r.second_word) for r in found).values()) == 1


def test_long_texts_are_split_into_words_once(spark):
    """Splitting the text again for each of its words would take minutes."""
    text = " ".join(f"word{i}" for i in range(60_000)) + " Iron Tides"
    began = time.monotonic()
    found = find_phrases(spark.createDataFrame([(1, text)], "id long, text string"), spark.createDataFrame([("iron tides",)], "phrase string"))
    assert [tuple(r) for r in found.collect()] == [(1, "iron tides", 1)]
    assert time.monotonic() - began < 60
