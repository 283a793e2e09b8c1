"""Catalogue totals at several levels at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.platforms import platform_label
from gamecat.plans.common import valid_listings
from gamecat.functions.dates import release_date


def catalogue_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, titles and mean price by critic score, platforms and release year, with all subtotals.

    ``by_score``, ``by_label`` and ``by_year`` say which attributes a row is for, so a listing without a release
    year can be told from a subtotal over all years. Listings are added up per title first, so each is expanded
    to the eight levels only once, however often its title was captured.
    """
    date, _ = release_date(F.col("releasedate"))
    rows = valid_listings(spark, data_dir).select(
        "metacritic", platform_label().alias("label"), F.year(date).alias("release_year"), F.struct("responsename").alias("title"), "priceinitial"
    )
    per_title = rows.groupBy("metacritic", "label", "release_year", "title").agg(F.count("*").alias("n"), F.sum("priceinitial").alias("price"))
    totals = per_title.cube("metacritic", "label", "release_year").agg(
        *((F.grouping(c) == 0).alias(by) for c, by in (("metacritic", "by_score"), ("label", "by_label"), ("release_year", "by_year"))),
        F.sum("n").alias("n_rows"),
        F.count_distinct("title").alias("n_titles"),
        (F.sum("price") / F.sum("n")).alias("avg_price"),
    )
    # Without any listing there is no grand total either.
    return totals.where("n_rows > 0").select(
        "by_score", "by_label", "by_year", "metacritic", "label", "release_year", "n_rows", "n_titles", "avg_price"
    )
