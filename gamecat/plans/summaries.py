"""Stored summaries of the catalogue that answer questions without its listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.platforms import platform_label
from gamecat.plans.common import VALID_LISTINGS_SQL, VALID_UPDATE_LISTINGS_SQL, valid_listings
from gamecat.session import work_dir
from gamecat.sources import tables

#: Distinct counts are kept in 2 ** 13 registers, for a standard error of about 1%; small counts are exact.
REGISTERS_LOG2 = 13
#: Items that a quantile sketch keeps at its finest level, for an error in rank of about 0.1%.
QUANTILE_ITEMS = 4_000
SHARES = 1_000


def title_summaries(valid: DataFrame) -> DataFrame:
    """Titles captured per day, critic score and platform combination, as mergeable sketches."""
    # A null title is one title, so it needs a value that no other title has. Sketches skip empty strings.
    title = F.coalesce(F.concat(F.lit("="), F.col("responsename")), F.lit("null"))
    groups = valid.groupBy(F.to_date("crawled_at").alias("day"), "metacritic", platform_label().alias("label"))
    return groups.agg(F.count("*").alias("n_rows"), F.hll_sketch_agg(title, REGISTERS_LOG2).alias("titles"))


def distinct_titles(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Estimated number of different titles in any selection of ``title_summaries``, for each group ``by``."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("n_titles_est"))


def rolling_distinct_titles(spark: SparkSession, data_dir: str, days: int = 28, summary_dir: str | None = None) -> DataFrame:
    """Estimated number of different titles captured in the ``days`` up to each day.

    Writes ``title_summaries`` to ``summary_dir`` (by default a new folder) and estimates from there.
    """
    path = summary_dir or work_dir(spark, "title-summaries")
    title_summaries(valid_listings(spark, data_dir)).write.parquet(path)
    summaries = spark.read.parquet(path)
    daily = summaries.groupBy("day").agg(F.hll_union_agg("titles").alias("titles"))
    counted_on = daily.withColumn("on", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    present = daily.select(F.col("day").alias("on"))
    return distinct_titles(counted_on.join(present, "on"), "on").withColumnRenamed("on", "day")


def recommendation_summary(valid: DataFrame) -> DataFrame:
    """One row with a quantile sketch of all recommendation counts; null for no rows."""
    return valid.agg(F.kll_sketch_agg_bigint(F.col("recommendationcount").cast("long"), QUANTILE_ITEMS).alias("counts"), F.count("*").alias("n_rows"))


def share_below(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """``rows`` with the estimated share of summarised listings that have fewer recommendations (``share_below``)."""
    # Counts that cut all listings into equal shares; a count's place among them is its standing.
    ranks = F.array(*(F.lit((i + 0.5) / SHARES) for i in range(SHARES)))
    cuts = summary.select(F.when(F.col("n_rows") > 0, F.kll_sketch_get_quantile_bigint("counts", ranks)).alias("cuts"))
    counts = rows.select("recommendationcount").distinct().join(F.broadcast(cuts))  # one row of cuts
    lower = F.size(F.filter("cuts", lambda cut: cut < F.col("recommendationcount"))) / F.lit(SHARES)
    shares = counts.select("recommendationcount", F.when(F.col("cuts").isNotNull(), lower).alias("share_below"))
    return rows.join(shares, "recommendationcount")


def update_recommendation_standing(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Where each newly delivered listing stands among the existing ones by recommendations.

    Writes ``recommendation_summary`` to ``summary_dir`` (by default a new folder) and estimates from there.
    """
    path = summary_dir or work_dir(spark, "recommendation-summary")
    recommendation_summary(valid_listings(spark, data_dir)).write.parquet(path)
    update = valid_listings(spark, data_dir, tables.LISTING_UPDATES).select("row_no", "recommendationcount")
    return share_below(update, spark.read.parquet(path)).select("row_no", "recommendationcount", "share_below")


# ---------------------------------------------------------------------------
# Exact results in SQL (DuckDB), to measure the estimates.
# ---------------------------------------------------------------------------
ROLLING_DISTINCT_TITLES_SQL = (
    f"WITH v AS (SELECT CAST(crawled_at AS DATE) AS day, coalesce('=' || responsename, '') AS title FROM ({VALID_LISTINGS_SQL})), "
    "d AS (SELECT DISTINCT day, title FROM v) SELECT o.day, count(DISTINCT title) AS n_titles FROM (SELECT DISTINCT day FROM v) o "
    "JOIN d ON d.day BETWEEN o.day - 27 AND o.day GROUP BY o.day"
)

UPDATE_RECOMMENDATION_STANDING_SQL = (
    f"WITH b AS ({VALID_LISTINGS_SQL}), u AS ({VALID_UPDATE_LISTINGS_SQL}) SELECT row_no, recommendationcount, "
    "(SELECT avg(CASE WHEN b.recommendationcount < u.recommendationcount THEN 1.0 ELSE 0 END) FROM b) AS share_below FROM u"
)
