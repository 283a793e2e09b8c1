"""Listings over time: release dates read from free text, and each title's price periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.dates import release_date
from gamecat.operators.asof import with_latest_before
from gamecat.operators.ranking import with_global_position
from gamecat.plans.common import VALID_LISTINGS_SQL, VALID_UPDATE_LISTINGS_SQL, valid_listings, valid_listings_sql
from gamecat.session import ensure_checkpoint_dir
from gamecat.sources import tables

def release_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date and its precision for every valid row of the first and the revised delivery."""
    date, precision = release_date(F.col("releasedate"))

    def dated(table: str, source: str) -> DataFrame:
        rows = valid_listings(spark, data_dir, table)
        return rows.select(F.lit(source).alias("source"), "row_no", date.alias("release_date"), precision.alias("precision"))

    return dated(tables.LISTINGS, "base").unionByName(dated(tables.LISTING_REVISIONS, "revised"))


def title_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the periods during which it sold at one price, over all deliveries.

    All captures are sorted once across tasks and compared with the one before, so a title that holds
    a large share of the rows is spread over many tasks.
    """
    ensure_checkpoint_dir(spark)
    deliveries = (tables.LISTINGS, tables.LISTING_UPDATES, tables.LISTING_REVISIONS)
    captures = reduce(
        DataFrame.unionByName,
        (
            valid_listings(spark, data_dir, table).select(
                F.col("responsename").alias("title"), F.col("pricefinal").alias("price"), "crawled_at", F.lit(i).alias("delivery"), "row_no"
            )
            for i, table in enumerate(deliveries)
        ),
    )
    order = [F.asc("title"), F.asc_nulls_last("crawled_at"), F.asc("delivery"), F.asc_nulls_last("row_no"), F.asc("price")]
    placed = with_global_position(captures, order, "at")
    before = placed.select((F.col("at") + 1).alias("at"), F.struct("title", "price").alias("before"))
    starts = placed.join(before, "at", "left").where(~F.struct("title", "price").eqNullSafe(F.col("before")))

    periods = with_global_position(starts.select("at", "title", "price", "crawled_at"), [F.asc("at")], "n").checkpoint()
    after = periods.select((F.col("n") - 1).alias("n"), F.struct("title", "at", "crawled_at").alias("after"))
    first = periods.groupBy(F.col("title").alias("of")).agg(F.min("n").alias("first"))
    end = placed.agg(F.max("at") + 1).first()[0]
    same_title = F.col("after").isNotNull() & F.col("title").eqNullSafe(F.col("after.title"))
    return (
        periods.join(after, "n", "left")
        .join(first, F.col("title").eqNullSafe(F.col("of")))
        .select(
            "title",
            (F.col("n") - F.col("first") + 1).cast("bigint").alias("period"),
            "price",
            F.col("crawled_at").alias("started_at"),
            F.when(same_title, F.col("after.crawled_at")).alias("ended_at"),
            (F.coalesce("after.at", F.lit(end)) - F.col("at")).cast("bigint").alias("n_rows"),
        )
    )


def update_price_before_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every capture in the later delivery, the price that its title last had before it."""

    def captures(table: str) -> DataFrame:
        rows = valid_listings(spark, data_dir, table)
        return rows.select("row_no", F.col("responsename").alias("title"), "crawled_at", F.col("pricefinal").alias("price"))

    matched = with_latest_before(captures(tables.LISTING_UPDATES), captures(tables.LISTINGS), "title", "crawled_at", "row_no")
    earlier = (F.col(f"earlier.{c}").alias(f"earlier_{c}") for c in ("row_no", "crawled_at", "price"))
    return matched.select("row_no", "title", "crawled_at", "price", *earlier)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_CAPTURES = " UNION ALL ".join(
    f"SELECT responsename AS title, pricefinal AS price, crawled_at, {i} AS d, row_no FROM ({rows})"
    for i, rows in enumerate((VALID_LISTINGS_SQL, VALID_UPDATE_LISTINGS_SQL, valid_listings_sql("game_features_revised")))
)

TITLE_PRICE_HISTORY_SQL = (
    f"WITH r AS ({_CAPTURES}), c AS (SELECT *, lag(price) OVER w AS p, row_number() OVER w AS k FROM r "
    "WINDOW w AS (PARTITION BY title ORDER BY crawled_at, d, row_no, price)), "
    "g AS (SELECT *, sum(CASE WHEN k = 1 OR price IS DISTINCT FROM p THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY title ORDER BY k) AS period FROM c), "
    "s AS (SELECT title, CAST(period AS BIGINT) AS period, any_value(price) AS price, min(crawled_at) AS started_at, "
    "count(*) AS n_rows FROM g GROUP BY ALL) "
    "SELECT title, period, price, started_at, lead(started_at) OVER (PARTITION BY title ORDER BY period) AS ended_at, n_rows FROM s"
)

UPDATE_PRICE_BEFORE_CAPTURE_SQL = (
    f"WITH b AS ({VALID_LISTINGS_SQL}), u AS ({VALID_UPDATE_LISTINGS_SQL}) "
    "SELECT u.row_no, u.responsename AS title, u.crawled_at, u.pricefinal AS price, b.row_no AS earlier_row_no, "
    "b.crawled_at AS earlier_crawled_at, b.pricefinal AS earlier_price FROM u LEFT JOIN b "
    "ON u.responsename IS NOT DISTINCT FROM b.responsename AND b.crawled_at <= u.crawled_at "
    "QUALIFY row_number() OVER (PARTITION BY u.row_no ORDER BY b.crawled_at DESC NULLS LAST, b.row_no DESC NULLS LAST) = 1"
)
