"""Applying a later delivery to the one-listing-per-title catalogue.

Every row of the later delivery counts as later than every row of the
base delivery; within a delivery a higher ``row_no`` is later. Titles are
matched exactly, and a null title is matched like any other title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators import ingest as ingest_ops
from gamecat.operators.appended import append_part, read_appended
from gamecat.operators.dedup import latest_per_key
from gamecat.plans.common import VALID_LISTINGS_SQL, VALID_UPDATE_LISTINGS_SQL, valid_listings
from gamecat.session import work_dir
from gamecat.sources import tables

CATALOGUE_FIELDS = ["title", "source", "row_no", "crawled_at", "metacritic", "recommendationcount", "priceinitial"]


def catalogue_rows(valid: DataFrame, source: str, rank: int) -> DataFrame:
    """Catalogue columns of typed rows, tagged with their delivery."""
    return valid.select(
        F.col("responsename").alias("title"), F.lit(source).alias("source"), F.lit(rank).alias("source_rank"), "row_no",
        "crawled_at", "metacritic", "recommendationcount", "priceinitial",
    )


def latest_first() -> list:
    """Order that puts a title's latest row first: later delivery, then higher row_no."""
    return [F.col("source_rank").desc(), F.col("row_no").desc()]


def _latest_titles(valid: DataFrame, source: str, rank: int) -> DataFrame:
    return latest_per_key(catalogue_rows(valid, source, rank), ["title"], latest_first())


CATALOGUE_DDL = (
    "title string, source string, source_rank int, row_no bigint, crawled_at timestamp, metacritic int, "
    "recommendationcount int, priceinitial double"
)


def merge_listing_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, update_version: int = 1
) -> DataFrame:
    """Upsert the later delivery into the stored catalogue and return the result.

    The stored catalogue is a Parquet table partitioned by delivery: part 0
    holds the base catalogue (latest valid base row per title), and part
    ``update_version`` the latest valid update row of every title it touches,
    so applying an update writes only the update's own rows. A title's row
    from the latest delivery holds. Invalid update rows go to
    ``<store>/quarantine`` instead, with all fields as delivered. Running the
    same update again adds nothing to either table.
    """
    path = store_dir or work_dir(spark, "catalogue")
    catalogue = f"{path}/catalogue"
    if read_appended(spark, catalogue, CATALOGUE_DDL).where("source_rank > 0").isEmpty():
        # No update was applied yet, so the base may be missing or half written.
        base = _latest_titles(valid_listings(spark, data_dir), "base", 0)
        append_part(base.drop("source_rank"), catalogue, "source_rank", 0, ["title"])
    raw_update = tables.raw_listings(spark, data_dir, tables.LISTING_UPDATES)
    append_part(ingest_ops.quarantine(raw_update), f"{path}/quarantine", "source_rank", update_version, ["row_no"])
    update = _latest_titles(ingest_ops.ingest(raw_update), "update", update_version)
    append_part(update.drop("source_rank"), catalogue, "source_rank", update_version, ["title"])
    return read_catalogue(spark, path).select(*CATALOGUE_FIELDS)


def read_catalogue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current stored catalogue: each title's row from the latest delivery that has it."""
    stored = read_appended(spark, f"{store_dir}/catalogue", CATALOGUE_DDL)
    return latest_per_key(stored, ["title"], latest_first())


def listing_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For titles in both deliveries: latest listing before and after, and whether the price changed."""
    old = _latest_titles(valid_listings(spark, data_dir), "base", 0).alias("o")
    new = _latest_titles(valid_listings(spark, data_dir, tables.LISTING_UPDATES), "update", 1).alias("n")
    joined = old.join(new, F.col("o.title").eqNullSafe(F.col("n.title")))
    changed = ~(
        (F.col("o.priceinitial") == F.col("n.priceinitial"))
        | (F.isnan("o.priceinitial") & F.isnan("n.priceinitial"))
    )
    return joined.select(
        F.col("o.title").alias("title"),
        F.col("o.row_no").alias("old_row_no"), F.col("n.row_no").alias("new_row_no"),
        F.col("o.recommendationcount").alias("old_recs"), F.col("n.recommendationcount").alias("new_recs"),
        F.col("o.priceinitial").alias("old_price"), F.col("n.priceinitial").alias("new_price"),
        changed.alias("price_changed"),
    )


def new_titles_in_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with valid rows in the later delivery and none in the base delivery."""
    upd = valid_listings(spark, data_dir, tables.LISTING_UPDATES).groupBy(F.col("responsename").alias("title")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("first_row_no")
    )
    base = valid_listings(spark, data_dir).select(F.col("responsename").alias("base_title")).distinct()
    return upd.join(base, upd["title"].eqNullSafe(base["base_title"]), "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the update jobs.
# ---------------------------------------------------------------------------
_BOTH = f"WITH b AS ({VALID_LISTINGS_SQL}), u AS ({VALID_UPDATE_LISTINGS_SQL}) "
_LB = "lb AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1)"
_LU = "lu AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1)"

MERGE_LISTING_UPDATE_SQL = (
    _BOTH + f", {_LB}, {_LU}, a AS (SELECT responsename AS title, 'base' AS source, 0 AS r, row_no, crawled_at, "
    "metacritic, recommendationcount, priceinitial FROM lb UNION ALL SELECT responsename, 'update', 1, row_no, "
    "crawled_at, metacritic, recommendationcount, priceinitial FROM lu) "
    "SELECT title, source, row_no, crawled_at, metacritic, recommendationcount, priceinitial FROM a "
    "QUALIFY row_number() OVER (PARTITION BY title ORDER BY r DESC, row_no DESC) = 1"
)

LISTING_UPDATE_CHANGES_SQL = (
    _BOTH + f", {_LB}, {_LU} SELECT lb.responsename AS title, lb.row_no AS old_row_no, lu.row_no AS new_row_no, "
    "lb.recommendationcount AS old_recs, lu.recommendationcount AS new_recs, lb.priceinitial AS old_price, "
    "lu.priceinitial AS new_price, NOT (lb.priceinitial = lu.priceinitial OR "
    "(isnan(lb.priceinitial) AND isnan(lu.priceinitial))) AS price_changed "
    "FROM lb JOIN lu ON lb.responsename IS NOT DISTINCT FROM lu.responsename"
)

NEW_TITLES_IN_UPDATE_SQL = (
    _BOTH + "SELECT responsename AS title, count(*) AS n_rows, min(row_no) AS first_row_no FROM u "
    "WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.responsename IS NOT DISTINCT FROM u.responsename) "
    "GROUP BY responsename"
)
