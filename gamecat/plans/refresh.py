"""Keeping the stored catalogue up to date, delivery by delivery.

Each delivery gets a folder with three tables:

* ``listings``: its valid rows, typed, so that later jobs can filter by price
  or platform in the scan instead of parsing text again;
* ``quarantine``: the other rows, with all fields as delivered and the names
  of those that don't parse;
* ``catalogue``: one full typed row for each title after this delivery, and
  what the delivery did to it (``change``: added, changed, unchanged, or null).

Nothing is overwritten: each catalogue is built from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators.dedup import latest_per_key
from gamecat.operators.ingest import ingest, quarantine
from gamecat.plans.common import valid_listings_sql
from gamecat.schema import LISTING_FIELDS, TITLE
from gamecat.session import work_dir
from gamecat.sources import tables

DELIVERIES = (tables.LISTINGS, tables.LISTING_UPDATES, tables.LISTING_REVISIONS)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_delivery(raw: DataFrame, folder: str, catalogue: DataFrame | None = None) -> DataFrame:
    """The catalogue after a delivery: for each of its titles the latest valid row, for all others what they had.

    ``folder`` must be new; it receives the three tables. Titles are compared exactly, and null is one title.
    """
    listings = _written(ingest(raw), f"{folder}/listings")
    _written(quarantine(raw), f"{folder}/quarantine")
    latest = latest_per_key(listings, [TITLE], [F.desc("row_no")])
    before = (latest.limit(0) if catalogue is None else catalogue).select(latest.columns)
    both = before.select(F.struct("*").alias("old")).join(latest.select(F.struct("*").alias("new")), F.col(f"old.{TITLE}").eqNullSafe(F.col(f"new.{TITLE}")), "full")

    def fields(row: str):
        return F.struct(*(F.col(f"{row}.{c}") for c in LISTING_FIELDS))

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), F.lit(None))
        .when(fields("old").eqNullSafe(fields("new")), "unchanged")
        .otherwise("changed")
    )
    merged = both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")
    return _written(merged, f"{folder}/catalogue")


def delivery_report(raw: DataFrame, folder: str) -> DataFrame:
    """One row on what ``apply_delivery`` did, counted from the tables that it wrote."""
    spark = raw.sparkSession
    rows = raw.agg(F.count("*").alias("n_rows"))
    set_aside = spark.read.parquet(f"{folder}/quarantine").agg(F.count("*").alias("n_quarantined"))
    changes = spark.read.parquet(f"{folder}/catalogue").agg(
        *(F.count_if(F.col("change") == kind).alias(f"n_{kind}") for kind in ("added", "changed", "unchanged")), F.count("*").alias("n_titles")
    )
    return rows.join(set_aside).join(changes)  # one row each


def catalogue_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply all three deliveries to an empty catalogue, and report what each of them changed."""
    store_dir = store_dir or work_dir(spark, "catalogue")
    catalogue = report = None
    for name in DELIVERIES:
        raw, folder = tables.raw_listings(spark, data_dir, name), f"{store_dir}/{name}"
        catalogue = apply_delivery(raw, folder, catalogue)
        row = delivery_report(raw, folder).select(F.lit(name).alias("delivery"), "*")
        report = row if report is None else report.unionByName(row)
    return report.select("delivery", "n_rows", "n_quarantined", "n_added", "n_changed", "n_unchanged", "n_titles")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every delivery's latest rows against the title's last row in an earlier one.
# ---------------------------------------------------------------------------
def _catalogue_refresh_sql() -> str:
    latest = " UNION ALL ".join(
        f"SELECT * FROM (SELECT {i} AS d, * FROM ({valid_listings_sql(name)})) QUALIFY row_number() OVER (PARTITION BY {TITLE} ORDER BY row_no DESC) = 1"
        for i, name in enumerate(DELIVERIES)
    )
    sizes = " UNION ALL ".join(
        f"SELECT {i} AS d, '{name}' AS delivery, (SELECT count(*) FROM {name}) AS n_rows, (SELECT count(*) FROM ({valid_listings_sql(name)})) AS n_valid"
        for i, name in enumerate(DELIVERIES)
    )
    packed = ", ".join(f"{c} := {c}" for c in LISTING_FIELDS)
    return (
        f"WITH l AS ({latest}), c AS (SELECT d, {TITLE} AS title, struct_pack({packed}) AS now FROM l), "
        "p AS (SELECT d, now, lag(now) OVER w AS old, lag(d) OVER w AS old_d FROM c WINDOW w AS (PARTITION BY title ORDER BY d)), "
        "n AS (SELECT d, count(*) FILTER (WHERE old_d IS NULL) AS n_added, count(*) FILTER (WHERE old_d IS NOT NULL AND old IS DISTINCT FROM now) AS n_changed, "
        "count(*) FILTER (WHERE old_d IS NOT NULL AND old IS NOT DISTINCT FROM now) AS n_unchanged FROM p GROUP BY d), "
        f"s AS ({sizes}) SELECT delivery, n_rows, n_rows - n_valid AS n_quarantined, coalesce(n_added, 0) AS n_added, "
        "coalesce(n_changed, 0) AS n_changed, coalesce(n_unchanged, 0) AS n_unchanged, "
        "CAST(sum(coalesce(n_added, 0)) OVER (ORDER BY d) AS BIGINT) AS n_titles FROM s LEFT JOIN n USING (d)"
    )


CATALOGUE_REFRESH_SQL = _catalogue_refresh_sql()
