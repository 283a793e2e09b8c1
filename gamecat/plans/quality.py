"""Delivery health checks: rows that fail ingest, parse errors per field, daily counts, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators import ingest as ingest_ops
from gamecat.operators.sequence import with_predecessor
from gamecat.plans.common import VALID_LISTINGS_SQL
from gamecat.sources import tables


def quarantine_invalid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an unparsable integer or price field, naming the failing fields."""
    return ingest_ops.quarantine(tables.raw_listings(spark, data_dir)).select("row_no", "crawled_at", "bad_fields")


def quarantined_rows(spark: SparkSession, data_dir: str, table: str = tables.LISTINGS) -> DataFrame:
    """Failing rows with all their raw fields, ready to be written to their own table."""
    return ingest_ops.quarantine(tables.raw_listings(spark, data_dir, table))


def conversion_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed field: null and off-form raw values, in one scan."""
    return ingest_ops.conversion_error_counts(tables.raw_listings(spark, data_dir))


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC crawl day: rows, rows that load, and distinct exact titles (null counted once)."""
    raw = tables.raw_listings(spark, data_dir)
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("crawled_at").cast("timestamp_ntz")))
    valid = ingest_ops.valid_rows(raw)
    # Per (day, title) first: a hot title costs one partial row per task.
    per_title = raw.groupBy(day.alias("day"), "responsename").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("v")
    )
    return per_title.groupBy("day").agg(
        F.sum("n").alias("n_rows"), F.sum("v").alias("n_valid"), F.count(F.lit(1)).alias("n_titles")
    )


def late_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows captured earlier than the row delivered just before them."""
    raw = tables.raw_listings(spark, data_dir).select("row_no", "crawled_at")
    paired = with_predecessor(raw, "row_no", ["row_no", "crawled_at"])
    behind = F.unix_micros("prev_crawled_at") - F.unix_micros("crawled_at")
    return paired.where(F.col("crawled_at") < F.col("prev_crawled_at")).select(
        "row_no", "crawled_at", "prev_row_no", behind.alias("behind_us")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the delivery checks.
# ---------------------------------------------------------------------------
def _quarantine_sql() -> str:
    from gamecat.plans.common import _sql_int, _sql_price
    from gamecat.schema import INT_FIELDS, NUMERIC_FIELDS

    parts = ", ".join(
        f"CASE WHEN ({_sql_int(c) if c in INT_FIELDS else _sql_price(c)}) IS NULL THEN '{c}' END"
        for c in NUMERIC_FIELDS
    )
    return (
        f"SELECT row_no, crawled_at, bad_fields FROM (SELECT row_no, crawled_at, "
        f"list_filter([{parts}], lambda x: x IS NOT NULL) AS bad_fields FROM game_features) WHERE len(bad_fields) > 0"
    )


# Rows that fail ingest, with the failing fields in column order.
QUARANTINE_INVALID_LISTINGS_SQL = _quarantine_sql()

DAILY_LISTING_COUNTS_SQL = (
    f"WITH v AS (SELECT row_no FROM ({VALID_LISTINGS_SQL})) "
    "SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS n_rows, "
    "count(v.row_no) AS n_valid, count(DISTINCT coalesce(responsename, chr(0) || 'null')) AS n_titles "
    "FROM game_features g LEFT JOIN v USING (row_no) GROUP BY 1"
)

LATE_LISTING_ROWS_SQL = (
    "SELECT row_no, crawled_at, prev_row_no, epoch_us(prev_crawled_at) - epoch_us(crawled_at) AS behind_us FROM "
    "(SELECT row_no, crawled_at, lag(row_no) OVER (ORDER BY row_no) AS prev_row_no, "
    "lag(crawled_at) OVER (ORDER BY row_no) AS prev_crawled_at FROM game_features) "
    "WHERE crawled_at < prev_crawled_at"
)


def _conversion_error_counts_sql() -> str:
    from gamecat.plans.common import _sql_int, _sql_price
    from gamecat.schema import FLAG_FIELDS, INT_FIELDS, PRICE_FIELDS

    parts = []
    for kind, fields in (("int", INT_FIELDS), ("price", PRICE_FIELDS), ("flag", FLAG_FIELDS)):
        for c in fields:
            if kind == "flag":
                bad = f"{c} NOT IN ('True', 'False')"
            else:
                bad = f"({_sql_int(c) if kind == 'int' else _sql_price(c)}) IS NULL"
            parts.append(
                f"SELECT '{c}' AS field, '{kind}' AS kind, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {bad}) AS n_bad FROM game_features"
            )
    return " UNION ALL ".join(parts)


# Null and off-form raw values per typed field.
CONVERSION_ERROR_COUNTS_SQL = _conversion_error_counts_sql()
