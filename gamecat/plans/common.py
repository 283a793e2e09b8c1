"""Inputs shared by the catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators.ingest import ingest
from gamecat.sources import tables


def valid_listings(
    spark: SparkSession, data_dir: str, table: str = tables.LISTINGS, valid: DataFrame | None = None
) -> DataFrame:
    """Typed listings that pass ingest (or ``valid`` when already ingested)."""
    if valid is not None:
        return valid
    return ingest(tables.raw_listings(spark, data_dir, table))


def distinct_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct non-null entries of a stopword list, exactly as read (column ``word``)."""
    return lines.where(F.col("line").isNotNull()).select(F.col("line").alias("word")).distinct()


def stopword_list(lines: DataFrame) -> list[str]:
    """The distinct entries, sorted, for use inside expressions, where they become one hash set.

    Every task holds the set. A list too long for that fails at once by Spark's
    limit on collected results (``spark.driver.maxResultSize``).
    """
    return sorted(x.word for x in distinct_stopwords(lines).collect())


def load_stopword_set(spark: SparkSession, data_dir: str) -> list[str]:
    return stopword_list(tables.stopword_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered as views under their
# names. Used by the tests to check the DataFrame jobs independently.
# ---------------------------------------------------------------------------

def _sql_int(c: str) -> str:
    from gamecat.functions.parsing import ASCII_DIGITS, UNICODE_DIGITS

    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?\\p{{Nd}}+') "
        f"THEN TRY_CAST(translate({c}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}') AS INTEGER) END"
    )


def _sql_price(c: str) -> str:
    from gamecat.functions.parsing import FLOAT_PATTERN

    trimmed = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = FLOAT_PATTERN.strip("^$")
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') "
        f"THEN TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE) END"
    )


def valid_listings_sql(table: str) -> str:
    """SELECT of the typed valid rows of a raw listing table."""
    from gamecat.schema import FLAG_FIELDS, INT_FIELDS, LISTING_FIELDS, NUMERIC_FIELDS, PRICE_FIELDS

    cols = []
    for c in LISTING_FIELDS:
        if c in INT_FIELDS:
            cols.append(f"{_sql_int(c)} AS {c}")
        elif c in PRICE_FIELDS:
            cols.append(f"{_sql_price(c)} AS {c}")
        elif c in FLAG_FIELDS:
            cols.append(f"coalesce(lower({c}) = 'true', false) AS {c}")
        else:
            cols.append(c)
    typed = f"SELECT row_no, crawled_at, {', '.join(cols)} FROM {table}"
    ok = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FIELDS)
    return f"SELECT * FROM ({typed}) WHERE {ok}"


# Typed valid rows of the main listing table.
VALID_LISTINGS_SQL = valid_listings_sql("game_features")

# Typed valid rows of the later delivery.
VALID_UPDATE_LISTINGS_SQL = valid_listings_sql("game_features_update")

# Token list of the description column ``d`` of a row.
TOKENS_SQL = (
    "CASE WHEN detaileddescrip IS NULL THEN NULL WHEN detaileddescrip = '' THEN [''] "
    "WHEN rtrim(detaileddescrip, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(detaileddescrip, ' '), ' ') END"
)

# Distinct stopword entries.
STOPWORDS_SQL = "SELECT DISTINCT line AS word FROM stopword_lines WHERE line IS NOT NULL"

# Platform label of a typed row.
PLATFORM_LABEL_SQL = (
    "(CASE WHEN platformwindows THEN 'Win' ELSE '' END || CASE WHEN platformmac THEN 'Mac' ELSE '' END"
    " || CASE WHEN platformlinux THEN 'Lnx' ELSE '' END)"
)
