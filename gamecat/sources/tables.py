"""Landed tables in a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.schema import RAW_SCHEMA

LISTINGS = "game_features"
LISTING_UPDATES = "game_features_update"
LISTING_REVISIONS = "game_features_revised"
STOPWORD_LINES = "stopword_lines"
TRACKED_TERMS = "tracked_terms"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_listings(spark: SparkSession, data_dir: str, name: str = LISTINGS) -> DataFrame:
    """Raw listing rows: ``row_no``, ``crawled_at`` and 78 text fields.

    The landed schema is fixed, so it is given to the reader instead of
    being discovered from file footers while planning.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, name))


def stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the stopword list (column ``line``)."""
    return read_table(spark, data_dir, STOPWORD_LINES)


def tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms analysts want counted (column ``term``), as typed."""
    return read_table(spark, data_dir, TRACKED_TERMS)


def stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A stopword list kept as a text file, one entry per line (column ``line``).

    Line ends (LF or CRLF) are removed by the text reader.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))
