"""CSV deliveries of the catalogue.

A delivery is a CSV file with a header line and 78 fields per line, read by
position: header names are ignored and no types are inferred. Spark's CSV
defaults apply (empty fields become null, short lines are padded with
nulls); any reader option can be passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.schema import CSV_SCHEMA, LISTING_FIELDS
from gamecat.session import ensure_checkpoint_dir


def read_listing_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Raw listing rows from CSV, all 78 fields as text."""
    opts = {"header": "true", **options}
    return spark.read.schema(CSV_SCHEMA).options(**opts).csv(path)


def land_listing_csv(
    spark: SparkSession, path: str, first_row_no: int = 0, crawled_at: str | None = None, **options
) -> DataFrame:
    """Raw rows from CSV with landing columns added.

    ``row_no`` follows the file order: file path, then the byte offset of the
    split, then the position inside the split. It is dense and starts at
    ``first_row_no``. ``crawled_at`` is the given capture time (or the
    file's modification time).
    """
    captured = F.lit(crawled_at).cast("timestamp") if crawled_at else F.col("_metadata.file_modification_time")
    ensure_checkpoint_dir(spark)
    # Stored once, so that the numbers given while reading stay what they are.
    staged = read_listing_csv(spark, path, **options).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), captured.alias("crawled_at"), *LISTING_FIELDS,
    ).checkpoint()
    splits = staged.groupBy("_split").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_split")) - F.col("_n")
    # One row per split of a file, so far smaller than the delivery.
    starts = F.broadcast(splits.select("_split", (before - F.col("_first") + first_row_no).alias("_start")))
    return staged.join(starts, "_split").select((F.col("_id") + F.col("_start")).alias("row_no"), "crawled_at", *LISTING_FIELDS)
