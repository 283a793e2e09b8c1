"""Row keys and intermediate tables shared by the operators of this package.

Operators take a DataFrame, add one struct column to it and leave all other
columns as they are, so extra columns and odd ids don't matter: rows are told
apart by a row number of their own. That number is made of the row's file and
its place in that file. It is the same on every read, however the files are
split over the cluster, so results can be joined back to the rows. An
operator's input must therefore be a stored Parquet table, or a projection or
filter of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamecat.session import work_dir

ROW = "__place_in_input"
#: Bits of a row number that hold the place in the file; the others hold the file's number.
PLACE_BITS = 40


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number for each row in the column ``ROW``."""
    files = df.select(F.col("_metadata.file_path").alias("__input_path")).distinct()
    files = stored(files.withColumn("__input_file", F.row_number().over(Window.orderBy("__input_path")).cast("long")), "files")
    placed = df.withColumns({"__input_in": F.col("_metadata.file_path"), "__input_at": F.col("_metadata.row_index")})
    placed = placed.join(F.broadcast(files), F.col("__input_in") == F.col("__input_path"))
    return placed.withColumn(ROW, F.shiftleft("__input_file", PLACE_BITS) + F.col("__input_at")).drop("__input_in", "__input_at", "__input_path", "__input_file")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder, and read from there."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
