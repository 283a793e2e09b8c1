"""Keyed tables kept as plain Parquet folders that are only ever appended to.

A change to a key is a new row for it; the table's current state is the latest
row per key (``latest_per_key``). Nothing is overwritten or deleted, so a
reader never sees a table half replaced, and a write that is repeated after a
failure does no harm: equal rows for one key count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows appended to ``path`` so far; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_part(rows: DataFrame, path: str, part: str, value: int, keys: Sequence[str]) -> None:
    """Append ``rows`` as the part of the table in which column ``part`` is ``value``, each key once.

    Keys that this part already holds are left out. So a repeated call adds
    nothing, and one after a half-finished write adds what is missing. Only
    this part is read for it, not the rest of the table. Null is an ordinary key.
    """
    schema = StructType(list(rows.schema.fields)).add(part, IntegerType())
    stored = read_appended(rows.sparkSession, path, schema).where(F.col(part) == value)
    held = stored.select(*(F.col(k).alias(f"held_{k}") for k in keys))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys))
    missing = rows.join(held, same, "left_anti")
    missing.withColumn(part, F.lit(value)).write.mode("append").partitionBy(part).parquet(path)
