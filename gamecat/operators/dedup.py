"""De-duplication by key: keep the latest row of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (for example ``row_no`` descending).

    Null is an ordinary key. Uses ``row_number() = 1`` so Spark applies a
    partial ``WindowGroupLimit`` before the shuffle: a key holding a large
    share of the rows sends one row per map task, not all of them.
    ``order`` should end with a unique column so the survivor is unique.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
