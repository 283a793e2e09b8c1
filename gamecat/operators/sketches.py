"""Bounded-memory summaries: distinct-count estimates and frequent items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values, counting null as one value.

    ``rsd`` is the relative standard deviation of the estimate; the sketch
    is a few kilobytes per task and merges across tasks, so the estimate
    does not depend on row order or partitioning beyond its error.
    """
    return F.approx_count_distinct(c, rsd) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def frequent_items(df: DataFrame, col: str, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """The ``k`` values of ``col`` that seem most frequent, as ``item`` with its estimated count ``est``.

    Each task keeps at most ``capacity`` values, and the summaries merge. An
    estimate is off by a few times (number of rows / ``capacity``) at most.
    Null values are ignored.
    """
    found = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {k}, {capacity})").alias("found"))
    return found.select(F.inline("found")).toDF("item", "est")
