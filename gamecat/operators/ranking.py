"""Ranking: top-k, top-k per group, and dense positions over a full ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamecat.session import ensure_checkpoint_dir


def by_recommendations() -> list[Column]:
    """Catalogue order: most recommended first, ties to the later row."""
    return [F.col("recommendationcount").desc(), F.col("row_no").desc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order``, numbered 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those reach the final merge, so no full sort happens. The
    numbering window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` rows of every group, numbered within the group.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Add 1-based positions of every row in a total ``order`` without a single-task window.

    The rows are range-partitioned and sorted, written once to the
    session's checkpoint folder so that every later read sees the same
    partitions, then numbered as the partition's offset plus the row's index
    inside it. Offsets come from one row per partition, which is bounded by
    the partition count and is broadcast. ``order`` must be total (end with a
    unique column) for positions to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_pid"))
        .withColumn(pos_col, F.col("_off") + local + 1)
        .drop("_mid", "_pid", "_off")
    )
