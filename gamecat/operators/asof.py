"""Joining each row to the nearest earlier row of another table, by key and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamecat.session import ensure_checkpoint_dir


def with_latest_before(rows: DataFrame, history: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """``rows`` with the latest row of ``history`` that has the same ``key`` and isn't later (``earlier``, a struct).

    At equal times a history row counts as earlier, and of several the one with the highest ``tie`` is taken.
    Null keys are equal to each other; rows without a time match nothing. ``earlier`` is null if there is none.

    Both tables are sorted together over all tasks, so a key that holds a large share of the rows is spread over
    many of them. The last history row of a task is handed on to the next ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    past = history.where(F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*history.columns).alias("_past")
    )
    asking = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*rows.columns).alias("_row"))
    both = past.unionByName(asking, allowMissingColumns=True)
    placed = both.orderBy("_key", "_time", F.col("_row").isNotNull(), "_tie").checkpoint().withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_task", F.shiftright("_at", 33))

    candidate = F.when(F.col("_past").isNotNull(), F.struct("_key", "_past"))
    so_far = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = placed.groupBy("_task").agg(F.max_by(candidate, F.when(F.col("_past").isNotNull(), F.col("_at"))).alias("_last"))
    handed_on = handed_on.select("_task", F.last("_last", ignorenulls=True).over(so_far).alias("_before"))  # one row for each task

    in_task = Window.partitionBy("_task").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    filled = placed.withColumn("_latest", F.last(candidate, ignorenulls=True).over(in_task)).where(F.col("_row").isNotNull())
    filled = filled.join(F.broadcast(handed_on), "_task").withColumn("_latest", F.coalesce("_latest", "_before"))
    same_key = F.col("_latest").isNotNull() & F.col("_latest._key").eqNullSafe(F.col("_key")) & F.col("_time").isNotNull()
    return filled.select("_row.*", F.when(same_key, F.col("_latest._past")).alias("earlier"))
