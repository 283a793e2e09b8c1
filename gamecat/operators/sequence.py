"""Neighbours in a total order over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_predecessor(df: DataFrame, order_col: str, cols: list[str], prefix: str = "prev_", block: int = 1_000_000) -> DataFrame:
    """Attach the previous row's ``cols`` in ascending ``order_col`` (a whole number, unique, not null).

    Rows are compared within blocks of ``block`` numbers, so no task sorts more
    than that many. The first row of a block takes the last one of the block
    before it that has any; for this there is one row per block, so the numbers
    shouldn't be much sparser than the rows. The first row of all has nulls.
    """
    in_order = Window.partitionBy("_block").orderBy(order_col)
    rows = df.select(*dict.fromkeys([order_col, *cols])).withColumn("_block", F.floor(F.col(order_col) / block))
    row = F.struct(*cols)
    last = rows.groupBy("_block").agg(F.max_by(row, order_col).alias("_last"))
    carried = last.select("_block", F.lag("_last").over(Window.orderBy("_block")).alias("_carried"))
    paired = rows.withColumn("_prev", F.lag(row).over(in_order)).join(carried, "_block")
    prev = F.coalesce("_prev", "_carried")
    return paired.select(*rows.drop("_block").columns, *(prev[c].alias(prefix + c) for c in cols))
