"""Mixing sources to target weights, as a curriculum over training time.

Every source has a weight and a schedule, the rate at which it is read as
training goes on: ``1 + slope * (2t - 1)`` at time ``t`` from 0 to 1. Its
integral is the source's cumulative demand. The documents of a source stand
in a fixed shuffled order and are read from first to last, again and again
until the source's target is met; inverting the cumulative demand at a
copy's place in that order gives the time at which it is read. Sorting all
copies by time gives the training order.

Running totals are built in slices of the shuffled order, first over slices
and then inside them, so a source with most of all rows is spread over many
tasks.

Sizes count words; a null or empty text has size 0 and takes nothing. A null
source is one source, and sorts last. Repeated rows are separate documents.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.llm.tables import ROW, numbered, stored
from gamecat.llm.words import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (0.5, 0.0, -0.5)
ROWS_PER_SLICE = 10_000


def _repeating(values: Sequence[float], position: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(position - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target of each source (columns ``source``, ``source_size``), given in order of ``source``, null last.

    All sizes together are shared out by weight. A source's target stops at
    ``max_repeats`` times its size, and what it can't take goes to the others
    by weight. With sources in order of the level at which they stop, the
    common level is the highest of those reached after each of them.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    ranked = ranked.withColumn("weight", _repeating(weights, F.col("place")))
    by_stop = Window.orderBy(cap / F.col("weight"), "place")
    everyone = Window.partitionBy()
    before, from_here = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(from_here))
    target = F.least(cap, F.col("weight") * F.max("level").over(everyone))
    return levels.select("source", "place", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    slopes: Sequence[float] = SLOPES,
    max_repeats: int = 3,
    into: str = "mix",
) -> DataFrame:
    """Add ``into``: size, source_size, target, taken (words, repeats counted) and times.

    ``weights`` and ``slopes`` go round over the sources in order. ``times`` holds one training time for
    each copy that is read; a copy is read when at least half of it lies below the target.
    """
    keyed = numbered(docs)
    sizes = stored(
        keyed.select(
            ROW,
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(id_col).cast("string"), F.lit("order")).alias("key"),
        ),
        "mixing",
    )
    slices = sizes.count() // ROWS_PER_SLICE + 1
    sizes = sizes.withColumn("slice", F.pmod("key", F.lit(slices)))
    by_slice = stored(sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mixing")
    targets = source_targets(by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    starts = starts.select(F.col("source").alias("of"), F.col("slice").alias("at"), "slice_start", "place", "source_size", "target")

    inside = Window.partitionBy("source", "slice").orderBy("key", ROW).rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))
    )
    begin = F.col("slice_start") + F.col("before")
    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: n * F.col("source_size") + begin),
        lambda at: at + F.col("size") / 2 < F.col("target"),
    )
    slope = _repeating(slopes, F.col("place"))

    def time(at: Column) -> Column:
        share = F.least(at / F.col("target"), F.lit(1.0))
        # The root of slope * t^2 + (1 - slope) * t = share that lies between 0 and 1.
        return 2 * share / (1 - slope + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))

    plan = placed.withColumn("copies", copies).select(
        F.col(ROW).alias("__of"),
        F.struct(
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("copies")).alias("taken"),
            F.transform("copies", time).alias("times"),
        ).alias(into),
    )
    return keyed.drop(into).join(plan, F.col(ROW) == F.col("__of")).drop(ROW, "__of")


def training_order(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """One row for each copy that is read, sorted by its time in training (column ``into``)."""
    copies = mixed.withColumn(into, F.explode(F.col(into)["times"]))
    return copies.orderBy(into)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in the order in which documents are first read."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(docs).select("doc_id", "mix.*")
    first = F.try_element_at("times", F.lit(1)).alias("first_read")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first).orderBy(F.asc_nulls_last("first_read"), "doc_id")
