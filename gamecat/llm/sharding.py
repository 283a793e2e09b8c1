"""Dealing documents to shards by vector bin packing.

Shards are balanced in bytes, words and rows at once. Equal texts form a
group that stays together; a group too heavy for one place is split by
document id. Heavy groups are packed one by one and all others in cells of
a fixed number, so the packing works on a bounded list whatever the number
of documents. From the heaviest item down, each goes to the shard where the
dot product of its size with the shard's remaining room is highest.

Null and empty texts have no words and a size of ``overhead`` bytes, and are
one group. Repeated rows are dealt like others. Slots count from 0 without
gaps in each shard, in the order of a given column, such as the time at which
a copy is read in training. Slots are numbered in slices of that order, so no
shard is sorted in one task. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.llm.tables import stored
from gamecat.llm.words import word_count

CELLS_PER_SHARD = 512
SPLITS_PER_SHARD = 32
SLICES = 512


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each row of ``items``; columns are sizes, and each column is balanced over the bins."""
    shares = items / np.maximum(items.sum(axis=0), 1) * bins
    room = np.ones((bins, items.shape[1]))
    out = np.zeros(len(items), int)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        out[i] = np.argmax(room @ shares[i])
        room[out[i]] -= shares[i]
    return out


def deal(
    docs: DataFrame,
    shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    order_col: str | None = None,
    overhead: int = 8,
    into: str = "placement",
) -> DataFrame:
    """Add ``into``: size (bytes), shard and slot.

    Slots of a shard follow the numbers in ``order_col``, null last; without it, their order has no meaning.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = ["bytes", "words", "rows"]
    # The caller's columns go under names of their own, so they can have any. What is needed of the text is
    # taken before anything is shuffled; the text itself only goes along if the caller uses it later.
    own = {f"__own{i}": c for i, c in enumerate(docs.columns) if c != into}
    rows = docs.select(
        *(F.col(f"`{c}`").alias(name) for name, c in own.items()),
        F.xxhash64(text).alias("group"),
        F.xxhash64(F.col(id_col).cast("string")).alias("salt"),
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("bytes"),
        word_count(text).alias("words"),
        F.lit(1).cast("long").alias("rows"),
        (F.col(order_col) if order_col else F.lit(None)).cast("double").alias("order"),
    )
    digest = stored(rows.select("group", "salt", *sizes, "order"), "sharding")
    total = digest.agg(*(F.sum(c).alias(c) for c in sizes)).first()
    share = F.greatest(*(F.col(c) / F.lit(max(total[c] or 0, 1)) for c in sizes))
    groups = digest.groupBy("group").agg(*(F.sum(c).alias(c) for c in sizes))
    # At most three groups for each cell can weigh as much as this, so the list is bounded.
    heavy = groups.where(share > 1 / (shards * CELLS_PER_SHARD)).select(
        F.col("group").alias("heavy"), F.ceil(share * shards * SPLITS_PER_SHARD).alias("parts")
    )
    heavy = F.broadcast(stored(heavy, "sharding"))

    def with_cell(df: DataFrame) -> DataFrame:
        """Heavy groups have cells ``group:part``; all other groups share numbered cells."""
        part = F.concat_ws(":", F.col("heavy"), F.pmod(F.col("salt"), F.col("parts")))
        light = F.pmod(F.col("group"), F.lit(shards * CELLS_PER_SHARD)).cast("string")
        celled = df.join(heavy, F.col("group") == F.col("heavy"), "left")
        return celled.withColumn("cell", F.when(F.col("heavy").isNull(), light).otherwise(part)).drop("heavy", "parts")

    cells = with_cell(digest).groupBy("cell").agg(*(F.sum(c).alias(c) for c in sizes))
    cells = cells.toPandas().sort_values("cell", ignore_index=True)
    cells["shard"] = pack(cells[sizes].to_numpy(float), shards)
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    placed = F.broadcast(
        spark.createDataFrame(list(cells[["cell", "shard", "first"]].itertuples(index=False, name=None)), "cell string, shard int, first long")
    )
    out = with_cell(rows).join(placed, "cell")
    if order_col:
        low, high = digest.agg(F.min("order"), F.max("order")).first()
        steps = F.lit(SLICES / ((high or 0.0) - (low or 0.0) or 1.0))
        slice_of = F.coalesce(F.floor((F.col("order") - F.lit(low or 0.0)) * steps), F.lit(SLICES + 1))
        out = out.withColumn("slice", slice_of)
        known = with_cell(digest).join(placed, "cell").withColumn("slice", slice_of).groupBy("shard", "slice").count()
        earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        starts = known.select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
        out = out.join(F.broadcast(starts), ["shard", "slice"])
        order = Window.partitionBy("shard", "slice").orderBy(F.asc_nulls_last("order"), "id")
    else:
        order = Window.partitionBy("cell").orderBy("id")
    slot = F.col("start" if order_col else "first") + F.row_number().over(order) - 1
    return out.select(*(F.col(name).alias(c) for name, c in own.items()), F.struct(F.col("bytes").alias("size"), "shard", slot.alias("slot")).alias(into))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with shards near equal in bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return deal(docs, shards).select(
        "doc_id",
        "placement.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "placement.shard",
        "placement.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
