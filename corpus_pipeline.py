"""Preparing a training corpus: from raw documents to shards in training order.

Toxic documents go, one document of each class of near-duplicates stays,
documents that hold benchmark passages go, the rest is mixed by source into
training order, and the mix is dealt to shards. Each stage writes its result
and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.llm.decontamination import find_items
from gamecat.llm.mixing import mix_sources, training_order
from gamecat.llm.near_duplicates import group_near_duplicates
from gamecat.llm.sharding import deal
from gamecat.llm.tables import stored
from gamecat.llm.toxicity import held_out, toxicity, toxicity_model

SHARDS = 24
#: Column with the time at which a copy is read in training, from 0 to 1.
TIME = "__time"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = toxicity_model(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class that shares four fifths of its five-word shingles."""
    return group_near_duplicates(docs, into="__near").where("__near.kept").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="__overlap")
    return found.where("__overlap.n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix reads them, each copy with its time."""
    return training_order(mix_sources(docs, into=TIME), into=TIME).select(*docs.columns, TIME)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; slots follow training time."""
    return deal(docs, SHARDS, order_col=TIME, into="__place").drop(TIME).select("*", "__place.shard", "__place.slot").drop("__place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
