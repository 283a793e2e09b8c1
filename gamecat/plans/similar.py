"""Titles with similar descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators.nearest import most_similar
from gamecat.operators.ranking import top_k, top_k_per_group
from gamecat.plans.common import distinct_stopwords, valid_listings
from gamecat.plans.titles import latest_rows
from gamecat.session import ensure_checkpoint_dir
from gamecat.sources import tables


def description_vectors(latest: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Words of each description, weighted by frequency there and rarity elsewhere: ``id`` and ``terms``.

    ``latest`` has one row for each title. Descriptions of stopwords only are left out.
    """
    words = F.explode(F.array_remove(F.split(F.lower("detaileddescrip"), " "), ""))
    counts = latest.select(F.col("row_no").alias("id"), words.alias("word")).groupBy("id", "word").agg(F.count("*").alias("n"))
    counts = counts.join(stopwords, "word", "left_anti").checkpoint()
    n_titles = counts.agg(F.count_distinct("id")).first()[0]
    titles_with = counts.groupBy("word").agg(F.count("*").alias("d"))
    weight = F.col("n") * F.log(1 + F.lit(n_titles) / F.col("d"))
    return counts.join(titles_with, "word").groupBy("id").agg(F.collect_list(F.struct("word", weight.alias("weight"))).alias("terms"))


def similar_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each title, the ``k`` other titles whose descriptions are most similar, to suggest games like it."""
    ensure_checkpoint_dir(spark)
    latest = latest_rows(valid_listings(spark, data_dir)).select("row_no", "title", "detaileddescrip")
    vectors = description_vectors(latest, distinct_stopwords(tables.stopword_lines(spark, data_dir))).checkpoint()
    near = most_similar(vectors, k).select("id", "other", "similarity").checkpoint()
    # Titles with fewer than k similar ones are filled up with any others; 2k + 1 are enough to choose from.
    short = vectors.select("id").join(near.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") >= k), "id", "left_anti")
    any_others = top_k(vectors.select(F.col("id").alias("other")), [F.col("other")], 2 * k + 1).select("other")
    filled = short.join(F.broadcast(any_others), F.col("id") != F.col("other")).join(near, ["id", "other"], "left_anti")
    rows = near.union(filled.withColumn("similarity", F.lit(0.0)))
    ranked = top_k_per_group(rows, ["id"], [F.desc("similarity"), F.col("other")], k)
    names = latest.select("row_no", "title").checkpoint()
    return (
        ranked.join(names.withColumnRenamed("row_no", "id"), "id")
        .join(names.select(F.col("row_no").alias("other"), F.col("title").alias("similar_title")), "other")
        .select(F.col("id").alias("row_no"), "title", "rank", F.col("other").alias("similar_row_no"), "similar_title", "similarity")
    )
