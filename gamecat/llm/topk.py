"""Exact top-k search by inner product over integer vectors.

Candidates and queries are packed into blocks, and every query block meets
every candidate block in a task of its own. Inside a task the candidates
are postings, one list of (row, weight) per component, and each query
scatters its weighted postings into a dense array of scores, one component
after another. Each task keeps the k best of its block for each query, and
the partial lists are merged by rank. Memory is bounded by the two block
sizes; the k results are exact, with ties broken by the smaller id.

Rows without an id, and vectors that are null or hold a null, infinite or
NaN component, take no part. Components missing from a shorter vector count
as zero. A repeated row is a candidate of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 65_536
QUERIES_PER_BLOCK = 2_048


def _postings(ids: list, vectors: list) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Rows and weights of each component that isn't zero everywhere."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    rows = np.repeat(np.arange(len(ids)), lengths)
    parts = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = np.concatenate([np.zeros(0, np.int64), *vectors])
    rows, parts, weights = (x[weights != 0] for x in (rows, parts, weights))
    order = np.argsort(parts, kind="stable")
    terms, at = np.unique(parts[order], return_index=True)
    out = {}
    for term, own in zip(terms.tolist(), np.split(order, at[1:]), strict=True):
        # A component that all rows have is added without looking rows up.
        out[term] = (slice(None) if len(own) == len(ids) else rows[own], weights[own])
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest integer inner products of each query row with all other rows.

    ``vector_col`` holds arrays of BIGINT. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    spark = vectors.sparkSession
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = n // CANDIDATES_PER_BLOCK + 1, n_queries // QUERIES_PER_BLOCK + 1
    # Small inputs are cut finer, so that all cores have work.
    blocks = max(blocks, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 4_096 + 1))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    pairs = dealt(rows.withColumn("asks", F.lit(False)), "block", blocks, "query_block", query_blocks).unionByName(
        dealt(rows.where("asks"), "query_block", query_blocks, "block", blocks)
    )
    k_wanted = k

    def score(group: pa.Table) -> pa.Table:
        asks = np.asarray(group["asks"].to_pylist(), bool)
        ids = np.asarray(group["id"].to_pylist(), np.int64)
        each = [np.asarray(x.values, np.int64) for x in group["vector"].combine_chunks()]
        own = np.flatnonzero(~asks)
        postings = _postings(list(own), [each[i] for i in own])
        found: list[np.ndarray] = []
        for q in np.flatnonzero(asks):
            scores = np.zeros(len(own), np.int64)
            for term in np.flatnonzero(each[q]):
                if int(term) in postings:
                    at, weights = postings[int(term)]
                    scores[at] += each[q][term] * weights
            others = np.flatnonzero(ids[own] != ids[q])
            best = others[_best(scores[others], ids[own][others], k_wanted)]
            found.append(np.stack([np.full(len(best), ids[q]), ids[own][best], scores[best]]))
        query, candidate, value = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        return pa.table({"query_id": query, "id": candidate, "score": value})

    partial = pairs.groupBy("query_block", "block").applyInArrow(score, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """For every ``every``-th embedding, the ``k`` others with the highest inner product of scaled components."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )
    found = top_k(vectors, F.col("vec_id") % every == 0, k, "vec_id", "vector")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
