"""Ranked lexical search for many queries at once, with what queries share computed once.

Queries (items) that quote the same passage, or just use the same common words,
would add up the same term scores again and again. So the term sets that items
share are mined first:

1. Terms that occur in exactly the same items form one leaf.
2. Leaves that many items use together are joined in pairs, then the pairs in
   pairs, and so on. The result is a graph in which a node is the sum of two
   others and an item is the sum of a few nodes.

Documents are read once for each block of items: their matching terms are
stored as postings, which also give the document frequencies. Each task then
fills one row of scores per leaf for a slice of its documents, adds rows along
the graph, and keeps the best documents of every item. Only these are shuffled.

Scores are integers, so they don't depend on the order of additions. Null and
empty texts have no terms: such documents are never found and such items find
nothing. A repeated item row is an item of its own, and a repeated document row
a document of its own. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.llm.tables import stored
from gamecat.llm.words import by_bytes, mixed, split

#: Letters, digits and all characters beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

ITEMS_PER_BLOCK = 1_000
ITEM_BYTES_PER_BLOCK = 16 << 20
#: Leaves that are considered for sharing; further ones are added to each item that uses them.
SHARED_LEAVES = 4_096
#: Scores held at once by a task.
SCORES = 8 << 20


class SharedSums(NamedTuple):
    """How term scores add up to item scores.

    Term ``i`` belongs to the leaves ``leaf[first[i]:first[i + 1]]``, ``times`` over. Node ``n_leaves + j`` is the
    sum of the two nodes ``sums[j]``, and an item is the sum of its nodes ``parts``.
    """

    first: np.ndarray
    leaf: np.ndarray
    times: np.ndarray
    n_leaves: int
    sums: list[tuple[int, int]]
    parts: list[list[int]]


def share(item: np.ndarray, term: np.ndarray, count: np.ndarray, n_items: int, n_terms: int) -> SharedSums:
    """Sums for items that hold ``term`` ``count`` times each (one entry for each item and term)."""
    # A term that an item holds three times is in its first, second and third layer.
    entry = np.repeat(np.arange(len(term)), count)
    layer = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    layered, own = np.unique(np.stack([term[entry], layer]), axis=1, return_inverse=True)
    marks = mixed(np.arange(1, n_items + 1, dtype=np.uint64))
    holders = np.zeros(layered.shape[1], np.uint64)
    np.add.at(holders, own, marks[item[entry]])
    _, leaf = np.unique(holders, return_inverse=True)
    n_leaves = int(leaf.max(initial=-1)) + 1
    (of_term, of_leaf), times = np.unique(np.stack([layered[0], leaf]), axis=1, return_counts=True)

    uses = np.unique(np.stack([item[entry], leaf[own]]), axis=1)
    parts: list[set[int]] = [set() for _ in range(n_items)]
    for i, node in uses.T.tolist():
        parts[i].add(node)
    sums: list[tuple[int, int]] = []
    popular = np.bincount(uses[1], minlength=n_leaves)
    live = np.argsort(-popular, kind="stable")[:SHARED_LEAVES]
    live = live[popular[live] > 1].tolist()
    while len(live) > 1:
        at = {node: i for i, node in enumerate(live)}
        held = np.zeros((n_items, len(live)), np.float32)
        for i, nodes in enumerate(parts):
            held[i, [at[x] for x in nodes if x in at]] = 1
        together = held.T @ held
        np.fill_diagonal(together, 0)
        partner = together.argmax(axis=1)
        joined, free = [], np.ones(len(live), bool)
        for a in np.argsort(-together.max(axis=1), kind="stable").tolist():
            b = int(partner[a])
            if free[a] and free[b] and together[a, b] > 1:
                free[[a, b]] = False
                joined.append((live[a], live[b]))
        if not joined:
            break
        for a, b in joined:
            node = n_leaves + len(sums)
            sums.append((a, b))
            live.append(node)
            for nodes in parts:
                if a in nodes and b in nodes:
                    nodes -= {a, b}
                    nodes.add(node)
        left = np.bincount([x for nodes in parts for x in nodes], minlength=n_leaves + len(sums))
        live = [x for x in live if left[x] > 1]
    first = np.searchsorted(of_term, np.arange(n_terms + 1))
    return SharedSums(first, of_leaf, times, n_leaves, sums, [sorted(x) for x in parts])


def _term_counts(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text: number of all its terms, then text, term and count for each distinct one.

    With a sorted ``vocabulary`` only its terms are returned, by their place in it.
    """
    found = split(texts, lower=True, letters=TERM_BYTES)
    text, term = np.repeat(np.arange(len(texts)), np.diff(found.first)), found.hashes
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
        known = vocabulary[place] == term
        text, term = text[known], place[known].astype(np.uint64)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return np.diff(found.first), text[at], term[at], np.diff(np.append(at, len(text)))


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), pa.array(values.astype(np.int32)))


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document with its number of terms and those of the vocabulary."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in by_bytes(batch["text"]):
                n, text, term, count = _term_counts(batch["text"][start:end], vocabulary)
                lists = [_lists(text, values, end - start) for values in (term, count)]
                yield pa.RecordBatch.from_arrays([batch["id"][start:end], pa.array(n.astype(np.int64)), *lists], names=["id", "n", "terms", "counts"])

    return stored(docs.mapInArrow(match, "id long, n long, terms array<int>, counts array<int>"), "postings")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids; equal scores by id."""
    kept = np.flatnonzero(scores > 0)
    if len(kept) > k:
        kept = kept[scores[kept] >= np.partition(scores[kept], len(kept) - k)[len(kept) - k]]
    kept = kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return scores[kept], ids[kept]


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """The best documents for the items ``rows``, each with its place in that list (``item``)."""
    _, item, term, count = _term_counts(pa.array([r.text for r in rows], pa.string()))
    vocabulary, term = np.unique(term, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item int, id long, score long")
    postings = _postings(docs, vocabulary)
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for place, df in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = share(item, term, count, len(rows), len(vocabulary))
    n_nodes = plan.n_leaves + len(plan.sums)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plan.parts)
        size = max(1, SCORES // n_nodes)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, n = part["id"].to_numpy(zero_copy_only=False), part["n"].to_numpy()
                terms, counts = (part[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
                doc = np.repeat(np.arange(len(ids)), part["terms"].value_lengths().to_numpy())
                damping = 25 + 75 * n * n_docs // n_terms if n_terms else n
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[doc]))
                # Each posting adds to every leaf of its term.
                n_own = plan.first[terms + 1] - plan.first[terms]
                entry = np.repeat(np.arange(len(terms)), n_own)
                own = np.arange(len(entry)) - np.repeat(np.cumsum(n_own) - n_own, n_own) + plan.first[terms][entry]
                sums = np.zeros((n_nodes, len(ids)), np.int64)
                np.add.at(sums.reshape(-1), plan.leaf[own] * len(ids) + doc[entry], values[entry] * plan.times[own])
                for j, (a, b) in enumerate(plan.sums, plan.n_leaves):
                    np.add(sums[a], sums[b], out=sums[j])
                for i, nodes in enumerate(plan.parts):
                    if nodes:
                        total = sums[nodes].sum(axis=0)
                        scores, found = _best(total, ids, k)
                        best[i] = _best(np.append(best[i][0], scores), np.append(best[i][1], found), k)
        places = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best]).astype(np.int32)
        scores, ids = (np.concatenate([x[i] for x in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    return postings.mapInArrow(score, "item int, id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents that match each item best: ``item``, ``rank`` (from 1), ``id`` and ``score``.

    Both tables have a ``text``. A term weighs more the fewer documents hold it, and counts less each time
    it is repeated and the longer the document is. Documents without an id take no part.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), "text").where("id is not null")
    items = stored(items.select(F.col(item_col).alias("item"), "text"), "items")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(n // ITEMS_PER_BLOCK, size // ITEM_BYTES_PER_BLOCK) + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"place int, item {items.schema['item'].dataType.simpleString()}")
        order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
        best = _search_block(docs, rows, k).withColumnRenamed("item", "place").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = best.join(F.broadcast(names), "place").select("item", "rank", "id", "score")
        found = best if found is None else found.unionByName(best)
    return found


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items, k).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
