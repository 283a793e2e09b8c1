"""The most similar vectors of each vector, by cosine, for sparse vectors of weighted words.

All vectors are compared, and the results are exact. What is stored on the way grows with the vectors, not with
the pairs that share a word:

1. Words are split into rare ones and common ones. Vectors that share a rare word are joined on it, which gives
   the part of their similarity that comes from such words. A word is rare only as long as these joins give a
   bounded number of pairs for each vector.
2. Vectors are dealt into blocks of a bounded size. Each task compares two blocks by their common words, as a
   product of two matrices, adds the parts from rare words and keeps the nearest few of each vector.
3. The nearest of all blocks are merged.

Equal vectors are compared once, however many rows have them. The join on a rare word is split into parts of a
bounded number of rows, so that it is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamecat.operators.ranking import top_k_per_group
from gamecat.session import ensure_checkpoint_dir

ROWS_PER_PART = 2_000
ROWS_PER_BLOCK = 4_000
#: Pairs that the joins on rare words may give for each vector.
PAIRS_PER_VECTOR = 500
#: Words that a task multiplies at once.
WORDS_AT_ONCE = 1_024


def _unit(terms: Column) -> Column:
    """``terms`` scaled to length 1 and sorted by word."""
    length = F.sqrt(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
    return F.array_sort(F.transform(terms, lambda t: F.struct(t["word"].alias("word"), (t["weight"] / length).alias("weight"))))


def _most_common(words: DataFrame, n_vectors: int, share: float) -> int:
    """Number of vectors from which on a word is common.

    Common words hold at most ``share`` of all weight, or more if the others would give too many pairs.
    """
    n = F.col("n").cast("double")
    sizes = words.groupBy(F.floor(F.log2("n") * 4).alias("size")).agg(
        F.min("n").alias("least"), F.sum("squares").alias("squares"), F.sum(n * n / 2).alias("pairs")
    )
    sizes = sizes.orderBy(F.desc("size")).collect()  # a few rows for each doubling of the number of vectors
    least, held, pairs = n_vectors + 1, 0.0, sum(row.pairs for row in sizes)
    for row in sizes:
        held += row.squares
        if held > share * n_vectors and pairs <= PAIRS_PER_VECTOR * n_vectors:
            break
        least, pairs = row.least, pairs - row.pairs
    return least


def _shared(postings: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that share a word, with the ``part`` of their similarity that these words give."""
    parts = F.floor(F.col("n") / ROWS_PER_PART).cast("int")
    one = postings.select("word", F.pmod(F.xxhash64("bag"), parts + 1).cast("int").alias("salt"), F.col("bag").alias("a"), F.col("weight").alias("wa"))
    other = postings.select("word", F.explode(F.sequence(F.lit(0), parts)).alias("salt"), F.col("bag").alias("b"), F.col("weight").alias("wb"))
    return one.join(other, ["word", "salt"]).where("a < b").groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("part"))


def _products(one: pa.Table, other: pa.Table) -> np.ndarray:
    """Inner products of all rows of ``one`` with all rows of ``other``, both with ``words`` (numbers) and ``weights``."""
    row, word, weight = [], [], []
    for side in (one, other):
        row.append(np.repeat(np.arange(len(side)), pc.list_value_length(side["words"]).to_numpy()))
        word.append(pc.list_flatten(side["words"]).to_numpy())
        weight.append(pc.list_flatten(side["weights"]).to_numpy())
    both = np.intersect1d(*word)
    total = np.zeros((len(one), len(other)))
    for at in range(0, len(both), WORDS_AT_ONCE):
        chosen = both[at : at + WORDS_AT_ONCE]
        dense = []
        for side, r, w, x in zip((one, other), row, word, weight):
            place = np.minimum(np.searchsorted(chosen, w), len(chosen) - 1)
            here = chosen[place] == w
            matrix = np.zeros((len(side), len(chosen)))
            matrix[r[here], place[here]] = x[here]
            dense.append(matrix)
        total += dense[0] @ dense[1].T
    return total


def _compare_blocks(k: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]:
    """A function that finds the ``k`` nearest of each vector of two blocks in the other block."""

    def compare(blocks: tuple[pa.Scalar, ...], vectors: pa.Table, parts: pa.Table) -> pa.Table:
        vectors, within = vectors.sort_by("bag"), blocks[0] == blocks[1]
        sides = [vectors.filter(pc.equal(vectors["block"], block)) for block in blocks]
        bags = [side["bag"].combine_chunks() for side in sides]
        total = _products(*sides)
        for a, b in (("a", "b"), ("b", "a")):  # either may be in the first block; within one block both are
            rows, columns = pc.index_in(parts[a], bags[0]), pc.index_in(parts[b], bags[1])
            here = pc.and_(pc.is_valid(rows), pc.is_valid(columns))
            total[rows.filter(here).to_numpy(), columns.filter(here).to_numpy()] += parts["part"].filter(here).to_numpy()
        if within:
            np.fill_diagonal(total, 0.0)
        found = [pa.table({"x": bags[0][:0], "y": bags[0][:0], "similarity": np.zeros(0)})]
        for x, y, similarity in [(*bags, total)] if within else [(*bags, total), (*bags[::-1], total.T)]:
            for at in range(0, len(x) if len(y) else 0, 500):
                some = similarity[at : at + 500]
                best = np.argpartition(some, -min(k, len(y)), axis=1)[:, -min(k, len(y)) :]
                row = np.repeat(np.arange(len(some)), best.shape[1])
                value = some[row, best.ravel()]
                near = value > 0
                found.append(pa.table({"x": x.take(pa.array(row[near] + at)), "y": y.take(pa.array(best.ravel()[near])), "similarity": value[near]}))
        return pa.concat_tables(found)

    return compare


def most_similar(vectors: DataFrame, k: int, common_share: float = 0.05) -> DataFrame:
    """The ``k`` rows most similar to each row: ``id``, ``rank`` (from 1), ``other`` and their ``similarity``.

    ``vectors`` has a unique ``id`` and ``terms``, an array of (``word``, ``weight``) with positive weights and
    no word twice. Rows with a similarity of 0 aren't returned.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(F.size("terms") > 0).select("id", _unit(F.col("terms")).alias("terms"))
    rows = rows.withColumn("key", F.sha2(F.to_json("terms"), 256)).checkpoint()
    bags = rows.join(rows.groupBy("key").agg(F.min("id").alias("bag")), "key")
    members = bags.select("bag", "id").checkpoint()
    postings = bags.where("id = bag").select("bag", F.explode("terms").alias("term")).select("bag", "term.*")
    words = postings.groupBy("word").agg(F.count("*").alias("n"), F.sum(F.col("weight") * F.col("weight")).alias("squares"))
    words = words.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    n_bags = members.where("id = bag").count()
    common_from = _most_common(words, n_bags, common_share)
    postings = postings.join(words.select("word", "n", "number"), "word").checkpoint()

    n_blocks = -(-n_bags // ROWS_PER_BLOCK) or 1

    def block(bag: str) -> Column:
        return F.pmod(F.xxhash64(bag), F.lit(n_blocks)).cast("int")

    # Vectors without common words are there, too: they may be near by their rare ones.
    common = F.collect_list(F.when(F.col("n") >= common_from, F.struct("number", "weight")))
    blocks = postings.groupBy("bag").agg(common.alias("terms")).withColumn("block", block("bag"))
    blocks = blocks.select("bag", "block", F.col("terms.number").alias("words"), F.col("terms.weight").alias("weights"))
    blocks = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    blocks = blocks.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")
    parts = _shared(postings.where(F.col("n") < common_from))
    parts = parts.withColumns({"low": F.least(block("a"), block("b")), "high": F.greatest(block("a"), block("b"))})
    id_type = vectors.schema["id"].dataType.simpleString()
    compared = blocks.groupBy("low", "high").cogroup(parts.groupBy("low", "high")).applyInArrow(
        _compare_blocks(k), f"x {id_type}, y {id_type}, similarity double"
    )
    near = top_k_per_group(compared, ["x"], [F.desc("similarity"), F.col("y")], k).select("x", "y", "similarity")

    # Back from distinct vectors to rows: k + 1 rows of a vector are enough for any other row.
    shown = top_k_per_group(members, ["bag"], [F.col("id")], k + 1).select(F.col("bag").alias("y"), F.col("id").alias("other"))
    same = members.select(F.col("bag").alias("x"), F.col("bag").alias("y"), F.lit(1.0).alias("similarity")).distinct()
    choices = members.withColumnRenamed("bag", "x").join(near.union(same), "x").join(shown, "y").where("id != other")
    ranked = top_k_per_group(choices, ["id"], [F.desc("similarity"), F.col("other")], k)
    return ranked.select("id", "rank", "other", "similarity")
