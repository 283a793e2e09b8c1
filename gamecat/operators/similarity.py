"""Exact set-similarity self-joins (Jaccard) on partition signatures.

Two similar sets differ in few words. When all words are dealt by hash to one
part more than the words that two sets may differ in, the sets hold the same
words in at least one part. A set therefore gets one signature for each part,
and only sets with a signature in common are compared (Arasu, Ganti, Kaushik,
"Efficient Exact Set-Similarity Joins", VLDB 2006). A part holds about nine
words at a similarity of 0.9, so a common signature is far more selective than
a common word, however small the vocabulary is.

The number of parts depends on the sets' size. Sizes are cut into classes such
that similar sets lie in the same class or in neighbouring ones; a set gets
signatures for its own class and for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamecat.session import ensure_checkpoint_dir


def _keyed_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ``id`` with the smallest id that has the same set (``rep``), and the distinct sets."""
    ensure_checkpoint_dir(sets.sparkSession)
    # Materialised once, as recomputing the sets would split every text again.
    keyed = sets.select(
        "id", "words", F.size("words").alias("n"), F.sha2(F.array_join(F.array_sort("words"), " "), 256).alias("set_key")
    ).checkpoint(eager=True)
    reps = keyed.groupBy("set_key").agg(F.min("id").alias("rep"))
    members = keyed.join(reps, "set_key").checkpoint(eager=True)
    return members.select("id", "rep"), members.where(F.col("id") == F.col("rep")).select("rep", "words", "n")


def _signatures(distinct_sets: DataFrame, num: int, den: int) -> DataFrame:
    """Signatures (``key``) of each set, ``rep`` and ``n``."""
    largest = distinct_sets.agg(F.max("n")).first()[0] or 1
    firsts = [1]  # smallest size of each class
    while len(firsts) < 4 or firsts[-3] <= largest:
        firsts.append(firsts[-1] * den // num + 1)
    parts = [2 * (after - 1) * (den - num) // (den + num) + 1 for after in firsts[1:]]

    own = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first <= F.col("n"))) - 1
    classed = distinct_sets.withColumn("class", F.explode(F.array(own, own + 1)))
    classed = classed.withColumn("parts", F.get(F.array(*map(F.lit, parts)), F.col("class")))

    def piece(part, value):
        return F.struct(part.cast("int").alias("part"), value.cast("long").alias("hash"))

    # Every part has a piece of its own, so that parts without words get a signature too.
    words = F.transform("words", lambda w: piece(F.pmod(F.xxhash64(w), F.col("parts")), F.xxhash64(w)))
    empty = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: piece(part, F.lit(0)))
    pieces = classed.select("rep", "n", "class", F.explode(F.concat(words, empty)).alias("piece"))
    # A set's pieces lie in one task, so that they are combined before the shuffle.
    signed = pieces.groupBy("rep", "n", "class", "piece.part").agg(
        F.bit_xor("piece.hash").alias("once"), F.bit_xor(F.xxhash64("piece.hash")).alias("twice")
    )
    return signed.select("rep", "n", F.xxhash64("class", "part", "once", "twice").alias("key"))


def _similar(pairs: DataFrame, distinct_sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs ``(a, b, na, nb)`` whose sets have Jaccard >= num/den, with their ``similarity``."""

    def words(of: str) -> DataFrame:
        return distinct_sets.select(F.col("rep").alias(of), F.col("words").alias(f"words_{of}"))

    sized = pairs.where((F.col("nb") * den >= F.col("na") * num) & (F.col("na") * den >= F.col("nb") * num)).distinct()
    both = sized.join(words("a"), "a").join(words("b"), "b")
    common = both.select("a", "b", "na", "nb", F.size(F.array_intersect("words_a", "words_b")).alias("common"))
    union = F.col("na") + F.col("nb") - F.col("common")
    return common.where(F.col("common") * den >= union * num).select("a", "b", (F.col("common") / union).alias("similarity"))


def jaccard_links(sets: DataFrame, threshold_num: int = 9, threshold_den: int = 10) -> DataFrame:
    """Pairs ``(src, dst)`` of similar sets that connect all sets that chains of similar pairs connect.

    ``sets`` has ``id`` (orderable, unique) and ``words`` (array of distinct
    strings without spaces). Exact copies are linked to their smallest id. The
    sets that share a signature are compared with the smallest id among them
    first; only those that aren't similar to it are compared with the others.
    So a large group of near copies costs one pass, not all its pairs. See
    ``jaccard_pairs`` for every pair.
    """
    members, distinct_sets = _keyed_sets(sets)
    copies = members.where(F.col("id") != F.col("rep")).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    keys = _signatures(distinct_sets, threshold_num, threshold_den).checkpoint(eager=True)
    groups = keys.groupBy("key").agg(F.min(F.struct("rep", "n")).alias("pivot"), F.count("*").alias("size")).where("size > 1")
    grouped = keys.join(groups, "key").where(F.col("rep") != F.col("pivot.rep"))
    grouped = grouped.select("key", "rep", "n", F.col("pivot.rep").alias("a"), F.col("pivot.n").alias("na")).checkpoint(eager=True)

    to_pivot = grouped.select("a", F.col("rep").alias("b"), "na", F.col("n").alias("nb"))
    near = _similar(to_pivot, distinct_sets, threshold_num, threshold_den).select("a", "b").checkpoint(eager=True)
    known = near.select(F.col("a").alias("near_a"), F.col("b").alias("near_b"))
    far = grouped.join(known, (F.col("a") == F.col("near_a")) & (F.col("rep") == F.col("near_b")), "left_anti")
    far = far.select("key", F.struct("rep", "n").alias("one"))
    pairs = far.join(grouped.select("key", F.struct("rep", "n").alias("other")), "key").where("one.rep != other.rep")
    pairs = pairs.select(F.least("one", "other").alias("x"), F.greatest("one", "other").alias("y"))
    pairs = pairs.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb"))
    others = _similar(pairs, distinct_sets, threshold_num, threshold_den).select("a", "b")
    return copies.union(near).union(others)


def jaccard_pairs(sets: DataFrame, threshold_num: int = 9, threshold_den: int = 10) -> DataFrame:
    """Every pair of ids (``a`` < ``b``) whose sets have Jaccard >= num/den, with their ``similarity``.

    Takes ``sets`` as ``jaccard_links`` does. Distinct sets are compared once,
    however many ids have them. The result holds all pairs within a group of
    copies, so it grows with the square of such a group.
    """
    members, distinct_sets = _keyed_sets(sets)
    keys = _signatures(distinct_sets, threshold_num, threshold_den).checkpoint(eager=True)
    one = keys.select("key", F.col("rep").alias("a"), F.col("n").alias("na"))
    other = keys.select("key", F.col("rep").alias("b"), F.col("n").alias("nb"))
    pairs = one.join(other, "key").where("a < b").select("a", "b", "na", "nb")
    similar = _similar(pairs, distinct_sets, threshold_num, threshold_den)
    same = distinct_sets.select(F.col("rep").alias("a"), F.col("rep").alias("b"), F.lit(1.0).alias("similarity"))
    similar = similar.union(same)
    of_a = members.select(F.col("id").alias("id_a"), F.col("rep").alias("a"))
    of_b = members.select(F.col("id").alias("id_b"), F.col("rep").alias("b"))
    both = similar.join(of_a, "a").join(of_b, "b").where((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
    return both.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "similarity")
