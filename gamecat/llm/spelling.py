"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

The vocabulary is stored as a trie, and all words walk it at once. A state is
(word, position, node); each level joins all states with the edge table and
moves them on. A walk leaves the path of its own word once, by taking another
edge of a node (a letter replaced, inserted or left out), and must then follow
the rest of its word exactly. States that end on a word are its neighbours.

* Only nodes where words part are kept (forks), so a level is a fork, not a
  letter: long words and long common beginnings cost one step.
* Of two words that differ in one place, either the first or the last half is
  the same. Words therefore walk two tries, of words read forwards and of
  words read backwards, and start half way down, where few words share a node.
* Each fork knows which letters and lengths follow. Most walks end there
  before they reach the next join.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; every one of them
is a single byte in Latin-1. Null and empty texts have no words, an empty table
gives an empty result, and repeated rows count as often as they stand there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamecat.llm.tables import stored
from gamecat.llm.words import mixed, sequence_hashes

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _joined(one: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Both tables joined by a shuffle, never by sending one of them whole to every task.

    Spark judges a table by the files that it is made from. Here a small file of words becomes many times as many
    rows, which wouldn't fit in memory.
    """
    return one.hint("merge").join(other, on, how)


def _bit(letter: Column, left: Column) -> Column:
    """The bit that stands for "``letter`` comes next and ``left`` letters are left" in a fork's mask."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(letter * 7 + left, F.lit(64)).cast("int"))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's nodes from half way on, in both directions, with the letter that follows (0 at the end)."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy(zero_copy_only=False).astype(np.int64)
        forwards = np.frombuffer("".join(batch["word"].to_pylist()).encode("latin-1"), np.uint8)
        ends = np.cumsum(lengths)
        for backwards in (False, True):
            data, starts = (forwards[::-1], len(forwards) - ends) if backwards else (forwards, ends - lengths)
            first = (lengths - 1) // 2
            counts = lengths - first + 1
            word = np.repeat(np.arange(len(lengths)), counts)
            depth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[word]
            node = mixed(sequence_hashes(data.astype(np.uint64), starts[word], starts[word] + depth) + np.uint64(backwards))
            letter = np.where(depth < lengths[word], np.append(data, 0)[np.minimum(starts[word] + depth, len(data))], 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch["id"].to_numpy()[word]),
                    pa.array(np.full(len(word), backwards)),
                    pa.array(depth.astype(np.int32)),
                    pa.array(node.view(np.int64)),
                    pa.array(letter.astype(np.int32)),
                    pa.array((lengths[word] - depth).astype(np.int32)),
                ],
                names=["id", "backwards", "depth", "node", "letter", "left"],
            )


def _paths(words: DataFrame) -> DataFrame:
    """Each word as read in each direction (``text``), with the forks that it passes."""
    steps = words.select("id", "word").mapInArrow(_steps, "id long, backwards boolean, depth int, node long, letter int, left int")
    forks = steps.groupBy("node").agg(
        F.min("letter").alias("low"), F.max("letter").alias("high"), F.bit_or(_bit(F.col("letter"), F.col("left"))).alias("ahead")
    )
    passed = _joined(steps, forks.where("low < high").select("node", "ahead"), "node")
    passed = passed.groupBy("id", "backwards").agg(F.array_sort(F.collect_list(F.struct("depth", "node", "ahead"))).alias("forks"))
    text = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    return stored(_joined(words, passed, "id").select("id", "word", "n", "backwards", text.alias("text"), "forks"), "trie-paths")


def _edges(paths: DataFrame) -> DataFrame:
    """Edges from each fork: ``letter`` and ``label`` lead to the fork ``next``, or to the end of ``word``."""
    edge = paths.select("*", F.posexplode("forks").alias("at", "fork")).withColumn("next", F.get("forks", F.col("at") + 1))
    length = F.coalesce(F.col("next.depth"), F.length("text")) - F.col("fork.depth")
    label = F.substring("text", F.col("fork.depth") + 1, length)
    last = F.when(F.col("next").isNull(), F.struct("word", "n"))
    edge = edge.select(F.col("fork.node").alias("node"), label.alias("label"), F.col("next.node").alias("next"), "next.ahead", last.alias("found"))
    return stored(edge.withColumn("letter", F.left("label", F.lit(1))).dropDuplicates(["node", "letter"]), "trie-edges")


def _walk(states: DataFrame) -> DataFrame:
    """States moved over their edge: ``rest`` is what is left to read, and ``spent`` the part of the label already used."""
    label = F.substring("label", F.col("spent") + 1, F.length("label"))
    fits = F.when(F.col("found").isNotNull(), F.col("rest") == label).otherwise(F.startswith("rest", label))
    rest = F.substring("rest", F.length(label) + 1, F.length("rest"))
    goes_on = _bit(F.ascii("rest"), F.length("rest")).bitwiseAND(F.col("ahead")) != 0
    moved = states.where(fits).select("id", "backwards", "half", "found", F.col("next").alias("node"), rest.alias("rest"), "ahead")
    return moved.where(F.col("found").isNotNull() | goes_on).drop("ahead")


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` is a stored table with distinct ids (``id``), distinct ``word`` and any ``n``. Returns the
    ``id`` of one word with ``word`` and ``n`` of the other, for both directions of each pair.
    """
    paths = _paths(words)
    edges = _edges(paths)
    own = paths.select("id", "backwards", "text", F.explode("forks").alias("fork")).where(F.col("fork.depth") >= F.floor(F.length("text") / 2))
    rest = F.substring("text", F.col("fork.depth") + 1, F.length("text"))
    half = F.when(F.col("backwards"), F.reverse("text")).otherwise(F.col("text"))
    half = F.left(half, F.floor(F.length("text") / 2).cast("int"))
    leaving = own.select("id", "backwards", half.alias("half"), F.col("fork.node").alias("node"), rest.alias("own"))
    leaving = _joined(leaving, edges, "node").where(F.left("own", F.lit(1)) != F.col("letter"))
    shorter = F.substring("own", 2, F.length("own"))
    replaced, inserted, left_out = ((shorter, 1), (F.col("own"), 1), (shorter, 0))
    ways = F.array(*(F.struct(rest.alias("rest"), F.lit(spent).alias("spent")) for rest, spent in (replaced, inserted, left_out)))
    leaving = leaving.select("*", F.posexplode(ways).alias("way", "then")).where("(way = 1 or own != '') and (way = 2 or label != '')")
    level = stored(_walk(leaving.select("*", "then.rest", "then.spent")), "trie-states")
    levels = [level]
    while not level.where("found is null").isEmpty():
        going = level.where("found is null").drop("found").withColumn("letter", F.left("rest", F.lit(1)))
        level = stored(_walk(_joined(going, edges, ["node", "letter"]).withColumn("spent", F.lit(0))), "trie-states")
        levels.append(level)
    ended = reduce(DataFrame.unionByName, levels).where("found is not null")
    # Words with the same first half were found forwards already.
    new = ~F.col("backwards") | ~F.startswith("found.word", "half")
    return ended.where(new).select("id", "found.word", "found.n")


def letter_runs(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case; null for null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def group_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Frequent words with their form, and the last form of that chain.

    ``occurrences`` has one row per occurrence (``word``). Words of ``min_length`` letters that occur ``min_count``
    times are compared. A word's ``form`` is its most frequent neighbour, if that is ``ratio`` times as frequent.
    Returns ``word``, ``n``, ``n_near`` (number of neighbours), ``form``, ``form_n`` and ``root``.
    """
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    words = stored(counts.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    near = one_edit_neighbours(words).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus_n"), "word")).alias("best")
    )
    chosen = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = stored(
        _joined(words, near, "id", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, F.col("best.word")).alias("form"),
            F.when(chosen, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    # Chains grow in frequency, so they end; each round doubles the steps that a word has taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(_joined(roots, further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if roots.where("further is not null").isEmpty():
            break
        roots = roots.drop("further")
    found = _joined(formed, roots.select("word", "root"), "word", "left")
    return found.withColumn("root", F.coalesce("root", "word"))
