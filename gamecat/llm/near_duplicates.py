"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles. Documents with equal sets
are one node from the start. Each of several independent trees sends a node
down a path of minwise shingles: nodes that stay together share the smallest
shingle under each of the tree's chosen hash functions, which similar sets do
with a probability equal to their similarity. Groups that are still large
branch further, on one or two more functions each, so that similar pairs
survive on average. Small groups are compared exhaustively, on whole sets.
Groups that branching can't break up are compared in tiles, each pair of
blocks in a task of its own, so no pair is left out and no task is too large.
The number of trees follows from the similarity and the wanted recall, also
for pairs whose groups branch as often as they may.

A comparison reports only links that join parts of the group not yet joined,
so a group of n documents gives fewer than n links. Connected components of
all links are the classes of near-duplicates.

Null texts and texts without words link with nothing. A text shorter than a
shingle is one shingle. Documents without an id sort last in their class.
Repeated rows are exact copies of each other. An empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamecat.llm.tables import ROW, numbered, stored
from gamecat.llm.words import by_bytes, mixed, sequence_hashes, split, windows
from gamecat.operators.components import connected_components

FUNCTIONS = 96
DEPTH = 3
GROUP_LIMIT = 1_000
#: Shingles, 8 bytes each, that the texts of a group may have together to be compared in one task.
SHINGLE_LIMIT = 8_000_000
#: Each further one needs more trees for the same recall.
MAX_BRANCHINGS = 3
_FACTORS = np.random.default_rng(11).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for start, end in by_bytes(texts):
        words = split(texts[start:end], lower=True)
        starts, hashes = windows(words, length)
        bounds = np.searchsorted(starts, words.first)
        for i in range(end - start):
            low, high = words.first[i : i + 2]
            if 0 < high - low < length:
                yield sequence_hashes(words.hashes, np.array([low]), np.array([high]))
            else:
                yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def _signatures(sets: list[np.ndarray]) -> list[bytes]:
    """For each set that isn't empty, the smallest value under every hash function, 4 bytes each."""
    values = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets)])[:-1]
    smallest = [np.minimum.reduceat(values * factor, at) >> np.uint64(32) for factor in _FACTORS]
    return [x.tobytes() for x in np.stack(smallest, axis=1).astype(">u4")]


def _digests(length: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in by_bytes(batch["text"]):
                sets = list(shingle_sets(batch["text"][start:end], length))
                filled = [x for x in sets if len(x)]
                signatures = iter(_signatures(filled) if filled else [])
                names = [np.array([mixed(x).sum(), mixed(~x).sum()]).tobytes() if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[ROW][start:end],
                        batch["id"][start:end],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.array([next(signatures) if len(x) else None for x in sets], pa.binary()),
                    ],
                    [ROW, "id", "n_shingles", "set", "signature"],
                )

    return digest


def _sets_by_path(length: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in by_bytes(batch["text"]):
                part = batch.slice(start, end - start)
                paths = part["paths"]
                counts = paths.value_lengths().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(part)), counts)
                sets = pa.array([x.tobytes() for x in shingle_sets(part["text"], length)], pa.binary())
                for at in range(0, len(rows), 1_000):
                    own = pa.array(rows[at : at + 1_000])
                    columns = [paths.flatten()[at : at + 1_000], part["node"].take(own), sets.take(own)]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "node", "shingles"])

    return shingle


def joining_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets whose similarity is at least ``percent`` / 100, leaving out those within joined parts."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, own = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(own, kind="stable")
    holders, first = owner[order], np.searchsorted(own[order], np.arange(len(values) + 1))
    part = np.arange(len(sets))
    at = np.cumsum(sizes) - sizes
    for i in range(len(sets) - 1):
        if (part[i:] == part[i]).all():
            continue
        mine = own[at[i] : at[i] + sizes[i]]
        lengths = first[mine + 1] - first[mine]
        places = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        close = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        for j in close[close > i]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                yield i, int(j)


def _links(percent: int):
    def compare(rows: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
        sets = [np.frombuffer(x, np.uint64) for _, x in rows]
        return [(rows[i][0], rows[j][0]) for i, j in joining_links(sets, percent)] if len(rows) > 1 else []

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, rows, found = None, [], []
        for batch in batches:  # sorted by path
            for now, node, shingles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now != path:
                    found += compare(rows)
                    path, rows = now, []
                rows.append((node, shingles))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["src", "dst"])
            found = []
        found = compare(rows)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    return link


def _minwise(function: Column | int) -> Column:
    return F.substring(F.col("signature"), F.lit(function) * 4 + 1, F.lit(4))


def _branches(similarity: float) -> Column:
    """Further paths of a group: one more function, and a second as often as keeps similar pairs alive."""
    chosen = [F.pmod(F.xxhash64("path", F.lit(k)), F.lit(FUNCTIONS)).cast("int") for k in (0, 1)]
    paths = [F.xxhash64("path", function, _minwise(function)) for function in chosen]
    twice = F.pmod(F.xxhash64("path", F.lit(2)), F.lit(1_000)) < F.lit(1_000 / similarity - 1_000)
    return F.explode(F.when(twice, F.array(*paths)).otherwise(F.array(paths[0])))


def _tiles(sizes: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """Large groups cut into blocks, with a path for each pair of blocks."""
    n_blocks = F.greatest(F.ceil(F.col("n") / limit), F.ceil(F.col("total") / SHINGLE_LIMIT))
    blocks = members.join(sizes.select("path", n_blocks.alias("blocks")), "path")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = blocks.select("path", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return blocks.select(F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("path"), "node")


def _meeting_chance(similarity: float) -> float:
    """Least chance that a pair stays together in one tree, through its first functions and all branchings."""
    lost, twice = 0.0, 1 / similarity - 1
    for _ in range(MAX_BRANCHINGS):
        path_lost = 1 - similarity * (1 - lost)
        lost = (1 - twice) * path_lost + twice * path_lost**2
    return similarity**DEPTH * (1 - lost)


def candidate_groups(nodes: DataFrame, similarity: float, recall: float, limit: int) -> DataFrame:
    """Groups (``path``) of nodes to compare, from columns ``node``, ``signature`` and ``n_shingles``."""
    trees = math.ceil(math.log(1 - recall) / math.log(1 - _meeting_chance(similarity)))
    if trees * DEPTH > FUNCTIONS:
        raise ValueError(f"recall {recall} at similarity {similarity} needs more than {FUNCTIONS} hash functions")
    paths = [F.xxhash64(F.lit(t), *(_minwise(t * DEPTH + k) for k in range(DEPTH))) for t in range(trees)]
    members = nodes.select("node", "n_shingles", F.explode(F.array(*paths)).alias("path"))
    groups = []
    for level in range(MAX_BRANCHINGS + 1):
        sizes = members.groupBy("path").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.bit_xor(F.xxhash64("node")).alias("who")
        )
        sizes = sizes.where("n > 1").withColumn("small", (F.col("n") <= limit) & (F.col("total") <= SHINGLE_LIMIT))
        # Trees often find the same group. One that is compared now is compared once. One that branches
        # does so in each tree on its own, as a pair has its chance in every tree.
        compared = F.col("small") | F.lit(level == MAX_BRANCHINGS)
        sizes = sizes.withColumn("tree", F.when(~compared, F.col("path")))
        sizes = sizes.groupBy("n", "total", "who", "small", "tree").agg(F.min("path").alias("path"))
        sizes = stored(sizes.select("path", "n", "total", "small"), "near-duplicates")
        groups.append(members.join(sizes.where("small").select("path"), "path").select("path", "node"))
        large = sizes.where("not small")
        if large.isEmpty():
            break
        if level == MAX_BRANCHINGS:
            groups.append(_tiles(large, members, limit))
            break
        members = members.join(large.select("path"), "path").join(nodes.select("node", "signature"), "node")
        members = stored(members.select("node", "n_shingles", _branches(similarity).alias("path")), "near-duplicates")
    out = groups[0]
    for more in groups[1:]:
        out = out.unionByName(more)
    return out


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle: int = 5,
    text_col: str = "text",
    id_col: str = "doc_id",
    recall: float = 0.99999,
    group_limit: int = GROUP_LIMIT,
    into: str = "near",
) -> DataFrame:
    """Add ``into``: n_shingles, component (smallest id in the class) and kept (true for one document of each class).

    Two documents are linked when they share at least ``percent`` per cent of the shingles that either has.
    ``recall`` is the least chance that a linked pair meets in some tree.
    """
    keyed = numbered(docs)
    rows = keyed.select(ROW, F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema[ROW], rows.schema["id"]]).add("n_shingles", "long").add("set", "binary").add("signature", "binary")
    digests = stored(rows.mapInArrow(_digests(shingle), schema), "near-duplicates")
    best = F.min(F.struct(F.col("id").isNull().alias("last"), "id", ROW))
    by_set = digests.where("set is not null").groupBy("set")
    nodes = by_set.agg(best.alias("best"), F.min(F.struct(ROW, "signature", "n_shingles")).alias("one"))
    nodes = stored(nodes.select("set", "best", F.col(f"one.{ROW}").alias("node"), "one.signature", "one.n_shingles"), "near-duplicates")

    groups = candidate_groups(nodes.select("node", "signature", "n_shingles"), percent / 100, recall, group_limit)
    paths = groups.groupBy("node").agg(F.collect_list("path").alias("paths"))
    texts = rows.join(paths, F.col(ROW) == F.col("node")).select("node", "text", "paths")
    sets = texts.mapInArrow(_sets_by_path(shingle), "path long, node long, shingles binary")
    links = sets.repartition("path").sortWithinPartitions("path").mapInArrow(_links(percent), "src long, dst long")
    classes = connected_components(links).withColumnRenamed("id", "node")

    joined = nodes.select("set", "best", "node").join(classes, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    firsts = joined.groupBy("component").agg(F.min("best").alias("first"))
    of_set = joined.join(firsts, "component").select("set", "first")
    placed = digests.select(ROW, "id", "n_shingles", "set").join(of_set, "set", "left")
    found = placed.select(
        F.col(ROW).alias("__of"),
        F.struct(
            "n_shingles",
            F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component"),
            F.coalesce(F.col(f"first.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"),
        ).alias(into),
    )
    return keyed.drop(into).join(found, F.col(ROW) == F.col("__of")).drop(ROW, "__of")


def near_duplicate_documents(spark: SparkSession, data_dir: str, percent: int = 85, shingle: int = 3) -> DataFrame:
    """Class of near-duplicates of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = group_near_duplicates(docs, percent, shingle)
    return found.select("doc_id", "near.n_shingles", F.col("near.component").alias("component_id"), "near.kept")
