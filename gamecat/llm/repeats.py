"""Removing passages that occur more than once in a corpus.

A window of ``window`` words that occurs twice always holds a whole block of
half its length that starts at a multiple of that length in the other place.
So only such blocks are indexed, and the window of a block's length that
starts at each word is looked up among them. Around each hit, the full
windows that contain it are compared by their hashes; those that occur
elsewhere join up to the maximal repeats, and their words are removed.

Documents are dealt to chunks, and hashes to buckets, that each fit in a
task. A chunk sends every bucket its distinct hashes in one row, so a passage
that thousands of documents share counts once for each chunk. Hashes of full
windows have 64 bits.

Words are separated by spaces, tabs and line breaks and otherwise compared
as they are. Null and empty texts have no words. Repeated rows are copies of
each other, so a text of at least ``window`` words is removed from all of
them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamecat.llm.tables import ROW, numbered
from gamecat.llm.words import Words, by_bytes, split, windows

CHUNK_BYTES = 16 << 20
_SENT = "bucket int, chunk int, width int, hashes binary, again binary, blocks binary"
_FOUND = "chunk int, bucket int, hashes binary"
_RESULT = "n_words long, n_removed long, text string"


def _slices(table: pa.Table, text_col: str) -> Iterator[tuple[pa.Array, Words]]:
    """Parts of the documents of a chunk, with their words."""
    for docs in table["doc"].chunks:
        texts = docs.field(text_col) if docs.offset == 0 else pa.compute.struct_field(docs, text_col)
        for start, end in by_bytes(texts):
            yield docs[start:end], split(texts[start:end])


def _packed(chunk: int, buckets: np.ndarray, hashes: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """One row for each bucket: distinct hashes, those met more than once, and those of blocks."""
    order = np.lexsort((hashes, buckets))
    buckets, hashes, blocks = buckets[order], hashes[order], blocks[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
    first = np.flatnonzero(new)
    again = np.diff(np.append(first, len(hashes))) > 1
    anchor = np.logical_or.reduceat(blocks, first) if len(first) else blocks
    buckets, hashes = buckets[first], hashes[first]
    names, at = np.unique(buckets, return_index=True)
    ends = np.append(at, len(hashes))[1:]
    rows = [
        (hashes[a:b].tobytes(), hashes[a:b][again[a:b]].tobytes(), hashes[a:b][anchor[a:b]].tobytes())
        for a, b in zip(at, ends, strict=True)
    ]
    binaries = [pa.array([row[k] for row in rows], pa.binary()) for k in range(3)]
    same = [pa.array(np.full(len(names), x, np.int32)) for x in (chunk, hashes.dtype.itemsize)]
    return pa.Table.from_arrays([pa.array(names.astype(np.int32)), *same, *binaries], ["bucket", "chunk", "width", "hashes", "again", "blocks"])


def _repeated(table: pa.Table) -> pa.Table:
    """Hashes of a bucket that are those of a block and occur at least twice, for each chunk that has them."""
    kind = {4: np.uint32, 8: np.uint64}[table["width"][0].as_py()]
    each, again, blocks = (
        [np.frombuffer(x.as_py(), kind) for x in table[c]] for c in ("hashes", "again", "blocks")
    )
    values, counts = np.unique(np.concatenate(each), return_counts=True)
    found = np.intersect1d(np.union1d(values[counts > 1], np.concatenate(again)), np.concatenate(blocks))
    kept = [np.intersect1d(x, found, assume_unique=True) for x in each]
    some = np.array([len(x) > 0 for x in kept], bool)
    own = table.filter(pa.array(some))
    hashes = pa.array([x.tobytes() for x in kept if len(x)], pa.binary())
    return pa.Table.from_arrays([own["chunk"], own["bucket"], hashes], ["chunk", "bucket", "hashes"])


def _sought(found: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    each = [np.frombuffer(x.as_py(), kind) for x in found["hashes"]]
    buckets = np.repeat(found["bucket"].to_numpy().astype(np.uint64), [len(x) for x in each])
    return buckets, np.concatenate([np.zeros(0, kind), *each])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text", into: str = "cleaned") -> DataFrame:
    """Add ``into``: n_words, n_removed and text, the words left after removal joined by single spaces."""
    spark = docs.sparkSession
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(size // CHUNK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    held = numbered(docs.withColumn(text_col, F.col(text_col).cast("string")))
    held = held.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != into)).alias("doc"),
        F.pmod(F.xxhash64(ROW), F.lit(parts)).cast("int").alias("chunk"),
    )
    held = held.repartition(parts, "chunk")

    def keys(hashes: np.ndarray) -> np.ndarray:
        """Bucket in the upper half, and 32 bits of the hash in the lower."""
        return ((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)

    def send_blocks(table: pa.Table) -> pa.Table:
        sent = [(np.zeros(0, np.uint64), np.zeros(0, bool))]
        for _, words in _slices(table, text_col):
            starts, hashes = windows(words, block)
            begin = np.repeat(words.first[:-1], np.diff(words.first))[starts]
            sent.append((keys(hashes), (starts - begin) % block == 0))
        key, aligned = (np.concatenate([x[k] for x in sent]) for k in (0, 1))
        return _packed(table["chunk"][0].as_py(), key >> np.uint64(32), key.astype(np.uint32), aligned)

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        bucket, low = _sought(found, np.uint32)
        anchors = np.sort(bucket << np.uint64(32) | low)
        sent = [np.zeros(0, np.uint64)]
        for _, words in _slices(table, text_col) if len(anchors) else ():
            starts, hashes = windows(words, block)
            hits = np.zeros(len(words.hashes) + 1, np.int64)
            hits[starts + 1] = _among(keys(hashes), anchors)
            hits = np.cumsum(hits)
            starts, hashes = windows(words, window)
            sent.append(hashes[hits[starts + window - block + 1] > hits[starts]])
        hashes = np.concatenate(sent)
        return _packed(table["chunk"][0].as_py() if len(table) else 0, hashes % np.uint64(parts), hashes, np.ones(len(hashes), bool))

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        repeats = np.sort(_sought(found, np.uint64)[1])
        out = []
        for rows, words in _slices(table, text_col):
            starts, hashes = windows(words, window)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            starts = starts[_among(hashes, repeats)]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + window, -1)
            out.append(pa.Table.from_arrays([rows, _kept(words, np.cumsum(edges)[:-1] == 0)], ["doc", into]))
        return pa.concat_tables(out)

    def by(df: DataFrame, key: str, run: Callable, schema: str) -> DataFrame:
        return df.groupBy(key).applyInArrow(run, schema)

    anchors = by(by(held, "chunk", send_blocks, _SENT), "bucket", _repeated, _FOUND)
    candidates = held.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInArrow(extend, _SENT)
    repeats = by(candidates, "bucket", _repeated, _FOUND)
    schema = T.StructType([held.schema["doc"]]).add(into, T.StructType.fromDDL(_RESULT))
    done = held.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(remove, schema)
    return done.select("doc.*", into)


def _kept(words: Words, keep: np.ndarray) -> pa.Array:
    """Counts and remaining text of each document; words are joined by one space."""
    total = np.concatenate([[0], np.cumsum(keep)])[words.first]
    starts, ends = words.starts[keep], words.ends[keep]
    joined = np.ones(len(starts), np.int64)
    joined[total[:-1][total[:-1] < total[1:]]] = 0
    lengths = ends - starts + joined
    stops = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.repeat(starts - joined - stops[:-1], lengths) + np.arange(stops[-1])]
    data[stops[:-1][joined == 1]] = 32
    bounds = stops[total].astype(np.int32)
    texts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    n_words = np.diff(words.first)
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_words - np.diff(total)), texts], ["n_words", "n_removed", "text"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many stand in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2("cleaned.text", 256).alias("kept_sha256")
    return remove_repeats(docs).select("doc_id", "cleaned.n_words", "cleaned.n_removed", kept)
