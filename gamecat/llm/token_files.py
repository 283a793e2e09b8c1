"""Token ids of whole texts in binary files that give any token without decoding its neighbours.

A file holds directly addressable codes. Every id is cut into bytes, lowest
first. Level 0 has the lowest byte of all ids, and a bitmap of those that need
more; level 1 has the next byte of just these, and so on. With the number of
marked bits before each block of 512 (the rank directory), the place of an id
on the next level is known at once: a token costs a few small reads, wherever
it stands. Frequent tokens have low ids and take one byte.

Documents are sorted by id over all tasks; each task encodes its share and
writes files of about ``TOKENS_PER_FILE`` tokens, whole documents each. Names
are new for each attempt, and the files that count are listed in a table that
Spark commits, so a lost executor leaves at most a file that nobody reads.

Layout, in little-endian 64-bit numbers unless stated: the format's mark, number
of documents, of tokens and of levels; each level's size; the documents' ids and
ends; then for each level its rank directory, its bitmap (lowest bit first) and
its bytes, each padded to 8 bytes.

Null and empty texts hold just the end mark, if there is one. Rows without an id
are left out; repeated ids keep a place for each row.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.llm.tables import stored
from gamecat.llm.words import by_bytes
from gamecat.session import work_dir

MARK = int.from_bytes(b"TOKENS01", "little")
BLOCK = 512
TOKENS_PER_FILE = 8 << 20
REMEMBERED_PIECES = 1_000_000
#: Longer pieces are encoded each time.
LONGEST_REMEMBERED = 64
#: A space between white space, or at the end after it: it may share a token with what stands before.
INNER_SPACE = re.compile(r"\s (?!\S)")
#: Marks that are tokens of their own after a word, at the end of a piece.
MARKS = (".", ",", ";", ":", "!", "?")
FILES = pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64()), ("n_docs", pa.int64())])


def _padded(data: np.ndarray) -> bytes:
    raw = np.ascontiguousarray(data).tobytes()
    return raw + bytes(-len(raw) % 8)


def pack(ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """A file's content: token ``ids`` of documents that end at ``ends``."""
    levels, sizes, rest = [], [], ids.astype(np.uint32)
    while len(rest) or not sizes:
        more = rest > 255
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64))]) if len(more) else np.zeros(1)
        levels += [_padded(ranks.astype(np.int64)), _padded(np.packbits(more, bitorder="little")), _padded(rest.astype(np.uint8))]
        sizes.append(len(rest))
        rest = rest[more] >> np.uint32(8)
    head = np.array([MARK, len(doc_ids), len(ids), len(sizes), *sizes], np.int64)
    return b"".join([head.tobytes(), _padded(doc_ids.astype(np.int64)), _padded(ends.astype(np.int64)), *levels])


class TokenFile:
    """Reads a file through ``read(offset, size)``, which returns bytes."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self.read = read
        mark, self.n_docs, self.n_tokens, n_levels = self._numbers(0, 4)
        if mark != MARK:
            raise ValueError("not a token file")
        self.sizes = self._numbers(32, n_levels)
        self.docs_at = 32 + 8 * int(n_levels)
        at, self.levels = self.docs_at + 16 * int(self.n_docs), []
        for size in self.sizes.tolist():
            bits = at + 8 * (-(-size // BLOCK) + 1)
            data = bits + (-(-size // 8) + 7) // 8 * 8
            self.levels.append((at, bits, data))
            at = data + (size + 7) // 8 * 8

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.read(at, 8 * int(n)), np.int64)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents, and where each ends."""
        both = self._numbers(self.docs_at, 2 * self.n_docs)
        return both[: self.n_docs], both[self.n_docs :]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Token ids at the places ``start:end``; reads only their own bytes, and up to a block of bits for each level."""
        out = np.zeros(end - start, np.uint32)
        own = np.arange(end - start)
        for level, (ranks, bits, data) in enumerate(self.levels):
            if start >= end:
                break
            out[own] |= np.frombuffer(self.read(data + start, end - start), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            block = start // BLOCK
            low = block * BLOCK
            marked = np.unpackbits(np.frombuffer(self.read(bits + low // 8, -(-end // 8) - low // 8), np.uint8), bitorder="little")
            more = marked[start - low : end - low].astype(bool)
            start = int(self._numbers(ranks + 8 * block, 1)[0]) + int(marked[: start - low].sum())
            own = own[more]
            end = start + len(own)
        return out


class _Letters(dict):
    """What a byte-level tokenizer makes of each letter before its model sees it."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class _Encoder:
    """Token ids under one tokenizer, with the ids of recent pieces of text at hand.

    In byte-level tokenizers a space begins a new token unless it stands between white space, so
    texts are cut there. Pieces of letters, and the mark that may follow them, go to the model
    without the cost of an encoding for each. Other tokenizers encode every text in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.letters = _Letters(self.tokenizer.pre_tokenizer)
        self.by_piece = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None
        probe = ["It's 1 a,b \n\n c  d\t e\n f !? g \n", " Été, a.", "Ab;"]
        self.by_piece = self.by_piece and self.encode(probe) == self._ids(probe)
        self.known = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        rest, tokenize = [], self.tokenizer.model.tokenize
        for piece in pieces:
            word, mark = (piece[:-1], piece[-1]) if piece[-1:] in MARKS else (piece, "")
            if word[word[:1] == " " :].isalpha():
                ids = [x.id for x in tokenize(word.translate(self.letters))]
                self.known[piece] = array("I", ids + [x.id for x in tokenize(mark)] if mark else ids).tobytes()
            else:
                rest.append(piece)
        self.known.update(zip(rest, self._ids(rest), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_piece:
            return self._ids(texts)
        cut = [[text] if "\0" in text or INNER_SPACE.search(text) else text.replace(" ", "\0 ").split("\0") for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {}
            new = list(set().union(*cut))
        for at in range(0, len(new), 10_000):
            self._learn(new[at : at + 10_000])
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """Write the token ids of each document's ``text``, by ascending id, to files in ``folder``.

    ``tokenizer`` is a tokenizers JSON file; a relative path is looked up in the folder that ``TOKENIZER_DIR``
    names on the executors. ``end_id`` is appended to every document. Returns the files in order: ``path``,
    ``start`` (number of tokens in the files before it), ``n_tokens`` and ``n_docs``.
    """
    mark = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        ids: list[int] = []
        encoded: list[bytes] = []
        size = n_files = 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, encoded, size, n_files
            path = f"{base}/{TaskContext.get().partitionId():06d}-{n_files:06d}-{uuid.uuid4().hex}.tokens"
            ends = np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)
            with system.open_output_stream(path) as out:
                out.write(pack(np.frombuffer(b"".join(encoded), "<u4"), np.array(ids, np.int64), ends))
            row = {"part": TaskContext.get().partitionId(), "file": n_files, "path": path.rsplit("/", 1)[1], "n_tokens": int(ends[-1]), "n_docs": len(ids)}
            ids, encoded, size, n_files = [], [], 0, n_files + 1
            return pa.RecordBatch.from_pylist([row], schema=FILES)

        for batch in batches:
            for start, end in by_bytes(batch["text"]):
                ids += batch["id"][start:end].to_pylist()
                encoded += [x + mark for x in encoder.encode(batch["text"][start:end].fill_null("").to_pylist())]
                size += sum(map(len, encoded[start - end :])) // 4
                if size >= TOKENS_PER_FILE:
                    yield flush()
        if ids:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), "text").where("id is not null")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, "part int, file int, path string, n_tokens long, n_docs long"), "token-files")
    # One row for each task, then running sums within the tasks.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("file")) - F.col("n_tokens")
    placed = files.withColumn("earlier", earlier).join(before, "part")
    return placed.select(F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path"), (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "n_docs")


def open_tokens(path: str) -> TokenFile:
    """A token file on any file system that Arrow knows; nothing but what is asked for is read."""
    system, path = _open(path)
    file = system.open_input_file(path)
    return TokenFile(lambda at, size: file.read_at(size, at))


def read_documents(files: DataFrame) -> DataFrame:
    """Documents of the ``files`` that ``write_tokens`` returned: ``id``, ``start``, ``n_tokens`` and a checksum of their ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                file = open_tokens(path)
                ids, ends = file.documents()
                starts = np.concatenate([[0], ends[:-1]])
                sums = np.zeros(len(ids), np.int64)
                at = 0
                while at < len(ids):  # about a million tokens at a time
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
                    tokens = memoryview(file.tokens(int(starts[at]), int(ends[to - 1])).astype("<u4").tobytes())
                    for i in range(at, to):
                        sums[i] = zlib.crc32(tokens[4 * (starts[i] - starts[at]) : 4 * (ends[i] - starts[at])])
                    at = to
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids, starts + first, ends - starts, sums)], names=["id", "start", "n_tokens", "ids_crc32"]
                )

    # A task for each file, as far as Spark has that many partitions.
    return files.repartition("path").mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents, and return each document's place and checksum as read from the files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_tokens(docs, tokenizer, work_dir(spark, "tokens"), end_id)
    return read_documents(files).withColumnRenamed("id", "doc_id")
