"""Words of whole texts as numpy arrays.

Texts are read as UTF-8 bytes straight from Arrow buffers. A word is a
maximal run of bytes that aren't separators (space, tab and the line breaks
up to carriage return; all are single bytes in UTF-8). Words and sequences
of words get 64-bit polynomial hashes from running sums, so the cost per
byte is a few vector operations however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters, and all characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


class Words(NamedTuple):
    """Words of several texts: those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and where each text begins in it; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    if not len(texts):
        return
    sizes = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, to
        at = to


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = _powers(max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``data[start:end]`` for each span; spans stand in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # in pieces, to keep the eight bytes per input byte small
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low = starts[at]
        out[at:to] = sequence_hashes(_BYTE_VALUES[data[low : ends[to - 1]]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def split(texts: pa.Array, lower: bool = False, letters: np.ndarray = NOT_SPACE) -> Words:
    """All words of ``texts``, runs of the bytes marked in ``letters``; ``lower`` folds A-Z before hashing."""
    data, bounds = utf8(texts)
    inside = letters[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    stops[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    folded = LOWER[data] if lower else data
    return Words(data, starts, ends, np.searchsorted(starts, bounds), span_hashes(folded, starts, ends))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word numbers) and hashes of all runs of ``length`` words within one text."""
    stop = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(stop)) + length <= stop)
    return starts, sequence_hashes(words.hashes, starts, starts + length)
