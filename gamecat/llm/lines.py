"""Dropping lines that follow a template found in many documents.

Lines are sorted into the leaves of a tree of fixed depth, by their number of
tokens and then by their leading tokens, where tokens with a digit count as
variable. For every later token of a line, the lines of the leaf that have it
at that place are counted. The number reached by a share ``similarity`` of
these tokens tells how many lines follow the same template; a token with less
than half that number is variable. So names stay variable however often each
of them occurs. What remains is the line's template, and its lines are dropped
if it occurs in at least ``min_docs`` documents: licence and navigation lines,
log lines, notices with a changing name or date.

Tokens are compared by 64-bit hashes. Only leaves with enough lines are looked into, equal lines are counted before
they are compared, and no leaf is gathered in one place.

Lines in which every token has a digit, such as rows of numbers, have nothing
in common but their form. They are compared by all of their tokens as they are.

Null and empty texts have no lines and come out empty. Lines without tokens
stay. Repeated rows are separate documents. An empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.llm.tables import ROW, numbered, small_side, stored
from gamecat.llm.words import by_bytes, mixed, sequence_hashes, split, utf8

BROADCAST_ROWS = 500_000


DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
#: Stands for a variable token.
VARIABLE = 0

_LEAVES = "array<long>"
_LINES = "array<struct<line_no:int,leaf:long,tokens:array<long>>>"


def _lines(texts: pa.Array, leading: int) -> tuple[np.ndarray, ...]:
    """Lines with tokens: where those of each text begin, their numbers, leaves and first tokens, and all tokens as hashes."""
    words = split(texts)
    digits = np.concatenate([[0], np.cumsum(DIGITS[words.data], dtype=np.int64)])
    tokens = np.where(digits[words.ends] > digits[words.starts], np.uint64(VARIABLE), words.hashes)
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.starts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(tokens)).astype(np.int64)
    known = np.concatenate([[0], np.cumsum(tokens != VARIABLE, dtype=np.int64)])
    numeric = known[ends] == known[first]
    tokens = np.where(np.repeat(numeric, ends - first), words.hashes, tokens)
    leaf_ends = np.where(numeric, ends, np.minimum(first + leading, ends))
    leaves = mixed(sequence_hashes(tokens, first, leaf_ends) + (ends - first).astype(np.uint64))
    earlier = np.searchsorted(breaks, utf8(texts)[1][:-1])
    return np.searchsorted(first, words.first), (line[first] - earlier[text[first]]).astype(np.int32), leaves, np.append(first, len(tokens)), tokens


def _leaves(texts: pa.Array, leading: int) -> pa.Array:
    """The leaf of each line."""
    out = []
    for start, end in by_bytes(texts):
        bounds, _, leaves, _, _ = _lines(texts[start:end], leading)
        out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaves.view(np.int64))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _parsed(texts: pa.Array, leading: int) -> pa.Array:
    """Number, leaf and tokens of each line."""
    out = []
    for start, end in by_bytes(texts):
        bounds, numbers, leaves, first, tokens = _lines(texts[start:end], leading)
        each = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens.view(np.int64)))
        columns = [pa.array(numbers), pa.array(leaves.view(np.int64)), each]
        rows = pa.StructArray.from_arrays(columns, ["line_no", "leaf", "tokens"])
        out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows))
    kind = pa.struct([("line_no", pa.int32()), ("leaf", pa.int64()), ("tokens", pa.list_(pa.int64()))])
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(kind))


def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at ``places``; null stays."""
    out = []
    for text, dropped in zip(texts, places, strict=True):
        text, gone = text.as_py(), set(dropped.as_py() or ())
        out.append(text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    return pa.array(out, pa.string())


def drop_template_lines(
    docs: DataFrame, min_docs: int = 10, leading: int = 3, similarity: float = 0.7, text_col: str = "text", into: str = "lined"
) -> DataFrame:
    """Add ``into``: n_lines, n_dropped and text, the lines that stay."""
    keyed = numbered(docs)
    text = F.col(text_col).cast("string")
    leaves = F.arrow_udf(lambda texts: _leaves(texts, leading), _LEAVES)
    busy = docs.select(F.explode(leaves(text)).alias("busy")).groupBy("busy").count().where(F.col("count") >= min_docs).select("busy")
    busy = small_side(stored(busy, "lines"), BROADCAST_ROWS)
    parsed = F.arrow_udf(lambda texts: _parsed(texts, leading), _LINES)
    lines = keyed.select(ROW, F.inline(parsed(text))).join(busy, F.col("leaf") == F.col("busy")).drop("busy")
    lines = stored(lines.withColumn("key", F.xxhash64("leaf", "tokens")), "lines")

    # Equal lines count once from here on, with their number.
    forms = lines.groupBy("key").agg(F.first("leaf").alias("leaf"), F.first("tokens").alias("tokens"), F.count("*").alias("n"))
    later = F.slice("tokens", leading + 1, F.size("tokens"))
    places = stored(forms.select("key", "leaf", "n", F.posexplode_outer(later).alias("at", "token")), "lines")
    common = places.where(F.col("token") != VARIABLE).groupBy("leaf", "at", "token").agg(F.sum("n").alias("lines"))
    counted = places.drop("n").join(common.where(F.col("lines") >= min_docs), ["leaf", "at", "token"], "left")
    each = F.struct("at", "token", F.coalesce("lines", F.lit(0)).alias("lines"))
    judged = counted.groupBy("key", "leaf").agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), each))).alias("each"))
    enough = F.greatest(F.ceil(F.size("each") * similarity - 1e-9), F.lit(1)).cast("int")
    judged = judged.withColumn("follow", F.try_element_at(F.sort_array(F.col("each")["lines"], asc=False), enough))
    words = F.transform("each", lambda x: F.when(2 * x["lines"] >= F.col("follow"), x["token"]).otherwise(F.lit(VARIABLE)))
    templates = judged.where((F.size("each") == 0) | (F.col("follow") >= min_docs)).select("key", F.xxhash64("leaf", words).alias("template"))
    found = stored(lines.select(ROW, "line_no", "key").join(templates, "key").select(ROW, "line_no", "template"), "lines")
    common = found.select(ROW, "template").distinct().groupBy("template").count().where(F.col("count") >= min_docs)
    dropped = found.join(common.select("template"), "template").groupBy(F.col(ROW).alias("__of")).agg(F.collect_list("line_no").alias("__dropped"))

    out = keyed.join(dropped, F.col(ROW) == F.col("__of"), "left")
    n_lines = F.when(F.length(text) > 0, F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).otherwise(0)
    result = F.struct(
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.arrow_udf(_without, "string")(F.when(F.col("__dropped").isNotNull(), text), F.col("__dropped")), text, F.lit("")).alias("text"),
    )
    return out.select(*(F.col(f"`{c}`") for c in docs.columns if c != into), result.alias(into))


def documents_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that follow a widespread template."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_template_lines(docs).select("doc_id", "lined.*")
