"""Finding passages of benchmark items in documents.

An item's windows are all runs of ``window`` consecutive words; a shorter
item is one window. A document holds a window only if it holds all its
shingles of three words, so a window is looked up by a single one: the one
that is rarest in the corpus. Each place where a document has that shingle
gives one possible start of the window. A window of fewer words is one
shingle. Starts that would reach beyond either end of the document are
dropped, and the rest are compared with the document's words.

Words are runs of letters and digits after A-Z become a-z; characters beyond
ASCII count as letters. Null and empty texts have no words and hold nothing.
An item without an id marks words but is not listed. Repeated rows are
judged alike. Without benchmark items nothing is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.llm.tables import ROW, numbered, small_side, stored

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 500_000
SHINGLE = 3


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    # In a text of single bytes, lower case changes A-Z alone, and costs less.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, _BETWEEN_WORDS), "")


def _shingles(df: DataFrame, words: str, lengths: list[int]) -> DataFrame:
    """One row for each place ``at`` in the array ``words`` and each of ``lengths``: the hash of so many words from there on.

    Beyond the end there are no words, and the rest is hashed alone.
    """
    ahead = F.arrays_zip(*(F.slice(words, j + 1, F.size(words)) for j in range(SHINGLE)))
    placed = df.select(*(c for c in df.columns if c != words), F.posexplode(ahead).alias("at", "__ahead"))
    hashes = [F.xxhash64(*(F.col("__ahead")[str(j)] for j in range(length))) for length in lengths]
    return placed.withColumn("shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).drop("__ahead")


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows (``words``) with the ids of the items that hold them (``items``)."""
    words = items.select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = words.where(F.size("all") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "overlap",
) -> DataFrame:
    """Add ``into``: n_words, n_hit (words inside any item window) and items (ids, sorted as strings)."""
    windows = stored(item_windows(items, window, item_id_col, item_text_col), "decontamination")
    # Texts are split into words once. All later steps read the stored words, or only their number.
    keyed = numbered(docs.drop(into)).withColumn("__words", _words(F.col(text_col)))
    keyed = stored(keyed.withColumn("__n", F.size("__words")), "decontamination")
    lengths = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    places = _shingles(windows.select("*", F.size("words").alias("n"), F.col("words").alias("__words")), "__words", [SHINGLE])
    places = places.where(F.col("at") + F.least("n", F.lit(SHINGLE)) <= F.col("n"))
    places = stored(places.select("words", "items", F.col("at").alias("offset"), F.col("shingle").alias("sought")), "decontamination")
    found = _shingles(keyed.select(ROW, F.col("__n").alias("n"), "__words"), "__words", sorted(lengths))
    found = found.join(small_side(places.select("sought").distinct(), BROADCAST_ROWS), F.col("shingle") == F.col("sought"))
    found = stored(found.drop("sought"), "decontamination")
    counts = found.groupBy("shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "sought", "offset"))
    keys = places.join(counts, F.col("sought") == F.col("shingle"), "left").groupBy("words").agg(
        F.first("items").alias("items"), rarest.alias("rarest")
    )
    keys = keys.where(F.col("rarest.count") > 0).select("words", "items", "rarest.sought", "rarest.offset")
    keys = stored(keys, "decontamination")

    start = F.col("at") - F.col("offset")
    possible = stored(
        found.join(small_side(keys, BROADCAST_ROWS), F.col("shingle") == F.col("sought"))
        .where((start >= 0) & (start + F.size("words") <= F.col("n")))
        .groupBy(F.col(ROW).alias("__of"))
        .agg(F.collect_set(F.struct(start.alias("start"), "words", "items")).alias("__possible")),
        "decontamination",
    )
    # Few documents have a possible window; only their words are shuffled.
    few = keyed.select(ROW, "__words").join(small_side(possible.select("__of"), BROADCAST_ROWS), F.col(ROW) == F.col("__of"), "left_semi")
    checked = few.join(possible.hint("merge"), F.col(ROW) == F.col("__of"))
    sure = F.filter("__possible", lambda p: F.slice("__words", p["start"] + 1, F.size(p["words"])) == p["words"])
    inside = F.transform("sure", lambda p: F.sequence(p["start"], p["start"] + F.size(p["words"]) - 1))
    # Stored, so that a filter on the result doesn't compare words again.
    hits = stored(
        checked.select("__of", sure.alias("sure")).select(
            "__of",
            F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.col("sure")["items"]))).alias("found"),
        ),
        "decontamination",
    )
    overlap = F.struct(
        F.col("__n").cast("long").alias("n_words"),
        F.coalesce("__hits.n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("__hits.found", F.array().cast("array<string>")).alias("items"),
    )
    hits = hits.select("__of", F.struct("n_hit", "found").alias("__hits"))
    out = keyed.join(hits, F.col(ROW) == F.col("__of"), "left")
    return out.select(*(F.col(f"`{c}`") for c in docs.columns if c != into), overlap.alias(into))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its words that stand in windows of benchmark items, and those items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
