"""Graph jobs: families of linked store ids, title aliases and near-duplicate descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.text import content_tokens, tokens
from gamecat.operators.components import connected_components
from gamecat.operators.similarity import jaccard_links, jaccard_pairs
from gamecat.plans.common import VALID_LISTINGS_SQL, load_stopword_set, valid_listings
from gamecat.session import ensure_checkpoint_dir
from gamecat.sources import tables


def listing_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of store ids linked by (queryid, responseid) of valid rows; component = smallest id."""
    ensure_checkpoint_dir(spark)
    # Distinct pairs, parsed once: repeated listings collapse map-side, and both
    # the edges and the node list are read from this one materialised table.
    pairs = valid_listings(spark, data_dir).select("queryid", "responseid").distinct().checkpoint(eager=True)
    edges = pairs.where(F.col("queryid") != F.col("responseid")).select(
        F.col("queryid").alias("src"), F.col("responseid").alias("dst")
    )
    nodes = pairs.select(F.col("queryid").alias("id")).unionByName(pairs.select(F.col("responseid").alias("id")))
    return connected_components(edges, nodes).select(
        F.col("id").cast("int").alias("id"), F.col("component").cast("int").alias("component")
    )


def title_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of names linked by search name and response name; component = smallest name (code point order)."""
    ensure_checkpoint_dir(spark)
    raw = tables.raw_listings(spark, data_dir).select("queryname", "responsename").distinct().checkpoint(eager=True)
    both = raw.where(F.col("queryname").isNotNull() & F.col("responsename").isNotNull())
    edges = both.where(F.col("queryname") != F.col("responsename")).select(
        F.col("queryname").alias("src"), F.col("responsename").alias("dst")
    )
    nodes = raw.select(F.col("queryname").alias("id")).unionByName(raw.select(F.col("responsename").alias("id"))).where(
        F.col("id").isNotNull()
    )
    return connected_components(edges, nodes).select(F.col("id").alias("name"), "component")


def description_word_sets(
    spark: SparkSession, data_dir: str, min_words: int = 10, table: str = tables.LISTINGS
) -> DataFrame:
    """Per valid row: the set of lower-cased content words (empty token excluded), if it has ``min_words``."""
    stop = load_stopword_set(spark, data_dir)
    rows = valid_listings(spark, data_dir, table).select("row_no", "detaileddescrip")
    described = rows.select("row_no", tokens(F.col("detaileddescrip")).alias("tokens"))
    kept = F.filter(content_tokens(F.col("tokens"), stop), lambda w: w != F.lit(""))
    sets = described.select(F.col("row_no").alias("id"), F.array_distinct(F.transform(kept, lambda w: F.lower(w))).alias("words"))
    return sets.where(F.size("words") >= min_words)


def near_duplicate_description_clusters(
    spark: SparkSession, data_dir: str, min_words: int = 10, threshold_num: int = 9, threshold_den: int = 10
) -> DataFrame:
    """Rows whose description word sets are near copies (Jaccard >= 0.9), clustered transitively.

    Output: every row in a cluster of two or more, with the smallest row_no of its cluster.
    """
    sets = description_word_sets(spark, data_dir, min_words)
    links = jaccard_links(sets, threshold_num, threshold_den)
    return connected_components(links).select(F.col("id").alias("row_no"), F.col("component").alias("cluster"))


def near_duplicate_listing_pairs(
    spark: SparkSession, data_dir: str, min_words: int = 10, threshold_num: int = 9, threshold_den: int = 10
) -> DataFrame:
    """Pairs of listings whose description word sets are near copies, over the first and the revised delivery.

    For review before clustering: every pair appears, also those within a group of exact copies.
    """
    first, revised = (
        description_word_sets(spark, data_dir, min_words, table).select(
            F.struct(F.lit(source).alias("source"), F.col("id").alias("row_no")).alias("id"), "words"
        )
        for source, table in (("base", tables.LISTINGS), ("revised", tables.LISTING_REVISIONS))
    )
    return jaccard_pairs(first.unionByName(revised), threshold_num, threshold_den).select(
        F.col("a.source").alias("source_a"), F.col("a.row_no").alias("row_no_a"),
        F.col("b.source").alias("source_b"), F.col("b.row_no").alias("row_no_b"), "similarity",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): reachability by recursive CTE, smallest reachable node.
# ---------------------------------------------------------------------------
LISTING_ID_COMPONENTS_SQL = (
    f"WITH RECURSIVE v AS (SELECT queryid AS a, responseid AS b FROM ({VALID_LISTINGS_SQL})), "
    "e AS (SELECT a, b FROM v UNION SELECT b, a FROM v), "
    "reach(id, other) AS (SELECT a, a FROM e UNION SELECT r.id, e.b FROM reach r JOIN e ON r.other = e.a) "
    "SELECT id, CAST(min(other) AS INTEGER) AS component FROM reach GROUP BY id"
)

TITLE_ALIAS_COMPONENTS_SQL = (
    "WITH RECURSIVE v AS (SELECT queryname AS a, responsename AS b FROM game_features), "
    "e AS (SELECT a, b FROM v WHERE a IS NOT NULL AND b IS NOT NULL UNION "
    "SELECT b, a FROM v WHERE a IS NOT NULL AND b IS NOT NULL), "
    "n AS (SELECT a AS id FROM v WHERE a IS NOT NULL UNION SELECT b FROM v WHERE b IS NOT NULL), "
    "reach(id, other) AS (SELECT id, id FROM n UNION SELECT r.id, e.b FROM reach r JOIN e ON r.other = e.a) "
    "SELECT id AS name, min(other COLLATE \"binary\") AS component FROM reach GROUP BY id"
)
