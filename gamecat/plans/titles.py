"""Title jobs: de-duplication to one listing per title, title statistics and variants.

A title is ``responsename`` compared exactly (case and spaces count); null
is an ordinary title. The latest listing of a title is its row with the
highest ``row_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.text import contains_phrase
from gamecat.operators.dedup import latest_per_key
from gamecat.operators.ranking import by_recommendations, top_k, with_global_position
from gamecat.operators.sketches import approx_distinct
from gamecat.plans.common import VALID_LISTINGS_SQL, valid_listings
from gamecat.schema import LISTING_FIELDS
from gamecat.sources import tables

DEFAULT_PHRASES = ["windows xp", "windows vista", "windows 7", "windows 10"]
CATALOGUE_COLUMNS = ["title", "row_no", "crawled_at", "metacritic", "recommendationcount", "priceinitial"]


def _titled(df: DataFrame) -> DataFrame:
    return df.withColumn("title", F.col("responsename"))


def latest_rows(df: DataFrame) -> DataFrame:
    """Latest row of every title (all columns kept)."""
    return latest_per_key(_titled(df), ["title"], [F.col("row_no").desc()])


def latest_listing_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's current state: one listing per title, the latest delivered."""
    return latest_rows(valid_listings(spark, data_dir)).select(*CATALOGUE_COLUMNS)


def count_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles among valid rows, null counted as one title."""
    titles = valid_listings(spark, data_dir).select("responsename").distinct()
    return titles.agg(F.count(F.lit(1)).alias("n_titles"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct-title count (null counted as one)."""
    return valid_listings(spark, data_dir).agg(approx_distinct(F.col("responsename")).cast("bigint").alias("n_titles_est"))


def title_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: valid rows, recommendation peak, first and last row."""
    return _titled(valid_listings(spark, data_dir)).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("recommendationcount").alias("max_recs"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def listings_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's valid ``row_no`` values as one ascending list.

    The list of a title is built from partial lists made in each task, so
    a very common title's rows are combined map-side before the shuffle.
    """
    return _titled(valid_listings(spark, data_dir)).groupBy("title").agg(
        F.array_sort(F.collect_list("row_no")).alias("row_nos")
    )


def title_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles equal after lower-casing and trimming spaces, but distinct exactly."""
    raw = tables.raw_listings(spark, data_dir).where(F.col("responsename").isNotNull())
    per_title = raw.groupBy("responsename").agg(F.count(F.lit(1)).alias("n"))
    norm = F.trim(F.lower("responsename"))
    grouped = per_title.groupBy(norm.alias("norm_title")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("responsename")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def top_recommended_unique_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most recommended titles, each by its latest listing."""
    latest = latest_rows(valid_listings(spark, data_dir)).select("title", "row_no", "recommendationcount")
    return top_k(latest, by_recommendations(), k).select(
        F.col("rank").cast("int"), "title", "row_no", "recommendationcount"
    )


def _ranked(df: DataFrame) -> DataFrame:
    return with_global_position(df.select("title", "row_no", "recommendationcount"), by_recommendations(), "rank").select(
        "rank", "title", "row_no", "recommendationcount"
    )


def unique_titles_by_requirement(
    spark: SparkSession, data_dir: str, phrase: str = "windows xp", valid: DataFrame | None = None
) -> DataFrame:
    """Titles of rows whose minimum PC requirements mention ``phrase``, latest matching row each, ranked.

    Matching happens before de-duplication.
    """
    matching = valid_listings(spark, data_dir, valid=valid).where(contains_phrase(F.col("pcminreqstext"), phrase))
    return _ranked(latest_rows(matching))


def requirement_titles_after_dedup(spark: SparkSession, data_dir: str, phrase: str = "windows xp") -> DataFrame:
    """Titles whose latest listing mentions ``phrase``, ranked; de-duplication happens first."""
    latest = latest_rows(valid_listings(spark, data_dir))
    return _ranked(latest.where(contains_phrase(F.col("pcminreqstext"), phrase)))


def requirement_phrase_counts(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES
) -> DataFrame:
    """Per phrase: valid rows whose minimum PC requirements mention it, and their distinct titles."""
    valid = valid_listings(spark, data_dir).select("responsename", F.lower("pcminreqstext").alias("req"))
    hits = F.array(*[F.when(F.col("req").contains(p.lower()), F.lit(i)) for i, p in enumerate(phrases)])
    # One row per (row, phrase it mentions); per title first so counts combine map-side.
    pairs = valid.select("responsename", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("i"))
    per_title = pairs.groupBy("i", "responsename").agg(F.count(F.lit(1)).alias("n"))
    counts = per_title.groupBy("i").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_titles"))
    names = valid.sparkSession.createDataFrame(list(enumerate(phrases)), "i int, phrase string")
    return (
        names.join(counts, "i", "left")
        .select("phrase", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles"))
    )


def content_fingerprint(cols: Sequence[str] = LISTING_FIELDS):
    """SHA-256 of the listing fields, distinguishing null from every string."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def repeated_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows whose 78 listing fields are identical (null equals null).

    Rows are grouped by a SHA-256 fingerprint of the fields, so only the
    fingerprint and ``row_no`` are shuffled, never the text itself.
    """
    raw = tables.raw_listings(spark, data_dir)
    groups = raw.groupBy(content_fingerprint().alias("fp")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_no").alias("first_row_no"),
        F.array_sort(F.collect_list("row_no")).alias("row_nos"),
    )
    return groups.where(F.col("n_rows") >= 2).select("first_row_no", "n_rows", "row_nos")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the title jobs.
# ---------------------------------------------------------------------------
_V = f"WITH valid AS ({VALID_LISTINGS_SQL}) "
_LATEST = "latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1)"
_REC_ORDER = "recommendationcount DESC, row_no DESC"

LATEST_LISTING_PER_TITLE_SQL = (
    _V + f", {_LATEST} SELECT responsename AS title, row_no, crawled_at, metacritic, recommendationcount, "
    "priceinitial FROM latest"
)

COUNT_DISTINCT_TITLES_SQL = _V + "SELECT count(*) AS n_titles FROM (SELECT DISTINCT responsename FROM valid)"

TITLE_LISTING_COUNTS_SQL = (
    _V + "SELECT responsename AS title, count(*) AS n_rows, max(recommendationcount) AS max_recs, "
    "min(row_no) AS first_row_no, max(row_no) AS last_row_no FROM valid GROUP BY responsename"
)

LISTINGS_BY_TITLE_SQL = (
    _V + "SELECT responsename AS title, list(row_no ORDER BY row_no) AS row_nos FROM valid GROUP BY responsename"
)

TITLE_CASE_VARIANTS_SQL = (
    "WITH t AS (SELECT responsename, count(*) AS n FROM game_features WHERE responsename IS NOT NULL "
    "GROUP BY responsename) SELECT trim(lower(responsename), ' ') AS norm_title, count(*) AS n_variants, "
    "list(responsename ORDER BY responsename) AS variants, sum(n)::BIGINT AS n_rows FROM t GROUP BY 1 "
    "HAVING count(*) >= 2"
)

TOP_RECOMMENDED_UNIQUE_TITLES_SQL = (
    _V + f", {_LATEST} SELECT CAST(row_number() OVER (ORDER BY {_REC_ORDER}) AS INTEGER) AS rank, "
    "responsename AS title, row_no, recommendationcount FROM latest QUALIFY rank <= 10"
)

UNIQUE_TITLES_BY_REQUIREMENT_SQL = (
    _V + ", m AS (SELECT * FROM valid WHERE coalesce(contains(lower(pcminreqstext), 'windows xp'), false)), "
    "latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1) "
    f"SELECT row_number() OVER (ORDER BY {_REC_ORDER}) AS rank, responsename AS title, row_no, "
    "recommendationcount FROM latest"
)

REQUIREMENT_TITLES_AFTER_DEDUP_SQL = (
    _V + f", {_LATEST} SELECT row_number() OVER (ORDER BY {_REC_ORDER}) AS rank, responsename AS title, row_no, "
    "recommendationcount FROM latest WHERE coalesce(contains(lower(pcminreqstext), 'windows xp'), false)"
)

REQUIREMENT_PHRASE_COUNTS_SQL = (
    _V + ", p AS (SELECT * FROM (VALUES ('windows xp'), ('windows vista'), ('windows 7'), ('windows 10')) t(phrase)) "
    "SELECT phrase, count(row_no) AS n_rows, count(DISTINCT coalesce(responsename, chr(0) || 'null')) "
    "FILTER (WHERE row_no IS NOT NULL) AS n_titles "
    "FROM p LEFT JOIN valid ON contains(lower(pcminreqstext), phrase) GROUP BY phrase"
)


def _repeated_listing_groups_sql() -> str:
    cols = ", ".join(LISTING_FIELDS)
    return (
        f"SELECT min(row_no) AS first_row_no, count(*) AS n_rows, list(row_no ORDER BY row_no) AS row_nos "
        f"FROM game_features GROUP BY {cols} HAVING count(*) >= 2"
    )


# Groups of rows with identical listing fields.
REPEATED_LISTING_GROUPS_SQL = _repeated_listing_groups_sql()
