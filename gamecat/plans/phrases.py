"""Phrases in descriptions: words that belong together, names of other games, and the best matches for a search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators.phrases import find_phrases
from gamecat.operators.ranking import top_k_per_group
from gamecat.plans.common import VALID_LISTINGS_SQL, distinct_stopwords, valid_listings
from gamecat.plans.text import normalised_terms
from gamecat.plans.titles import latest_rows
from gamecat.session import ensure_checkpoint_dir
from gamecat.sources import tables


def _words(text: Column) -> Column:
    """Parts between spaces in lower case, empty ones left out."""
    return F.array_remove(F.split(F.lower(text), " "), "")


def description_set_phrases(spark: SparkSession, data_dir: str, min_pairs: int = 2, min_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together far more often than chance explains.

    Pairs are scored by Dunning's log-likelihood ratio; 10.83 is its value at a chance of one in a thousand.
    """
    ensure_checkpoint_dir(spark)
    words = latest_rows(valid_listings(spark, data_dir)).select(_words(F.col("detaileddescrip")).alias("words"))
    neighbours = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    pairs = words.where(F.size("words") > 1).select(F.inline(neighbours)).toDF("a", "b").groupBy("a", "b").agg(F.count("*").alias("n"))
    stop = distinct_stopwords(tables.stopword_lines(spark, data_dir))
    for side in ("a", "b"):
        pairs = pairs.join(stop.withColumnRenamed("word", side), side, "left_anti")
    pairs = pairs.checkpoint()

    total = F.lit(pairs.agg(F.sum("n")).first()[0]).cast("double")
    first = pairs.groupBy("a").agg(F.sum("n").alias("n_a"))
    second = pairs.groupBy("b").agg(F.sum("n").alias("n_b"))
    counted = pairs.where(F.col("n") >= min_pairs).join(first, "a").join(second, "b")
    n, n_a, n_b = (F.col(c).cast("double") for c in ("n", "n_a", "n_b"))
    cells = [(n, n_a, n_b), (n_a - n, n_a, total - n_b), (n_b - n, total - n_a, n_b), (total - n_a - n_b + n, total - n_a, total - n_b)]
    score = 2 * sum((F.when(o > 0, o * F.log(o / (row * column / total))).otherwise(0.0) for o, row, column in cells), F.lit(0.0))
    scored = counted.where(n > n_a * n_b / total).withColumn("score", score).where(F.col("score") >= min_score)
    return scored.select(F.col("a").alias("first_word"), F.col("b").alias("second_word"), F.col("n").alias("n_pairs"), "score")


def ranked_description_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each tracked search term, the ``k`` titles whose descriptions match its words best (BM25)."""
    ensure_checkpoint_dir(spark)
    latest = latest_rows(valid_listings(spark, data_dir)).select("row_no", "title", _words(F.col("detaileddescrip")).alias("words"))
    latest = latest.where(F.size("words") > 0)
    n_titles, mean_size = latest.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = normalised_terms(tables.tracked_terms(spark, data_dir))
    wanted = terms.select("term", F.explode(F.array_distinct(_words(F.col("term")))).alias("word"))
    # Only words that a term asks for are counted.
    found = latest.select("row_no", "title", F.size("words").alias("n"), F.explode("words").alias("word"))
    found = found.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("row_no", "title", "n", "word").agg(F.count("*").alias("f"))
    found = found.checkpoint()
    titles_with = found.groupBy("word").agg(F.count("*").alias("d"))
    rarity = F.log(1 + (F.lit(n_titles) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    score = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n") / F.lit(mean_size))
    matches = found.join(titles_with, "word").join(wanted, "word").groupBy("term", "row_no", "title").agg(F.sum(score).alias("score"))
    return top_k_per_group(matches, ["term"], [F.desc("score"), F.desc("row_no")], k).select("term", "rank", "row_no", "title", "score")


def title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of other games in each title and description, to link editions, add-ons and related games.

    Names of one word are left out, as they mostly aren't meant as titles.
    """
    ensure_checkpoint_dir(spark)
    latest = latest_rows(valid_listings(spark, data_dir)).select("row_no", "title", "detaileddescrip").checkpoint()
    own_name = F.trim(F.lower("title"))
    names = latest.select(own_name.alias("phrase")).where(F.contains("phrase", F.lit(" "))).distinct()
    fields = F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(c).alias("text")) for f, c in (("title", "title"), ("description", "detaileddescrip")))))
    texts = latest.select("row_no", own_name.alias("own_name"), fields)
    found = find_phrases(texts.select(F.struct("row_no", "field", "own_name").alias("id"), "text"), names)
    found = found.where(~F.col("phrase").eqNullSafe(F.col("id.own_name")))
    return found.select("id.row_no", "id.field", F.col("phrase").alias("name"), F.col("n").alias("n_mentions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_LATEST = (
    f"WITH latest AS (SELECT row_no, responsename AS title, detaileddescrip FROM ({VALID_LISTINGS_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY responsename ORDER BY row_no DESC) = 1), "
    "w AS (SELECT row_no, title, list_filter(string_split(lower(detaileddescrip), ' '), lambda x: x <> '') AS words FROM latest)"
)

DESCRIPTION_SET_PHRASES_SQL = (
    _LATEST + ", p AS (SELECT words[i] AS a, words[i + 1] AS b FROM (SELECT words, unnest(range(1, len(words))) AS i FROM w)), "
    "q AS (SELECT a, b, count(*)::DOUBLE AS n FROM p WHERE a NOT IN (SELECT line FROM stopword_lines) "
    "AND b NOT IN (SELECT line FROM stopword_lines) GROUP BY ALL), "
    "c AS (SELECT *, sum(n) OVER (PARTITION BY a) AS ra, sum(n) OVER (PARTITION BY b) AS rb, sum(n) OVER () AS t FROM q), "
    "s AS (SELECT *, 2 * (n * ln(n * t / (ra * rb)) "
    "+ CASE WHEN ra > n THEN (ra - n) * ln((ra - n) * t / (ra * (t - rb))) ELSE 0 END "
    "+ CASE WHEN rb > n THEN (rb - n) * ln((rb - n) * t / (rb * (t - ra))) ELSE 0 END "
    "+ CASE WHEN t - ra - rb + n > 0 THEN (t - ra - rb + n) * ln((t - ra - rb + n) * t / ((t - ra) * (t - rb))) ELSE 0 END) AS score FROM c) "
    "SELECT a AS first_word, b AS second_word, n::BIGINT AS n_pairs, score FROM s WHERE n >= 2 AND n > ra * rb / t AND score >= 10.83"
)

RANKED_DESCRIPTION_SEARCH_SQL = (
    _LATEST + ", r AS (SELECT * FROM w WHERE len(words) > 0), z AS (SELECT count(*) AS n_all, avg(len(words)) AS l FROM r), "
    "t AS (SELECT DISTINCT trim(lower(term), ' ') AS term FROM tracked_terms WHERE trim(term, ' ') <> ''), "
    "tw AS (SELECT DISTINCT term, unnest(string_split(term, ' ')) AS word FROM t), "
    "f AS (SELECT row_no, title, len(words) AS n, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM r) GROUP BY ALL), "
    "d AS (SELECT word, count(*) AS d FROM f GROUP BY word), "
    "s AS (SELECT term, row_no, title, sum(ln(1 + (n_all - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n / l)) AS score "
    "FROM f JOIN d USING (word) JOIN tw USING (word), z WHERE word <> '' GROUP BY ALL) "
    "SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY score DESC, row_no DESC) AS INTEGER) AS rank, row_no, title, score FROM s QUALIFY rank <= 10"
)
