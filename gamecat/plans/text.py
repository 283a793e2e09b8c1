"""Description text jobs: tokens, stopword removal, keywords and word statistics.

Token arrays are computed once per row with Spark's ``split`` and examined
with higher-order functions (``filter``, ``exists``, ``transform``), so
descriptions are never shuffled for per-row results. The stopword list is a
hash-set lookup inside those functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamecat.functions.platforms import platform_label
from gamecat.functions.text import (
    content_tokens, has_all_tokens, has_token, is_stopword, priced_at_least, rebuild_text, tokens,
)
from gamecat.operators.sketches import approx_distinct, frequent_items
from gamecat.plans.common import (
    PLATFORM_LABEL_SQL, STOPWORDS_SQL, TOKENS_SQL, VALID_LISTINGS_SQL, distinct_stopwords, load_stopword_set, valid_listings,
)
from gamecat.sources import tables

DEFAULT_SEARCH_TERMS = ["co-op", "story"]
DEFAULT_THRESHOLDS = [0.0, 5.0, 10.0, 20.0, 50.0]


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stopword entries exactly as read (no trimming or lower-casing)."""
    return distinct_stopwords(tables.stopword_lines(spark, data_dir))


def _described(spark: SparkSession, data_dir: str, *cols, valid: DataFrame | None = None) -> DataFrame:
    """Valid rows with ``row_no``, ``cols`` and the description's ``tokens``."""
    rows = valid_listings(spark, data_dir, valid=valid).select("row_no", *cols, "detaileddescrip")
    names = rows.columns[1:-1]
    return rows.select("row_no", *names, tokens(F.col("detaileddescrip")).alias("tokens"))


def token_rows(df: DataFrame, stop: list[str], key: str = "row_no") -> DataFrame:
    """One row per token: ``key``, 1-based ``position``, ``token`` and ``is_stop``."""
    exploded = df.select(key, F.posexplode("tokens").alias("p", "token")).select(
        key, (F.col("p") + 1).cast("int").alias("position"), "token"
    )
    return exploded.withColumn("is_stop", is_stopword(F.col("token"), stop))


def with_content(df: DataFrame, stop: list[str]) -> DataFrame:
    """Add ``kept`` (non-stopword tokens in order) and ``n_content``; null for null text."""
    return df.withColumn("kept", content_tokens(F.col("tokens"), stop)).withColumn("n_content", _size_or_null(F.col("kept")))


def _size_or_null(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of every valid description, in order, case kept."""
    return _described(spark, data_dir)


def content_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-stopword token with its 1-based position among all tokens."""
    stop = load_stopword_set(spark, data_dir)
    return token_rows(_described(spark, data_dir), stop).where(~F.col("is_stop")).select(
        "row_no", "position", "token"
    )


def description_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid row: tokens, stopwords, content tokens and empty tokens."""
    stop = load_stopword_set(spark, data_dir)
    df = with_content(_described(spark, data_dir), stop)
    n_tokens = _size_or_null(F.col("tokens"))
    return df.select(
        "row_no",
        n_tokens.cast("int").alias("n_tokens"),
        (n_tokens - F.col("n_content")).cast("int").alias("n_stopwords"),
        F.col("n_content").cast("int").alias("n_content"),
        _size_or_null(F.filter("tokens", lambda w: w == F.lit(""))).cast("int").alias("n_empty"),
    )


def clean_descriptions(
    spark: SparkSession, data_dir: str, valid: DataFrame | None = None, stop: list[str] | None = None
) -> DataFrame:
    """Every valid description without stopwords, with co-op and story flags."""
    stop = stop or load_stopword_set(spark, data_dir)
    df = with_content(_described(spark, data_dir, valid=valid), stop)
    return df.select(
        "row_no",
        rebuild_text(F.col("kept")).alias("cleaned"),
        has_token(F.col("tokens"), "co-op").alias("has_coop"),
        has_token(F.col("tokens"), "story").alias("has_story"),
    )


def keyword_totals(clean: DataFrame) -> DataFrame:
    """Rows, and rows mentioning co-op and story, over a ``clean_descriptions`` result."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("has_coop").alias("n_coop"), F.count_if("has_story").alias("n_story")
    )


def keyword_doc_counts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per critic score: rows, rows mentioning co-op, rows mentioning story."""
    df = _described(spark, data_dir, "metacritic")
    return df.groupBy("metacritic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has_token(F.col("tokens"), "co-op")).alias("n_coop"),
        F.count_if(has_token(F.col("tokens"), "story")).alias("n_story"),
    )


def description_term_search(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS) -> DataFrame:
    """Valid rows whose description holds every term as a whole token, ignoring case."""
    df = _described(spark, data_dir, F.col("responsename").alias("title"))
    return df.where(has_all_tokens(F.col("tokens"), list(terms))).select("row_no", "title")


def normalised_terms(terms: DataFrame) -> DataFrame:
    """Tracked terms lower-cased and trimmed of U+0020; null and empty dropped; distinct."""
    norm = F.trim(F.lower("term"))
    return terms.select(norm.alias("term")).where(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def _term_mentions(spark: SparkSession, data_dir: str, by_label: bool = False) -> DataFrame:
    """Distinct (row, term) pairs where a valid row mentions a tracked term.

    Tokens are exploded and joined with the term list on the lower-cased
    token, after a row's tokens are de-duplicated. Spark broadcasts the terms
    if they turn out to be few.
    """
    terms = normalised_terms(tables.tracked_terms(spark, data_dir))
    extra = [platform_label().alias("label")] if by_label else []
    keep = ["label"] if by_label else []
    words = _described(spark, data_dir, *extra).select(
        "row_no", *keep, F.explode(F.array_distinct(F.transform("tokens", lambda w: F.lower(w)))).alias("word")
    )
    return words.join(terms, words["word"] == terms["term"]).select("row_no", *keep, "term")


def tracked_term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked term (normal form): valid rows holding it as a whole token; zeros kept."""
    terms = normalised_terms(tables.tracked_terms(spark, data_dir))
    hits = _term_mentions(spark, data_dir).groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    return terms.join(hits, "term", "left").select("term", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))


def tracked_term_doc_counts_by_platform_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked-term document counts per platform label (only pairs with mentions)."""
    hits = _term_mentions(spark, data_dir, by_label=True)
    return hits.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n_docs"))


def _content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-stopword token, lower-cased: ``row_no``, ``word``."""
    stop = load_stopword_set(spark, data_dir)
    return token_rows(_described(spark, data_dir), stop).where(~F.col("is_stop")).select(
        "row_no", F.lower("token").alias("word")
    )


def content_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content word: occurrences and documents holding it.

    A row's words are sorted within the row, so the first of each is known and
    one aggregation counts both; a very common word costs one partial row per task.
    """
    described = with_content(_described(spark, data_dir), load_stopword_set(spark, data_dir))
    rows = described.select(F.sort_array(F.transform("kept", lambda w: F.lower(w))).alias("words"))
    marked = F.transform(
        "words", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (w != F.get("words", i - 1))).alias("first"))
    )
    return rows.select(F.explode(marked).alias("w")).groupBy("w.word").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if("w.first").alias("n_docs")
    )


def top_content_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent content words, ties by word in code point order."""
    freq = _content_words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    order = [F.col("n_occurrences").desc(), F.col("word").asc()]
    best = freq.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n_occurrences")


def approx_top_content_words(spark: SparkSession, data_dir: str, k: int = 20, capacity: int = 10_000) -> DataFrame:
    """Frequent content words with estimated counts, from summaries of at most ``capacity`` words that merge across tasks."""
    return frequent_items(_content_words(spark, data_dir), "word", k, capacity).toDF("word", "est_occurrences")


def approx_distinct_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the content-word vocabulary size."""
    return _content_words(spark, data_dir).agg(approx_distinct(F.col("word")).cast("bigint").alias("n_words_est"))


def _word_stat_aggs(min_price: float) -> list[Column]:
    kept = priced_at_least(min_price)
    mac = kept & F.col("platformmac")
    return [
        F.count_if(kept),
        F.count_if(kept & F.col("detaileddescrip").isNotNull()),
        F.count_if(mac & F.col("detaileddescrip").isNotNull()),
        F.coalesce(F.sum(F.when(mac, F.col("n_content"))), F.lit(0)).cast("bigint"),
    ]


def _priced_frame(
    spark: SparkSession, data_dir: str, min_price: float, text: Column,
    valid: DataFrame | None = None, stop: list[str] | None = None,
) -> DataFrame:
    """Valid rows priced at or above ``min_price``, with the number of content words of ``text``."""
    df = valid_listings(spark, data_dir, valid=valid).where(priced_at_least(min_price)).select(
        "row_no", "priceinitial", "platformmac", "platformwindows", "platformlinux", "detaileddescrip"
    ).withColumn("tokens", tokens(text))
    return with_content(df, stop or load_stopword_set(spark, data_dir))


def word_stats_by_price_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    valid: DataFrame | None = None, stop: list[str] | None = None,
) -> DataFrame:
    """The priced-description statistic for several thresholds in one scan and one aggregation."""
    # Only Mac rows' words are counted, so no other text is split.
    mac_text = F.when(F.col("platformmac"), F.col("detaileddescrip"))
    df = _priced_frame(spark, data_dir, min(thresholds), mac_text, valid, stop)
    aggs = []
    for i, t in enumerate(thresholds):
        for name, agg in zip(("kept", "desc", "macdesc", "words"), _word_stat_aggs(float(t))):
            aggs.append(agg.alias(f"{name}_{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("min_price"),
                    F.col(f"kept_{i}").alias("kept_rows"),
                    F.col(f"desc_{i}").alias("descriptions"),
                    F.col(f"macdesc_{i}").alias("mac_descriptions"),
                    F.col(f"words_{i}").alias("mac_words"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return wide.select(rows.alias("r")).select(
        "r.*",
        F.try_divide(F.col("r.mac_words"), F.col("r.descriptions")).alias("words_per_description"),
        F.try_divide(F.col("r.mac_words"), F.col("r.mac_descriptions")).alias("words_per_mac_description"),
    )


def priced_description_stats(
    spark: SparkSession, data_dir: str, min_price: float = 10.0, valid: DataFrame | None = None,
    stop: list[str] | None = None,
) -> DataFrame:
    """Listings priced at or above ``min_price`` with the words-per-description figures.

    ``words_per_description`` divides the Mac rows' content words by all
    kept descriptions, as the catalogue has always computed it;
    ``words_per_mac_description`` divides by the Mac descriptions only.
    """
    return word_stats_by_price_threshold(spark, data_dir, [min_price], valid, stop).drop("min_price")


def priced_description_rows(
    spark: SparkSession, data_dir: str, min_price: float = 10.0, valid: DataFrame | None = None
) -> DataFrame:
    """The kept rows themselves: ``row_no``, price and original description."""
    return valid_listings(spark, data_dir, valid=valid).where(priced_at_least(min_price)).select(
        "row_no", "priceinitial", "detaileddescrip"
    )


def word_stats_by_platform_label(spark: SparkSession, data_dir: str, min_price: float = 10.0) -> DataFrame:
    """Content words per description among priced listings, per platform label."""
    kept = _priced_frame(spark, data_dir, min_price, F.col("detaileddescrip"))
    return kept.groupBy(platform_label().alias("label")).agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count("detaileddescrip").alias("descriptions"),
        F.coalesce(F.sum("n_content"), F.lit(0)).cast("bigint").alias("words"),
    ).select("label", "kept_rows", "descriptions", "words", F.try_divide(F.col("words"), F.col("descriptions")).alias("words_per_description"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the text jobs. Tokens are unnested with their
# positions and matched against the stopword table with a join.
# ---------------------------------------------------------------------------
_T = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), stop AS ({STOPWORDS_SQL}), "
    f"d AS (SELECT *, {TOKENS_SQL} AS tokens FROM valid), "
    "e AS (SELECT row_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM d), "
    "c AS (SELECT * FROM e WHERE lower(token) NOT IN (SELECT word FROM stop)) "
)

DESCRIPTION_TOKENS_SQL = f"WITH valid AS ({VALID_LISTINGS_SQL}) SELECT row_no, {TOKENS_SQL} AS tokens FROM valid"

CONTENT_TOKEN_ROWS_SQL = _T + "SELECT row_no, CAST(position AS INTEGER) AS position, token FROM c"

DESCRIPTION_TOKEN_STATS_SQL = (
    _T + ", s AS (SELECT row_no, count(*) AS n_content FROM c GROUP BY row_no) "
    "SELECT d.row_no, CAST(len(tokens) AS INTEGER) AS n_tokens, "
    "CAST(len(tokens) - coalesce(n_content, 0) AS INTEGER) AS n_stopwords, "
    "CAST(CASE WHEN tokens IS NOT NULL THEN coalesce(n_content, 0) END AS INTEGER) AS n_content, "
    "CAST(len(list_filter(tokens, lambda x: x = '')) AS INTEGER) AS n_empty FROM d LEFT JOIN s USING (row_no)"
)

CLEAN_DESCRIPTIONS_SQL = (
    _T + ", k AS (SELECT row_no, string_agg(token || ' ', '' ORDER BY position) AS cleaned FROM c GROUP BY row_no) "
    "SELECT d.row_no, CASE WHEN tokens IS NOT NULL THEN coalesce(k.cleaned, '') END AS cleaned, "
    "coalesce(list_contains(list_transform(tokens, lambda x: lower(x)), 'co-op'), false) AS has_coop, "
    "coalesce(list_contains(list_transform(tokens, lambda x: lower(x)), 'story'), false) AS has_story "
    "FROM d LEFT JOIN k USING (row_no)"
)

KEYWORD_DOC_COUNTS_BY_SCORE_SQL = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), d AS (SELECT metacritic, {TOKENS_SQL} AS tokens FROM valid) "
    "SELECT metacritic, count(*) AS n_rows, "
    "count(*) FILTER (WHERE list_contains(list_transform(tokens, lambda x: lower(x)), 'co-op')) AS n_coop, "
    "count(*) FILTER (WHERE list_contains(list_transform(tokens, lambda x: lower(x)), 'story')) AS n_story "
    "FROM d GROUP BY metacritic"
)

DESCRIPTION_TERM_SEARCH_SQL = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), d AS (SELECT row_no, responsename, {TOKENS_SQL} AS tokens FROM valid) "
    "SELECT row_no, responsename AS title FROM d "
    "WHERE list_contains(list_transform(tokens, lambda x: lower(x)), 'co-op') "
    "AND list_contains(list_transform(tokens, lambda x: lower(x)), 'story')"
)

_TERMS = (
    "terms AS (SELECT DISTINCT trim(lower(term), ' ') AS term FROM tracked_terms "
    "WHERE term IS NOT NULL AND trim(lower(term), ' ') <> '')"
)

TRACKED_TERM_DOC_COUNTS_SQL = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), {_TERMS}, "
    f"d AS (SELECT row_no, list_transform({TOKENS_SQL}, lambda x: lower(x)) AS words FROM valid) "
    "SELECT term, count(row_no) AS n_docs FROM terms LEFT JOIN d ON list_contains(words, term) GROUP BY term"
)

TRACKED_TERM_DOC_COUNTS_BY_PLATFORM_LABEL_SQL = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), {_TERMS}, "
    f"d AS (SELECT row_no, {PLATFORM_LABEL_SQL} AS label, list_transform({TOKENS_SQL}, lambda x: lower(x)) AS words "
    "FROM valid) SELECT label, term, count(*) AS n_docs FROM terms JOIN d ON list_contains(words, term) "
    "GROUP BY label, term"
)

CONTENT_WORD_FREQUENCIES_SQL = (
    _T + "SELECT lower(token) AS word, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_docs FROM c GROUP BY 1"
)

TOP_CONTENT_WORDS_SQL = (
    _T + ", f AS (SELECT lower(token) AS word, count(*) AS n_occurrences FROM c GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, word) AS INTEGER) AS rank, word, n_occurrences "
    "FROM f QUALIFY rank <= 20"
)

_W = (
    _T + ", n AS (SELECT row_no, count(*) AS n_content FROM c GROUP BY row_no), "
    "r AS (SELECT d.*, CASE WHEN tokens IS NOT NULL THEN coalesce(n_content, 0) END AS n_content "
    "FROM d LEFT JOIN n USING (row_no)) "
)


def _word_stats_sql(thresholds: list[float]) -> str:
    values = ", ".join(f"({float(t)})" for t in thresholds)
    return (
        _W + f", t AS (SELECT * FROM (VALUES {values}) v(min_price)), "
        "s AS (SELECT min_price, count(row_no) AS kept_rows, count(detaileddescrip) AS descriptions, "
        "count(detaileddescrip) FILTER (WHERE platformmac) AS mac_descriptions, "
        "CAST(coalesce(sum(n_content) FILTER (WHERE platformmac), 0) AS BIGINT) AS mac_words "
        "FROM t LEFT JOIN r ON priceinitial >= min_price AND NOT isnan(priceinitial) GROUP BY min_price) "
        "SELECT *, mac_words / nullif(descriptions, 0) AS words_per_description, "
        "mac_words / nullif(mac_descriptions, 0) AS words_per_mac_description FROM s"
    )


WORD_STATS_BY_PRICE_THRESHOLD_SQL = _word_stats_sql(DEFAULT_THRESHOLDS)

PRICED_DESCRIPTION_STATS_SQL = (
    f"SELECT kept_rows, descriptions, mac_descriptions, mac_words, words_per_description, "
    f"words_per_mac_description FROM ({_word_stats_sql([10.0])})"
)

WORD_STATS_BY_PLATFORM_LABEL_SQL = (
    _W + f"SELECT {PLATFORM_LABEL_SQL} AS label, count(*) AS kept_rows, count(detaileddescrip) AS descriptions, "
    "CAST(coalesce(sum(n_content), 0) AS BIGINT) AS words, "
    "CAST(coalesce(sum(n_content), 0) AS DOUBLE) / nullif(count(detaileddescrip), 0) AS words_per_description "
    "FROM r WHERE priceinitial >= 10 AND NOT isnan(priceinitial) GROUP BY 1"
)

LOAD_STOPWORDS_SQL = STOPWORDS_SQL
