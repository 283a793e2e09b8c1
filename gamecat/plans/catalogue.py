"""Ranking, platform and critic-score reports over valid listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.dates import release_date
from gamecat.functions.platforms import PLATFORM_REQUESTS, platform_label, supports
from gamecat.operators.ranking import by_recommendations, top_k, top_k_per_group, with_global_position
from gamecat.plans.common import PLATFORM_LABEL_SQL, VALID_LISTINGS_SQL, valid_listings
from gamecat.schema import FLAG_FIELDS


def most_recommended(spark: SparkSession, data_dir: str, k: int = 10, valid: DataFrame | None = None) -> DataFrame:
    """The k most recommended listings, numbered, ties to the later row."""
    rows = valid_listings(spark, data_dir, valid=valid).select(
        "row_no", F.col("responsename").alias("title"), "recommendationcount"
    )
    return top_k(rows, by_recommendations(), k).select(
        F.col("rank").cast("int"), "row_no", "title", "recommendationcount"
    )


def most_recommended_on_platform(
    spark: SparkSession, data_dir: str, pc: bool = False, linux: bool = False, mac: bool = True, k: int = 10,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Top k listings supporting every requested platform, with counts before and after the filter.

    Both counts come from one aggregation over the valid rows; the ranking
    is a top-k on the filtered rows.
    """
    valid = valid_listings(spark, data_dir, valid=valid)
    counts = valid.agg(
        F.count(F.lit(1)).alias("n_valid"), F.count_if(supports(pc, linux, mac)).alias("n_kept")
    )
    kept = valid.where(supports(pc, linux, mac)).select(
        "row_no", F.col("responsename").alias("title"), "recommendationcount",
        "platformwindows", "platformlinux", "platformmac",
    )
    best = top_k(kept, by_recommendations(), k).withColumn("_one", F.lit(1))
    # counts is a single aggregate row, so broadcasting it is bounded.
    one_row = F.broadcast(counts.withColumn("_one", F.lit(1)))
    return best.join(one_row, "_one").select(
        F.col("rank").cast("int"), "row_no", "title", "platformwindows", "platformlinux", "platformmac",
        "n_valid", "n_kept",
    )


def avg_score_on_platform(
    spark: SparkSession, data_dir: str, pc: bool = False, linux: bool = False, mac: bool = True,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Row count, 64-bit critic-score sum and mean of rows supporting the requested platforms."""
    kept = valid_listings(spark, data_dir, valid=valid).where(supports(pc, linux, mac))
    return kept.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("metacritic").cast("bigint")).alias("score_sum"),
    ).select("n_rows", "score_sum", F.try_divide(F.col("score_sum"), F.col("n_rows")).alias("avg_score"))


def _request_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PLATFORM_REQUESTS, "pc boolean, linux boolean, mac boolean")


def _request_cols(prefix: str, pc: bool, linux: bool, mac: bool) -> str:
    return f"{prefix}_{int(pc)}{int(linux)}{int(mac)}"


def avg_score_by_platform_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score count, sum and mean under all eight platform requests, in one scan."""
    valid = valid_listings(spark, data_dir)
    score = F.col("metacritic").cast("bigint")
    aggs = []
    for req in PLATFORM_REQUESTS:
        cond = supports(*req)
        aggs.append(F.count_if(cond).alias(_request_cols("n", *req)))
        aggs.append(F.sum(F.when(cond, score)).alias(_request_cols("s", *req)))
    wide = valid.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(req[0]).alias("pc"), F.lit(req[1]).alias("linux"), F.lit(req[2]).alias("mac"),
                    F.col(_request_cols("n", *req)).alias("n_rows"),
                    F.col(_request_cols("s", *req)).alias("score_sum"),
                )
                for req in PLATFORM_REQUESTS
            ]
        )
    )
    return wide.select(rows.alias("r")).select(
        "r.pc", "r.linux", "r.mac", "r.n_rows", "r.score_sum",
        F.try_divide(F.col("r.score_sum"), F.col("r.n_rows")).alias("avg_score"),
    )


def platform_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each of the eight platform requests, in one scan."""
    return avg_score_by_platform_request(spark, data_dir).select(
        "pc", "linux", "mac", F.col("n_rows").alias("n_kept")
    )


def listings_per_platform_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings per platform label ('', 'Win', ..., 'WinMacLnx')."""
    return valid_listings(spark, data_dir).groupBy(platform_label().alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def platform_label_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean price and mean recommendations per (platform label, critic score)."""
    return valid_listings(spark, data_dir).groupBy(platform_label().alias("label"), "metacritic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("priceinitial").alias("avg_price"),
        F.avg("recommendationcount").alias("avg_recs"),
    )


def avg_price_by_score(spark: SparkSession, data_dir: str, valid: DataFrame | None = None) -> DataFrame:
    """Mean initial price per critic score (0 included). A NaN price makes its mean NaN."""
    return valid_listings(spark, data_dir, valid=valid).groupBy("metacritic").agg(F.avg("priceinitial").alias("avg_price"))


def price_totals_by_score(spark: SparkSession, data_dir: str, valid: DataFrame | None = None) -> DataFrame:
    """Row count, price total and mean from that total, per critic score."""
    return (
        valid_listings(spark, data_dir, valid=valid)
        .groupBy("metacritic")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("priceinitial").alias("price_sum"))
        .select("metacritic", "n_rows", "price_sum", F.try_divide(F.col("price_sum"), F.col("n_rows")).alias("avg_price"))
    )


def recommendation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid listing with its gap-free position in the full recommendation order."""
    rows = valid_listings(spark, data_dir).select("row_no", "recommendationcount")
    return with_global_position(rows, by_recommendations(), "position").select(
        "position", "row_no", "recommendationcount"
    )


def top_recommended_per_score(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most recommended listings of every critic score."""
    rows = valid_listings(spark, data_dir).select(
        "metacritic", "row_no", F.col("responsename").alias("title"), "recommendationcount"
    )
    return top_k_per_group(rows, ["metacritic"], by_recommendations(), k).select(
        "metacritic", F.col("rank").cast("int"), "row_no", "title", "recommendationcount"
    )


def top_recommended_per_platform_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most recommended listings of every platform label."""
    rows = valid_listings(spark, data_dir).select(
        platform_label().alias("label"), "row_no", F.col("responsename").alias("title"), "recommendationcount"
    )
    return top_k_per_group(rows, ["label"], by_recommendations(), k).select(
        "label", F.col("rank").cast("int"), "row_no", "title", "recommendationcount"
    )


def approx_price_quantiles_by_score(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per critic score in one aggregation.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n/accuracy, far inside 1% of the group size.
    NaN prices are left out; ``n_prices`` is exact.
    """
    prices = valid_listings(spark, data_dir).where(~F.isnan("priceinitial"))
    q = F.percentile_approx("priceinitial", [0.25, 0.5, 0.75], accuracy)
    return prices.groupBy("metacritic").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q")).select(
        "metacritic", "n_prices", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


# The genre flags, in delivery order.
GENRE_FIELDS = [c for c in FLAG_FIELDS if c.startswith("genreis")]


def listings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year (null when no date can be read): listings, titles, mean price, mean critic score.

    The mean score is over scored listings (metacritic > 0) only. Titles are
    counted per (year, title) first, so a frequent title combines map-side.
    """
    valid = valid_listings(spark, data_dir).select(
        F.year(release_date(F.col("releasedate"))[0]).alias("release_year"), "responsename", "priceinitial", "metacritic"
    )
    per_title = valid.groupBy("release_year", "responsename").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("priceinitial").alias("price_sum"),
        F.sum(F.when(F.col("metacritic") > 0, F.col("metacritic").cast("bigint"))).alias("score_sum"),
        F.count_if(F.col("metacritic") > 0).alias("n_scored"),
    )
    totals = per_title.groupBy("release_year").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_titles"), F.sum("price_sum").alias("price_sum"),
        F.sum("score_sum").alias("score_sum"), F.sum("n_scored").alias("n_scored"),
    )
    return totals.select(
        "release_year", "n_rows", "n_titles",
        F.try_divide(F.col("price_sum"), F.col("n_rows")).alias("avg_price"),
        F.try_divide(F.col("score_sum"), F.col("n_scored")).alias("avg_score"),
    )


def genre_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre flag: listings with it, scored listings, their mean critic score, and mean price.

    One scan and one global aggregation for all 13 genres (no shuffle of
    rows); every genre appears, zeros included.
    """
    valid = valid_listings(spark, data_dir)
    scored = F.col("metacritic") > 0
    aggs = []
    for g in GENRE_FIELDS:
        aggs += [
            F.count_if(F.col(g)).alias(f"{g}__n"),
            F.count_if(F.col(g) & scored).alias(f"{g}__s"),
            F.sum(F.when(F.col(g) & scored, F.col("metacritic").cast("bigint"))).alias(f"{g}__ss"),
            F.sum(F.when(F.col(g), F.col("priceinitial"))).alias(f"{g}__p"),
        ]
    wide = valid.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(g[len("genreis"):]).alias("genre"), F.col(f"{g}__n").alias("n_rows"),
            F.col(f"{g}__s").alias("n_scored"), F.col(f"{g}__ss").alias("score_sum"), F.col(f"{g}__p").alias("price_sum"),
        )
        for g in GENRE_FIELDS
    ]))
    return wide.select(rows.alias("r")).select(
        "r.genre", "r.n_rows", "r.n_scored",
        F.try_divide(F.col("r.score_sum"), F.col("r.n_scored")).alias("avg_score"),
        F.try_divide(F.col("r.price_sum"), F.col("r.n_rows")).alias("avg_price"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.
# ---------------------------------------------------------------------------

_V = f"WITH valid AS ({VALID_LISTINGS_SQL}) "
_REC_ORDER = "recommendationcount DESC, row_no DESC"

MOST_RECOMMENDED_SQL = (
    _V + f"SELECT CAST(row_number() OVER (ORDER BY {_REC_ORDER}) AS INTEGER) AS rank, row_no, "
    f"responsename AS title, recommendationcount FROM valid QUALIFY rank <= 10"
)

MOST_RECOMMENDED_MAC_SQL = (
    _V + ", kept AS (SELECT * FROM valid WHERE platformmac) "
    f"SELECT CAST(row_number() OVER (ORDER BY {_REC_ORDER}) AS INTEGER) AS rank, row_no, responsename AS title, "
    "platformwindows, platformlinux, platformmac, (SELECT count(*) FROM valid) AS n_valid, "
    "(SELECT count(*) FROM kept) AS n_kept FROM kept QUALIFY rank <= 10"
)

AVG_SCORE_MAC_SQL = (
    _V + "SELECT count(*) AS n_rows, CAST(sum(metacritic) AS BIGINT) AS score_sum, "
    "CAST(sum(metacritic) AS DOUBLE) / nullif(count(*), 0) AS avg_score FROM valid WHERE platformmac"
)

AVG_SCORE_BY_PLATFORM_REQUEST_SQL = (
    _V + ", req AS (SELECT * FROM (VALUES (false), (true)) a(pc), (VALUES (false), (true)) b(linux), "
    "(VALUES (false), (true)) c(mac)) "
    "SELECT pc, linux, mac, count(row_no) AS n_rows, CAST(sum(metacritic) AS BIGINT) AS score_sum, "
    "CAST(sum(metacritic) AS DOUBLE) / nullif(count(row_no), 0) AS avg_score FROM req LEFT JOIN valid "
    "ON (NOT pc OR platformwindows) AND (NOT linux OR platformlinux) AND (NOT mac OR platformmac) "
    "GROUP BY pc, linux, mac"
)

PLATFORM_FILTER_COUNTS_SQL = (
    _V + ", req AS (SELECT * FROM (VALUES (false), (true)) a(pc), (VALUES (false), (true)) b(linux), "
    "(VALUES (false), (true)) c(mac)) "
    "SELECT pc, linux, mac, count(row_no) AS n_kept FROM req LEFT JOIN valid "
    "ON (NOT pc OR platformwindows) AND (NOT linux OR platformlinux) AND (NOT mac OR platformmac) "
    "GROUP BY pc, linux, mac"
)

LISTINGS_PER_PLATFORM_LABEL_SQL = _V + f"SELECT {PLATFORM_LABEL_SQL} AS label, count(*) AS n_rows FROM valid GROUP BY 1"

PLATFORM_LABEL_SCORE_SUMMARY_SQL = (
    _V + f"SELECT {PLATFORM_LABEL_SQL} AS label, metacritic, count(*) AS n_rows, avg(priceinitial) AS avg_price, "
    "avg(recommendationcount) AS avg_recs FROM valid GROUP BY 1, 2"
)

AVG_PRICE_BY_SCORE_SQL = _V + "SELECT metacritic, avg(priceinitial) AS avg_price FROM valid GROUP BY metacritic"

PRICE_TOTALS_BY_SCORE_SQL = (
    _V + "SELECT metacritic, count(*) AS n_rows, sum(priceinitial) AS price_sum, "
    "sum(priceinitial) / count(*) AS avg_price FROM valid GROUP BY metacritic"
)

RECOMMENDATION_RANKING_SQL = (
    _V + f"SELECT row_number() OVER (ORDER BY {_REC_ORDER}) AS position, row_no, recommendationcount FROM valid"
)

TOP_RECOMMENDED_PER_SCORE_SQL = (
    _V + f"SELECT metacritic, CAST(row_number() OVER (PARTITION BY metacritic ORDER BY {_REC_ORDER}) AS INTEGER) "
    "AS rank, row_no, responsename AS title, recommendationcount FROM valid QUALIFY rank <= 3"
)

TOP_RECOMMENDED_PER_PLATFORM_LABEL_SQL = (
    _V + f", l AS (SELECT {PLATFORM_LABEL_SQL} AS label, * FROM valid) "
    f"SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY {_REC_ORDER}) AS INTEGER) AS rank, "
    "row_no, responsename AS title, recommendationcount FROM l QUALIFY rank <= 10"
)

LISTINGS_BY_RELEASE_YEAR_SQL = (
    _V + ", d AS (SELECT lower(trim(releasedate, ' ')) AS day, * FROM valid), y AS (SELECT year(coalesce("
    "CASE WHEN regexp_full_match(day, '[a-z]{3} [0-9]{1,2} [0-9]{4}') THEN try_strptime(day, '%b %d %Y') END, "
    "CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d') END, "
    "CASE WHEN regexp_full_match(day, '(q[1-4] )?[0-9]{4}') THEN try_strptime(right(day, 4), '%Y') END)) "
    "AS release_year, * FROM d) "
    "SELECT release_year, count(*) AS n_rows, count(DISTINCT coalesce(responsename, chr(0) || 'null')) AS n_titles, "
    "sum(priceinitial) / count(*) AS avg_price, "
    "CAST(sum(metacritic) FILTER (WHERE metacritic > 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE metacritic > 0), 0) "
    "AS avg_score FROM y GROUP BY release_year"
)


def _genre_score_summary_sql() -> str:
    parts = [
        f"SELECT '{g[len('genreis'):]}' AS genre, count(*) FILTER (WHERE {g}) AS n_rows, "
        f"count(*) FILTER (WHERE {g} AND metacritic > 0) AS n_scored, "
        f"CAST(sum(metacritic) FILTER (WHERE {g} AND metacritic > 0) AS DOUBLE) / "
        f"nullif(count(*) FILTER (WHERE {g} AND metacritic > 0), 0) AS avg_score, "
        f"sum(priceinitial) FILTER (WHERE {g}) / nullif(count(*) FILTER (WHERE {g}), 0) AS avg_price FROM valid"
        for g in GENRE_FIELDS
    ]
    return _V + " UNION ALL ".join(parts)


# Per-genre counts and means over valid listings.
GENRE_SCORE_SUMMARY_SQL = _genre_score_summary_sql()
