"""Text reports: each catalogue report as ordered lines written to a folder.

A report is a DataFrame of ``(section, seq, line)``: section 0 lines come
first, then the section 1 body in ``seq`` order, then section 2 summary
lines. Writing sorts by (section, seq) with range partitioning, so the part
files of the folder read in report order without gathering lines into one
task. Nulls print as ``null`` and doubles in Java's decimal notation, as
the console programs printed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.operators.ingest import ingest
from gamecat.operators.metrics import observed
from gamecat.plans import catalogue, text, titles
from gamecat.plans.common import load_stopword_set
from gamecat.session import work_dir
from gamecat.sources import tables

# Labels of the summary lines, as the reports print them.
GAMES_COUNT_LABEL = "NumberOfGames: "
MAC_GAMES_COUNT_LABEL = "NumberOfMacGames: "
AVG_SCORE_LABEL = "Average MetaCritic Score: "
AVG_DESCRIPTION_LABEL = "Average Length of Descriptions: "
COOP_LABEL = "Games Mentioning Co-Op: "
STORY_LABEL = "Games Mentioning Story: "


def _s(c: Column) -> Column:
    """Value as printed: null as 'null', booleans as true/false, doubles via Java notation."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def _lines(df: DataFrame, section: int, seq: Column, line: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), seq.cast("double").alias("seq"), line.alias("line"))


def write_report(lines: DataFrame, path: str) -> int:
    """Write the lines in report order as text files under ``path`` (which must not exist yet).

    Returns the number of entries written, counted in the same pass (an entry
    whose text holds newlines spans several physical lines).
    """
    ordered, obs = observed(lines.orderBy("section", "seq").select("line"), "report_entries", n=F.count(F.lit(1)))
    ordered.write.mode("errorifexists").text(path)
    return int(obs.get["n"])


def most_recommended_lines(ranked: DataFrame) -> DataFrame:
    """``<rank>: <title>``"""
    return _lines(ranked, 1, F.col("rank"), F.concat(_s(F.col("rank")), F.lit(": "), _s(F.col("title"))))


def platform_ranking_lines(ranked: DataFrame, counts: DataFrame) -> DataFrame:
    """Both row counts, then ``<rank>: <title> [supportsPC=<b>, supportsLinux=<b>, supportsMacOS=<b>]``."""
    head = _lines(counts, 0, F.lit(0), F.concat(F.lit(GAMES_COUNT_LABEL), _s(F.col("n_valid")))).unionByName(
        _lines(counts, 0, F.lit(1), F.concat(F.lit(MAC_GAMES_COUNT_LABEL), _s(F.col("n_kept"))))
    )
    body = _lines(
        ranked, 1, F.col("rank"),
        F.concat(
            _s(F.col("rank")), F.lit(": "), _s(F.col("title")),
            F.lit(" [supportsPC="), _s(F.col("platformwindows")),
            F.lit(", supportsLinux="), _s(F.col("platformlinux")),
            F.lit(", supportsMacOS="), _s(F.col("platformmac")), F.lit("]"),
        ),
    )
    return head.unionByName(body)


def avg_score_lines(stat: DataFrame) -> DataFrame:
    """One line with the mean score (NaN when no row passed)."""
    mean = F.coalesce(F.col("avg_score").cast("string"), F.lit("NaN"))
    return _lines(stat, 2, F.lit(0), F.concat(F.lit(AVG_SCORE_LABEL), mean))


def score_price_lines(by_score: DataFrame) -> DataFrame:
    """``<score> <mean price>`` per critic score."""
    return _lines(by_score, 1, F.col("metacritic"), F.concat(_s(F.col("metacritic")), F.lit(" "), _s(F.col("avg_price"))))


def priced_description_lines(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """``<price> <description>`` per kept row, then the words-per-description figure last."""
    body = _lines(rows, 1, F.col("row_no"), F.concat(_s(F.col("priceinitial")), F.lit(" "), _s(F.col("detaileddescrip"))))
    mean = F.coalesce(F.col("words_per_description").cast("string"), F.lit("NaN"))
    return body.unionByName(_lines(stats, 2, F.lit(0), F.concat(F.lit(AVG_DESCRIPTION_LABEL), mean)))


def requirement_title_lines(ranked: DataFrame) -> DataFrame:
    """The number of unique titles first, then ``<title>`` in rank order."""
    head = _lines(ranked.agg(F.count(F.lit(1)).alias("n")), 0, F.lit(0), _s(F.col("n")))
    return head.unionByName(_lines(ranked, 1, F.col("rank"), _s(F.col("title"))))


def clean_description_lines(clean: DataFrame) -> DataFrame:
    """Cleaned text per row, then the co-op and story row counts last."""
    body = _lines(clean, 1, F.col("row_no"), _s(F.col("cleaned")))
    totals = text.keyword_totals(clean)
    tail = _lines(totals, 2, F.lit(0), F.concat(F.lit(COOP_LABEL), _s(F.col("n_coop")))).unionByName(
        _lines(totals, 2, F.lit(1), F.concat(F.lit(STORY_LABEL), _s(F.col("n_story"))))
    )
    return body.unionByName(tail)


REPORTS = [
    "most_recommended", "most_recommended_on_platform", "avg_score_on_platform", "avg_price_by_score",
    "price_totals_by_score", "priced_description_stats", "unique_titles_by_requirement", "clean_descriptions",
]


def report_lines(spark: SparkSession, data_dir: str, valid: DataFrame, stop) -> dict[str, DataFrame]:
    """The eight reports as line tables, all built on the same ingested rows."""
    on_platform = catalogue.most_recommended_on_platform(spark, data_dir, valid=valid)
    counts = valid.agg(
        F.count(F.lit(1)).alias("n_valid"), F.count_if(F.col("platformmac")).alias("n_kept")
    )
    return {
        "most_recommended": most_recommended_lines(catalogue.most_recommended(spark, data_dir, valid=valid)),
        "most_recommended_on_platform": platform_ranking_lines(on_platform, counts),
        "avg_score_on_platform": avg_score_lines(catalogue.avg_score_on_platform(spark, data_dir, valid=valid)),
        "avg_price_by_score": score_price_lines(catalogue.avg_price_by_score(spark, data_dir, valid=valid)),
        "price_totals_by_score": score_price_lines(catalogue.price_totals_by_score(spark, data_dir, valid=valid)),
        "priced_description_stats": priced_description_lines(
            text.priced_description_rows(spark, data_dir, valid=valid),
            text.priced_description_stats(spark, data_dir, valid=valid, stop=stop),
        ),
        "unique_titles_by_requirement": requirement_title_lines(
            titles.unique_titles_by_requirement(spark, data_dir, valid=valid)
        ),
        "clean_descriptions": clean_description_lines(text.clean_descriptions(spark, data_dir, valid=valid, stop=stop)),
    }


def catalogue_report_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, delivery_csv: str | None = None, **csv_options
) -> DataFrame:
    """Ingest the delivery once, then write all eight reports, each to its own folder.

    The delivery is the landed ``game_features`` table of ``data_dir``, or,
    when ``delivery_csv`` is given, that CSV delivery read by position (reader
    options pass through) and numbered in file order. The stopword list
    comes from ``data_dir``.

    The typed valid rows are written once to ``<out>/ingested`` and every
    report reads that table, so parsing happens once and a lost executor
    re-reads stored rows instead of re-parsing the delivery. Returns one row
    per report: its name, folder and number of entries written.
    """
    out = out_dir or work_dir(spark, "catalogue_reports")
    if delivery_csv is not None:
        from gamecat.sources.csv import land_listing_csv

        raw = land_listing_csv(spark, delivery_csv, **csv_options)
    else:
        raw = tables.raw_listings(spark, data_dir)
    ingest(raw).write.mode("errorifexists").parquet(f"{out}/ingested")
    valid = spark.read.parquet(f"{out}/ingested")
    stop = load_stopword_set(spark, data_dir)
    written = []
    for name, lines in report_lines(spark, data_dir, valid, stop).items():
        path = f"{out}/{name}"
        written.append((name, path, write_report(lines, path)))
    return spark.createDataFrame(written, "report string, path string, n_entries bigint")
