"""Streaming catalogue jobs over listing files as they arrive.

Each job reads Parquet listing files from a landing folder as a stream,
applies the same typed ingest as the batch jobs, and keeps its result in
a folder with a checkpoint, so a stopped job resumes where it left off:

* running aggregates and latest rows per title live in Spark's state store;
  every micro-batch appends the keys it changed to a Parquet table, whose
  current state is each key's latest row;
* the top ten is published whole after every micro-batch, from the one
  published before it;
* cleaned descriptions go through Spark's own Parquet sink.

A batch that is replayed after a failure appends equal rows again, which
changes no result; the sink of the cleaned descriptions writes no row twice.

``run_*`` functions take explicit folders; the functions named after the
jobs take ``(spark, data_dir)``, read the landed tables of that folder as
streams, keep their state under the session's checkpoint folder, run until
all available input is processed, and return the final result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamecat.functions.text import contains_phrase, has_token, rebuild_text, tokens
from gamecat.operators.appended import read_appended
from gamecat.operators.dedup import latest_per_key
from gamecat.operators.ingest import ingest, valid_rows
from gamecat.operators.ranking import by_recommendations, top_k
from gamecat.plans.common import TOKENS_SQL, VALID_LISTINGS_SQL, load_stopword_set
from gamecat.plans.text import CLEAN_DESCRIPTIONS_SQL, with_content
from gamecat.plans.titles import UNIQUE_TITLES_BY_REQUIREMENT_SQL
from gamecat.plans.updates import CATALOGUE_DDL, CATALOGUE_FIELDS, catalogue_rows
from gamecat.schema import RAW_SCHEMA
from gamecat.session import work_dir
from gamecat.sources import tables


def landed(data_dir: str, table: str) -> str:
    """Path of a landed table as a stream source, be it one file or a folder of part files.

    A stream takes a plain path for a folder; as a pattern it also matches a single file.
    """
    return f"{data_dir}/{table}.parque[t]"


def listing_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw listing rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _append_to(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: append the batch's changed rows, with the batch's number, to the table at ``path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return apply


def _current(spark: SparkSession, path: str, keys: list[str], schema_ddl: str) -> DataFrame:
    """Each key's row from the latest batch that changed it."""
    changes = read_appended(spark, path, schema_ddl + ", batch bigint")
    return latest_per_key(changes, keys, [F.col("batch").desc()]).drop("batch")


# --- running price totals per critic score ----------------------------------------------------

PRICE_TOTALS_DDL = "metacritic int, n_rows bigint, price_sum double"


def run_avg_price_by_score(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Running count, price total and mean per critic score.

    Totals live in the streaming state store; every micro-batch appends the
    scores whose totals changed, and the latest row of each score holds.
    """
    totals = ingest(source).groupBy("metacritic").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("priceinitial").alias("price_sum")
    )
    changes = f"{state_dir}/changes"
    _run(totals, f"{state_dir}/checkpoint", _append_to(changes), "update")
    final = _current(spark, changes, ["metacritic"], PRICE_TOTALS_DDL)
    return final.select(
        "metacritic", "n_rows", "price_sum", F.try_divide(F.col("price_sum"), F.col("n_rows")).alias("avg_price")
    )


def stream_avg_price_by_score(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    return run_avg_price_by_score(spark, source, state_dir or work_dir(spark, "stream_avg_price_by_score"))


# --- running keyword totals -------------------------------------------------------------------

KEYWORD_TOTALS_DDL = "n_rows bigint, n_coop bigint, n_story bigint"


def run_keyword_doc_counts(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Running totals of valid rows and rows mentioning co-op and story."""
    toks = tokens(F.col("detaileddescrip"))
    totals = ingest(source).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has_token(toks, "co-op")).alias("n_coop"),
        F.count_if(has_token(toks, "story")).alias("n_story"),
    )
    changes = f"{state_dir}/changes"
    _run(totals, f"{state_dir}/checkpoint", _append_to(changes), "complete")
    published = read_appended(spark, changes, KEYWORD_TOTALS_DDL + ", batch bigint")
    return published.orderBy(F.desc("batch")).limit(1).drop("batch")


def stream_keyword_doc_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    return run_keyword_doc_counts(spark, source, state_dir or work_dir(spark, "stream_keyword_doc_counts"))


# --- continuously updated top ten -------------------------------------------------------------

TOP_DDL = "rank int, row_no bigint, title string, recommendationcount int"


def run_top_recommended(spark: SparkSession, source: DataFrame, state_dir: str, k: int = 10) -> DataFrame:
    """Top k valid rows by recommendations, published whole after every micro-batch.

    Each batch has a folder with the top k after it, made from the folder of
    the batch before and its own rows, so a batch reads k stored rows however
    many there were before.
    """
    table = f"{state_dir}/top"
    rows = ingest(source).select("row_no", F.col("responsename").alias("title"), "recommendationcount")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = read_appended(batch.sparkSession, f"{table}/batch={batch_id - 1}", TOP_DDL).dropDuplicates(["rank"])
        best = top_k(batch.unionByName(before.drop("rank")), by_recommendations(), k)
        best.select(F.col("rank").cast("int"), "row_no", "title", "recommendationcount").write.mode("append").parquet(
            f"{table}/batch={batch_id}"
        )

    _run(rows, f"{state_dir}/checkpoint", apply)
    return _current(spark, table, ["rank"], TOP_DDL)


def stream_top_recommended(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    return run_top_recommended(spark, source, state_dir or work_dir(spark, "stream_top_recommended"))


# --- hourly capture counts with late rows -----------------------------------------------------

HOURLY_DDL = "window_start timestamp, n_rows bigint, n_valid bigint"


def run_hourly_listing_counts(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Rows and valid rows per UTC clock hour of ``crawled_at``.

    No watermark is set: a late row, however late, updates its own hour.
    The state holds one small row per hour seen.
    """
    counts = source.groupBy(F.window("crawled_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid_rows()).alias("n_valid")
    ).select(F.col("w.start").alias("window_start"), "n_rows", "n_valid")
    changes = f"{state_dir}/changes"
    _run(counts, f"{state_dir}/checkpoint", _append_to(changes), "update")
    return _current(spark, changes, ["window_start"], HOURLY_DDL)


def stream_hourly_listing_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    return run_hourly_listing_counts(spark, source, state_dir or work_dir(spark, "stream_hourly_listing_counts"))


# --- clean descriptions, appended exactly once ------------------------------------------------

CLEANED_DDL = "row_no bigint, cleaned string"


def run_clean_descriptions_sink(spark: SparkSession, source: DataFrame, stop: list[str], out_dir: str) -> DataFrame:
    """Append ``row_no`` and the stopword-free description of every valid row under ``out_dir``.

    Spark's Parquet sink records which files belong to which batch, so every
    row lands exactly once, whatever restarts there are.
    """
    rows = ingest(source).select("row_no", tokens(F.col("detaileddescrip")).alias("tokens"))
    cleaned = with_content(rows, stop).select("row_no", rebuild_text(F.col("kept")).alias("cleaned"))
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/data")
    )
    query.awaitTermination()
    return read_clean_sink(spark, out_dir)


def read_clean_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by the clean-description sink."""
    return read_appended(spark, f"{out_dir}/data", CLEANED_DDL)


def stream_clean_descriptions_sink(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    stop = load_stopword_set(spark, data_dir)
    return run_clean_descriptions_sink(spark, source, stop, state_dir or work_dir(spark, "stream_clean_descriptions_sink"))


# --- titles whose listings mention a requirement phrase ---------------------------------------

REQUIREMENT_DDL = "title string, row_no bigint, recommendationcount int"


def run_requirement_titles(spark: SparkSession, source: DataFrame, state_dir: str, phrase: str = "windows xp") -> DataFrame:
    """Latest matching row per title, kept in the streaming state store.

    Each micro-batch appends the titles whose latest matching row changed, so
    it costs work in proportion to its own rows, not to the whole table.
    """
    rows = ingest(source).where(contains_phrase(F.col("pcminreqstext"), phrase))
    latest = rows.groupBy(F.col("responsename").alias("title")).agg(
        F.max(F.struct("row_no", "recommendationcount")).alias("r")
    ).select("title", "r.row_no", "r.recommendationcount")
    changes = f"{state_dir}/changes"
    _run(latest, f"{state_dir}/checkpoint", _append_to(changes), "update")
    return _current(spark, changes, ["title"], REQUIREMENT_DDL)


def stream_requirement_titles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    source = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    return run_requirement_titles(spark, source, state_dir or work_dir(spark, "stream_requirement_titles"))


# --- one-listing-per-title catalogue kept current ---------------------------------------------

def run_latest_listing_per_title(
    spark: SparkSession, base: DataFrame, update: DataFrame, state_dir: str
) -> DataFrame:
    """Keep the one-listing-per-title catalogue current as listing files arrive.

    The latest valid row per title lives in the streaming state store, keyed
    by title: rows of the later delivery outrank every base row, and within
    a delivery the higher ``row_no`` wins, so arrival order and batch
    boundaries do not change the result. Every micro-batch appends the titles
    it changed (work in proportion to the batch), and the latest row of each
    title holds.
    """
    rows = catalogue_rows(ingest(base), "base", 0).unionByName(catalogue_rows(ingest(update), "update", 1))
    kept = ["source_rank", "row_no", "source", "crawled_at", "metacritic", "recommendationcount", "priceinitial"]
    latest = rows.groupBy("title").agg(F.max(F.struct(*kept)).alias("r")).select("title", *[f"r.{c}" for c in kept])
    changes = f"{state_dir}/changes"
    _run(latest, f"{state_dir}/checkpoint", _append_to(changes), "update")
    return _current(spark, changes, ["title"], CATALOGUE_DDL).select(*CATALOGUE_FIELDS)


def stream_latest_listing_per_title(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    base = listing_stream(spark, landed(data_dir, tables.LISTINGS))
    update = listing_stream(spark, landed(data_dir, tables.LISTING_UPDATES))
    return run_latest_listing_per_title(spark, base, update, state_dir or work_dir(spark, "stream_latest_listing_per_title"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of the streams that plain SQL states.
# ---------------------------------------------------------------------------
STREAM_KEYWORD_DOC_COUNTS_SQL = (
    f"WITH valid AS ({VALID_LISTINGS_SQL}), d AS (SELECT {TOKENS_SQL} AS tokens FROM valid) "
    "SELECT count(*) AS n_rows, "
    "count(*) FILTER (WHERE list_contains(list_transform(tokens, lambda x: lower(x)), 'co-op')) AS n_coop, "
    "count(*) FILTER (WHERE list_contains(list_transform(tokens, lambda x: lower(x)), 'story')) AS n_story FROM d"
)

STREAM_CLEAN_DESCRIPTIONS_SINK_SQL = f"SELECT row_no, cleaned FROM ({CLEAN_DESCRIPTIONS_SQL})"

STREAM_REQUIREMENT_TITLES_SQL = f"SELECT title, row_no, recommendationcount FROM ({UNIQUE_TITLES_BY_REQUIREMENT_SQL})"

STREAM_HOURLY_LISTING_COUNTS_SQL = (
    f"WITH v AS (SELECT row_no FROM ({VALID_LISTINGS_SQL})) "
    "SELECT CAST(date_trunc('hour', timezone('UTC', crawled_at)) AS TIMESTAMP) AS window_start, count(*) AS n_rows, "
    "count(v.row_no) AS n_valid FROM game_features g LEFT JOIN v USING (row_no) GROUP BY 1"
)
