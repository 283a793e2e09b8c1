"""Titles that haven't been captured for a long time, reported while listing files arrive.

Each title has a state: when it was last captured, and whether it was reported.
A timer runs out once the stream's time is far enough past the last capture, so a
title is reported although no row of its own arrives. A later capture withdraws
the report and sets a new timer.

Reports go through Spark's own Parquet sink, which together with the checkpoint
writes each of them once, whatever restarts there are. A title's report with the
latest capture is the one that holds.

Late rows are never dropped: the stream's time comes from the watermark, but
rows lose their event time before they reach the state and so aren't compared
with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gamecat.operators.ingest import ingest
from gamecat.plans.common import VALID_LISTINGS_SQL, VALID_UPDATE_LISTINGS_SQL
from gamecat.session import work_dir
from gamecat.sources import tables
from gamecat.streaming.jobs import landed, listing_stream

REPORTS = "title string, last_seen long, delisted boolean"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_MICROS = 24 * 60 * 60 * 1_000_000


class Silence(StatefulProcessor):
    """Reports titles without a capture for longer than ``limit`` microseconds."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("title", "last_seen long, reported boolean")

    def _row(self, title: str, last_seen: int, delisted: bool) -> pd.DataFrame:
        self.state.update((last_seen, delisted))
        return pd.DataFrame({"title": [title], "last_seen": [last_seen], "delisted": [delisted]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last_seen = max(int(batch["seen"].max()) for batch in rows)
        before, reported = self.state.get() if self.state.exists() else (None, False)
        if before is not None and last_seen <= before:
            return
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        # The first whole millisecond at which the silence is longer than the limit.
        due = (last_seen + self.limit) // 1000 + 1
        if due <= timerValues.getCurrentWatermarkInMs():
            yield self._row(key[0], last_seen, True)
            return
        self.handle.registerTimer(due)
        row = self._row(key[0], last_seen, False)
        if reported:
            yield row

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last_seen, _ = self.state.get()
        yield self._row(key[0], last_seen, True)

    def close(self) -> None:
        pass


def run_delisted_titles(spark: SparkSession, source: DataFrame, state_dir: str, days: int = 30) -> DataFrame:
    """Process what has arrived in ``source`` (raw listings), and return the titles that are delisted by now.

    Calls with the same ``state_dir`` go on where the last one stopped.
    """
    # A null title is a title too; stored keys aren't null.
    title = F.coalesce(F.concat(F.lit("="), F.col("responsename")), F.lit("null"))
    seen = ingest(source).withWatermark("crawled_at", "0 seconds").select(title.alias("title"), F.unix_micros("crawled_at").alias("seen"))
    reports = seen.groupBy("title").transformWithStateInPandas(Silence(days * DAY_MICROS), REPORTS, "append", "eventTime")
    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the state store that supports timers
    try:
        query = reports.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start(f"{state_dir}/reports")
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, provider)
    return delisted_titles(spark, state_dir)


def delisted_titles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Titles whose latest report says that they are delisted: ``title`` and ``last_seen_at``."""
    reports = spark.read.schema(REPORTS).parquet(f"{state_dir}/reports")
    latest = reports.groupBy("title").agg(F.max(F.struct("last_seen", "delisted")).alias("latest")).where("latest.delisted")
    title = F.when(F.startswith("title", F.lit("=")), F.substring("title", 2, F.length("title")))
    return latest.select(title.alias("title"), F.timestamp_micros("latest.last_seen").alias("last_seen_at"))


def stream_delisted_titles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Titles not captured for thirty days, after both deliveries have been read as streams."""
    first, later = (listing_stream(spark, landed(data_dir, table)) for table in (tables.LISTINGS, tables.LISTING_UPDATES))
    return run_delisted_titles(spark, first.union(later), state_dir or work_dir(spark, "stream_delisted_titles"))


STREAM_DELISTED_TITLES_SQL = (
    f"WITH c AS (SELECT responsename AS title, crawled_at FROM ({VALID_LISTINGS_SQL}) UNION ALL "
    f"SELECT responsename, crawled_at FROM ({VALID_UPDATE_LISTINGS_SQL})) SELECT title, max(crawled_at) AS last_seen_at FROM c "
    "GROUP BY title HAVING max(crawled_at) < (SELECT max(crawled_at) FROM c) - INTERVAL 30 DAY"
)
