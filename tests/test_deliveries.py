"""Jobs over several deliveries: prices before a capture, the refreshed catalogue, delisted titles."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gamecat.operators.asof import with_latest_before
from gamecat.plans import refresh
from gamecat.schema import RAW_SCHEMA
from gamecat.sources import tables
from gamecat.streaming import delisted
from gamecat.streaming.jobs import listing_stream
from tests.builders import listing
from tests.compare import assert_same, spark_rows

START = dt.datetime(2026, 3, 1)


def test_latest_before_with_ties_missing_times_and_a_hot_key(spark):
    def rows(n: int, offset: int) -> list[tuple]:
        keys = ["hot", "hot", "hot", "b", None, "Hot"]
        times = [None, *(START + dt.timedelta(minutes=m) for m in range(40))]
        return [(offset + i, keys[i * 7 % 6], times[i * 13 % 41], float(i)) for i in range(n)]

    history, asking = rows(600, 0), rows(400, 1_000)
    expected = []
    for n, key, time, value in asking:
        before = [(t, m, v) for m, k, t, v in history if k == key and t is not None and time is not None and t <= time]
        expected.append((n, max(before)[1] if before else None))
    schema = "n long, key string, at timestamp, value double"
    found = with_latest_before(spark.createDataFrame(asking, schema), spark.createDataFrame(history, schema), "key", "at", "n")
    assert found.columns == ["n", "key", "at", "value", "earlier"]
    assert sorted((r.n, r.earlier and r.earlier.n) for r in found.collect()) == expected
    none = spark.createDataFrame([], schema)
    assert with_latest_before(none, none, "key", "at", "n").count() == 0
    assert with_latest_before(spark.createDataFrame(asking, schema), none, "key", "at", "n").where("earlier is null").count() == 400


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_applying_a_delivery_again_changes_nothing(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    refresh.catalogue_refresh(spark, data_dir, str(tmp_path))
    last = tables.LISTING_REVISIONS
    before = spark.read.parquet(f"{tmp_path}/{last}/catalogue")
    raw = tables.raw_listings(spark, data_dir, last)
    again = refresh.apply_delivery(raw, f"{tmp_path}/again", before)
    assert_same(spark_rows(again.drop("change")), spark_rows(before.drop("change")))
    report = refresh.delivery_report(raw, f"{tmp_path}/again").first()
    assert (report.n_added, report.n_changed) == (0, 0)
    set_aside = spark.read.parquet(f"{tmp_path}/{last}/quarantine")
    assert set_aside.count() + spark.read.parquet(f"{tmp_path}/{last}/listings").count() == raw.count()
    assert set(raw.columns) < set(set_aside.columns)


def test_stored_rows_are_filtered_in_the_scan(spark, tmp_path):
    raw = spark.createDataFrame([listing(i, priceinitial=str(i)) for i in range(1, 9)], RAW_SCHEMA)
    refresh.apply_delivery(raw, str(tmp_path))
    cheap = spark.read.parquet(f"{tmp_path}/listings").where("priceinitial < 3 and platformmac = false")
    plan = cheap._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "LessThan(priceinitial,3.0)" in pushed and "platformmac" in pushed
    assert cheap.count() == 2


def capture(row_no: int, title: str | None, days: float, **fields) -> tuple:
    row = listing(row_no, responsename=title, **fields)
    return (row_no, START + dt.timedelta(days=days), *row[2:])


def test_titles_are_reported_and_withdrawn_across_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def arrive(*rows: tuple) -> set:
        spark.createDataFrame(list(rows), RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = delisted.run_delisted_titles(spark, listing_stream(spark, landing), state)
        return {(r.title, (r.last_seen_at - START).days) for r in found.collect()}

    assert arrive(capture(1, "a", 0), capture(2, "b", 10), capture(3, None, 0), capture(4, "", 30)) == set()
    # Thirty days exactly are not too long; a row with a bad price doesn't count.
    assert arrive(capture(5, "c", 31), capture(6, "b", 90, pricefinal="free")) == {("a", 0), (None, 0)}
    # One comes back. The other has a late row, which is still too old.
    assert arrive(capture(7, "a", 32), capture(8, None, 0.5), capture(9, "d", -20)) == {(None, 0), ("d", -20)}
    assert arrive(capture(10, "c", 61)) == {(None, 0), ("d", -20), ("b", 10), ("", 30)}
    reports = spark.read.parquet(f"{state}/reports")
    assert reports.count() == reports.distinct().count()
