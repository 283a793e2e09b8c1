"""Tables that are only appended to: repeated and half-finished writes change no result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from gamecat.operators.appended import append_part, read_appended
from gamecat.plans import updates
from gamecat.streaming import jobs
from tests.builders import land, listing
from tests.compare import spark_rows


def test_a_part_holds_each_key_once_whatever_is_repeated(spark):
    path = tempfile.mkdtemp(prefix="gamecat-appended-") + "/t"
    ddl = "title string, row_no long"
    assert read_appended(spark, path, ddl).count() == 0
    rows = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], ddl)
    append_part(rows.where("row_no < 3"), path, "delivery", 0, ["title"])  # a write that ended half-way
    append_part(rows, path, "delivery", 0, ["title"])
    append_part(rows, path, "delivery", 0, ["title"])
    append_part(rows.where("row_no = 1"), path, "delivery", 1, ["title"])
    stored = read_appended(spark, path, ddl + ", delivery int").collect()
    assert sorted(map(tuple, stored), key=str) == sorted([("a", 1, 0), (None, 2, 0), ("b", 3, 0), ("a", 1, 1)], key=str)


def test_merge_rerun_leaves_the_tables_unchanged(spark):
    base = [listing(1, responsename="Alpha"), listing(2, responsename=None), listing(3, responsename="Beta")]
    update = [listing(1, responsename=None), listing(2, responsename="Gamma"), listing(3, responsename="Beta", priceinitial="free")]
    data_dir = land(spark, base, update_rows=update)
    folder = tempfile.mkdtemp(prefix="gamecat-merge-")

    def stored():
        return [spark.read.parquet(f"{folder}/{name}").count() for name in ("catalogue", "quarantine")]

    once = spark_rows(updates.merge_listing_update(spark, data_dir, store_dir=folder))
    sizes = stored()
    assert sizes == [5, 1] and len(once) == 4
    again = spark_rows(updates.merge_listing_update(spark, data_dir, store_dir=folder))
    assert once == again and stored() == sizes
    assert once == spark_rows(updates.merge_listing_update(spark, data_dir, store_dir=folder, update_version=2))
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert {"bad_fields", "responsename", "priceinitial"} <= set(quarantined.columns)


def test_later_delivery_wins_though_its_row_numbers_start_again(spark):
    folder = tempfile.mkdtemp(prefix="gamecat-m-")
    base = [listing(5, responsename="Alpha", priceinitial="1.0")]
    first = land(spark, base, update_rows=[listing(9, responsename="Alpha", priceinitial="2.0")])
    second = land(spark, base, update_rows=[listing(0, responsename="Alpha", priceinitial="3.0")])
    updates.merge_listing_update(spark, first, store_dir=folder)
    merged = updates.merge_listing_update(spark, second, store_dir=folder, update_version=2).collect()
    assert [(x["row_no"], x["priceinitial"]) for x in merged] == [(0, 3.0)]


def test_replayed_batch_changes_nothing(spark):
    """A batch is written again when a stream stops after its write and before its checkpoint."""
    path = tempfile.mkdtemp(prefix="gamecat-replay-") + "/changes"
    ddl = "metacritic int, n_rows long"
    append = jobs._append_to(path)
    first, second = (spark.createDataFrame(rows, ddl) for rows in ([(80, 1), (None, 4)], [(80, 3)]))
    for batch, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        append(batch, number)
    current = jobs._current(spark, path, ["metacritic"], ddl)
    assert {tuple(x) for x in current.collect()} == {(80, 3), (None, 4)}
    assert current.where(F.col("metacritic") == 80).count() == 1
