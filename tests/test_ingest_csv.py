"""A CSV delivery round-trips through landing and typed ingest."""

from __future__ import annotations

import tempfile

from gamecat.operators.ingest import conversion_error_counts, ingest
from gamecat.schema import LISTING_FIELDS
from gamecat.sources.csv import land_listing_csv, read_listing_csv
from gamecat.sources import tables
from tests.builders import edge_rows, land


def test_csv_round_trip_keeps_order_and_values(spark):
    folder = land(spark, edge_rows())
    raw = tables.raw_listings(spark, folder).orderBy("row_no")
    out = tempfile.mkdtemp(prefix="gamecat-csv-")
    flat = raw.select(*[raw[c] for c in LISTING_FIELDS])
    # Newlines inside text need a multi-line CSV reader.
    flat.coalesce(1).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{out}/d")
    back = read_listing_csv(spark, f"{out}/d", multiLine="true")
    # The CSV reader gives null for an empty field, as deliveries arrive.
    expected = [tuple(None if v == "" else v for v in r) for r in flat.collect()]
    assert [tuple(r) for r in back.collect()] == expected
    landed = land_listing_csv(spark, f"{out}/d", first_row_no=1, crawled_at="2026-03-01 00:00:00", multiLine="true")
    assert [r.row_no for r in landed.orderBy("row_no").collect()] == list(range(1, 9))
    assert [r.responsename for r in landed.orderBy("row_no").collect()] == [r.responsename for r in raw.collect()]
    assert ingest(landed).count() == 8


def test_conversion_error_counts_cover_every_typed_field(spark, sf001):
    got = conversion_error_counts(tables.raw_listings(spark, sf001)).collect()
    assert len(got) == 55
    assert {r.kind for r in got} == {"int", "price", "flag"}
    assert sum(r.n_null + r.n_bad for r in got if r.kind != "flag") >= 1
