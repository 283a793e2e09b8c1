"""Learned jobs beat trivial baselines on held-out data; the report suite writes every report."""

from __future__ import annotations

import glob
import random
import tempfile

import pytest

from gamecat.plans import reports


def test_report_suite_writes_all_reports(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gamecat-reports-")
    summary = {r.report: r.n_entries for r in reports.catalogue_report_suite(spark, sf0001, out).collect()}
    assert set(summary) == set(reports.REPORTS)
    lines = [ln for f in sorted(glob.glob(f"{out}/most_recommended/part-*")) for ln in open(f).read().splitlines()]
    assert lines[0].startswith("1: ") and len(lines) == 10
    clean = [ln for f in sorted(glob.glob(f"{out}/clean_descriptions/part-*")) for ln in open(f).read().splitlines()]
    assert clean[-2].startswith(reports.COOP_LABEL) and clean[-1].startswith(reports.STORY_LABEL)
    head = [ln for f in sorted(glob.glob(f"{out}/most_recommended_on_platform/part-*")) for ln in open(f).read().splitlines()]
    assert head[0].startswith(reports.GAMES_COUNT_LABEL) and head[1].startswith(reports.MAC_GAMES_COUNT_LABEL)


def test_observed_entry_counts_match_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gamecat-reports-")
    for r in reports.catalogue_report_suite(spark, sf0001, out).collect():
        physical = spark.read.text(r.path).count()
        if r.report in ("clean_descriptions", "priced_description_stats"):
            assert r.n_entries <= physical  # descriptions may hold newlines
        else:
            assert r.n_entries == physical


def test_report_suite_reads_a_csv_delivery(spark, sf0001):
    from gamecat.schema import LISTING_FIELDS
    from gamecat.sources import tables

    folder = tempfile.mkdtemp(prefix="gamecat-delivery-")
    raw = tables.raw_listings(spark, sf0001).orderBy("row_no").select(*LISTING_FIELDS)
    raw.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        f"{folder}/csv"
    )
    from_table = {r.report: r.n_entries for r in reports.catalogue_report_suite(spark, sf0001, f"{folder}/a").collect()}
    from_csv = {
        r.report: r.n_entries
        for r in reports.catalogue_report_suite(
            spark, sf0001, f"{folder}/b", delivery_csv=f"{folder}/csv", multiLine="true"
        ).collect()
    }
    assert from_csv["most_recommended"] == from_table["most_recommended"] == 10
    assert from_csv["avg_price_by_score"] == from_table["avg_price_by_score"]
