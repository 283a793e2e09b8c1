"""Build small landed listing tables for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from gamecat.schema import FLAG_FIELDS, INT_FIELDS, LISTING_FIELDS, PRICE_FIELDS, RAW_SCHEMA

# A made-up 16-word stopword list for the tests.
TEST_STOPWORDS = "the a an and of to in is that for it on was with be as".split()


def listing(row_no: int, **fields) -> tuple:
    """One raw listing row; unspecified numbers are '0', flags 'False', text null."""
    values = []
    for c in LISTING_FIELDS:
        if c in fields:
            values.append(fields[c])
        elif c in INT_FIELDS:
            values.append(str(row_no) if c in ("queryid", "responseid") else "0")
        elif c in PRICE_FIELDS:
            values.append("0.0")
        elif c in FLAG_FIELDS:
            values.append("False")
        else:
            values.append(None)
    crawled = fields.pop("_crawled_at", dt.datetime(2026, 3, 1) + dt.timedelta(hours=row_no))
    return (row_no, crawled, *values)


def land(spark, rows: list[tuple], stopwords=TEST_STOPWORDS, terms=None, update_rows=None) -> str:
    """Write rows as a data folder with the landed table names; returns the folder."""
    folder = tempfile.mkdtemp(prefix="gamecat-data-")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/game_features.parquet")
    spark.createDataFrame(update_rows or [], RAW_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/game_features_update.parquet"
    )
    spark.createDataFrame([(w,) for w in stopwords], "line string").write.parquet(f"{folder}/stopword_lines.parquet")
    spark.createDataFrame([(t,) for t in (terms or [])], "term string").write.parquet(f"{folder}/tracked_terms.parquet")
    return folder


def _b(x: bool) -> str:
    return "True" if x else "False"


def edge_rows() -> list[tuple]:
    """Eight listings covering ties, repeated and null titles, case, empty and space-only text."""
    spec = [
        (1, "Alpha", "80", "500", True, False, True, "10.0", "OS: Windows XP", "The Story of a hero"),
        (2, "Beta", "0", "900", True, False, False, "20.0", "WINDOWS XP/Vista", "co-op  CO-OP fun "),
        (3, "Alpha", "80", "100", True, True, True, "9.75", "windows xp sp3", "story. history"),
        (4, "Gamma", "60", "500", False, False, True, "30.0", None, None),
        (5, "alpha", "0", "50", False, False, False, "0.0", "Windows XP", "the of"),
        (6, "Delta", "60", "700", True, True, True, "15.0", "Windows Vista/XP", " big\nstory"),
        (7, None, "90", "10", True, True, False, "12.5", "Windows XP", " "),
        (8, None, "90", "20", False, True, True, "40.0", "Windows XP", ""),
    ]
    return [
        listing(
            n, responsename=t, metacritic=s, recommendationcount=r, platformwindows=_b(w), platformlinux=_b(lx),
            platformmac=_b(m), priceinitial=p, pcminreqstext=req, detaileddescrip=d,
        )
        for n, t, s, r, w, lx, m, p, req, d in spec
    ]
