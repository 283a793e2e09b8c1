"""Release dates and price periods."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gamecat.plans import history
from tests.compare import assert_same, duck, spark_rows, sql_rows
from tests.conftest import data_root


def test_release_dates(spark):
    day = dt.date
    cases = {
        "Oct 21 2008": (day(2008, 10, 21), "day"), " oct 1 2008 ": (day(2008, 10, 1), "day"), "2016-05-03": (day(2016, 5, 3), "day"),
        "q3 2016": (day(2016, 7, 1), "quarter"), "2016": (day(2016, 1, 1), "year"), "0000": (None, None), "2016\n": (None, None),
        "Feb 30 2016": (None, None), "Summer 2016": (None, None), "Xyz 1 2016": (None, None), "": (None, None), None: (None, None),
        "Q5 2016": (None, None), "2016-5-3": (None, None), "2016-02-30": (None, None),
    }
    date, precision = history.release_date(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", date, precision).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == cases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(spark_rows(history.title_price_history(spark, data_dir)), sql_rows(duck(data_dir), history.TITLE_PRICE_HISTORY_SQL))
