"""Stopword lists of any length, from tables or from a caller's own file, work the same way."""

from __future__ import annotations

import tempfile

from gamecat.plans import common, text
from gamecat.sources import tables
from tests.builders import land, listing


def _cleaned(spark, stop):
    data_dir = land(spark, [listing(1, detaileddescrip="The race of a lifetime"), listing(2, detaileddescrip=None)])
    return {x.row_no: x.cleaned for x in text.clean_descriptions(spark, data_dir, stop=stop).collect()}


def test_entries_of_a_text_file(spark):
    path = tempfile.mkdtemp(prefix="gamecat-stop-") + "/words"
    spark.createDataFrame([("the",), ("of",), ("Race",), ("of",)], "line string").coalesce(1).write.text(path)
    stop = common.stopword_list(tables.stopword_file(spark, path))
    assert stop == ["Race", "of", "the"]
    assert _cleaned(spark, stop) == {1: "race a lifetime ", 2: None}


def test_long_list_gives_the_same_result(spark):
    filler = spark.range(20_000).selectExpr("concat('x', id) AS line")
    short = spark.createDataFrame([("the",), ("of",), (None,)], "line string")
    stop = common.stopword_list(filler.unionByName(short))
    assert len(stop) == 20_002
    assert _cleaned(spark, stop) == {1: "race a lifetime ", 2: None}
