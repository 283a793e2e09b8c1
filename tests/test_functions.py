"""Column functions against plain-Python models, exhaustively where the input space is small."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from gamecat.functions.parsing import parse_flag, parse_int, parse_price
from gamecat.functions.text import cleaned_text, has_token, tokens


def split_on_spaces(s: str) -> list[str]:
    """Split on U+0020; '' is one empty token; trailing empty tokens are dropped."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_model_on_all_short_strings(spark):
    alphabet = ["a", " ", "\t", "\n"]
    strings = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    assert len(strings) == 1365
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens(F.col("s")).alias("t")).collect()}
    assert all(got[i] == split_on_spaces(s) for i, s in enumerate(strings))


def test_clean_text_and_keywords_on_all_short_strings(spark):
    alphabet = ["a", "A", " ", "x"]
    strings = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    stop = ["a"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i int, s string")
    rows = df.select("i", cleaned_text(F.col("s"), stop).alias("c"), has_token(tokens(F.col("s")), "AX").alias("k"))
    got = {r.i: (r.c, r.k) for r in rows.collect()}
    for i, s in enumerate(strings):
        toks = split_on_spaces(s)
        assert got[i][0] == "".join(t + " " for t in toks if t.lower() not in stop)
        assert got[i][1] == any(t.lower() == "ax" for t in toks)


def test_integer_rule(spark):
    # Values as a Java Integer.parseInt would judge them.
    cases = {
        "5": 5, "+5": 5, "-5": -5, "007": 7, "٣": 3, "١٢": 12, "2147483647": 2147483647,
        "-2147483648": -2147483648, "2147483648": None, " 5": None, "5 ": None, "5.0": None, "1e3": None,
        "": None, "-": None, "+": None, "N/A": None, "1,000": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_int(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_price_rule(spark):
    # Values as a Java Double.parseDouble would judge them.
    cases = {
        "9.99": 9.99, "10": 10.0, ".5": 0.5, "5.": 5.0, "1e1": 10.0, " 4.99 ": 4.99, "\t1.5\n": 1.5, "1.5d": 1.5,
        "2f": 2.0, "-0.25": -0.25, "Infinity": math.inf, "-Infinity": -math.inf, "0x1p3": 8.0,
        "inf": None, "nan": None, "1,99": None, "$4.99": None, "free": None, "": None, "1e": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_price(F.col("s")).alias("v")).collect()}
    assert got == cases
    nan = df.sparkSession.createDataFrame([("NaN",)], "s string").select(parse_price(F.col("s")).alias("v")).first().v
    assert math.isnan(nan)


def test_flag_rule(spark):
    cases = {"True": True, "true": True, "TRUE": True, "tRuE": True, "False": False, " True": False, "1": False,
             "yes": False, "t": False, "": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.v for r in df.select("s", parse_flag(F.col("s")).alias("v")).collect()} == cases


def test_sql_forms_agree_with_column_forms(spark):
    from gamecat.functions.parsing import parse_flag_sql, parse_int_sql, parse_price_sql

    values = ["5", "+5", " 5", "٣", "12.0", "2147483648", "9.99", " 4.99 ", "1e1", "NaN", "1,99", "True", "true",
              " True", "", "\\\\", "'", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    a = df.select(parse_int(F.col("s")), parse_price(F.col("s")), parse_flag(F.col("s"))).collect()
    b = df.selectExpr(parse_int_sql("s"), parse_price_sql("s"), parse_flag_sql("s")).collect()
    norm = [tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in a]
    assert norm == [tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in b]
