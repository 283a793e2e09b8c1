"""Typed ingest of raw listings, and the rows it sets aside.

``ingest`` keeps rows whose 18 integer and 2 price fields all parse (see
``gamecat.functions.parsing``) and returns them typed. ``quarantine`` returns
the other rows with the names of their failing fields, so the two outputs
partition the input by ``row_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamecat.functions.parsing import (
    is_exact_flag, parse_flag, parse_flag_sql, parse_int, parse_int_sql, parse_price, parse_price_sql,
)
from gamecat.schema import (
    CRAWLED_AT, FLAG_FIELDS, INT_FIELDS, LISTING_FIELDS, NUMERIC_FIELDS, PRICE_FIELDS, ROW_NO,
)


def typed_field(name: str) -> Column:
    """Typed value of one listing field."""
    c = F.col(name)
    if name in INT_FIELDS:
        return parse_int(c)
    if name in PRICE_FIELDS:
        return parse_price(c)
    if name in FLAG_FIELDS:
        return parse_flag(c)
    return c


def typed_field_sql(name: str) -> str:
    """Spark SQL text of ``typed_field``."""
    if name in INT_FIELDS:
        return parse_int_sql(name)
    if name in PRICE_FIELDS:
        return parse_price_sql(name)
    if name in FLAG_FIELDS:
        return parse_flag_sql(name)
    return f"`{name}`"


def _all_numeric_parse() -> Column:
    return F.expr(" AND ".join(f"({typed_field_sql(n)}) IS NOT NULL" for n in NUMERIC_FIELDS))


def ingest(raw: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Valid rows, typed: landing columns then the 78 fields with their types.

    ``on_invalid="drop"`` leaves out rows with an unparsable integer or price
    field (see ``quarantine`` for them); ``"fail"`` makes the job fail on the
    first such row instead, naming its fields. The validity check reads the
    20 numeric columns; other columns are only read when a later step uses
    them (Catalyst prunes the rest).
    """
    extra = [c for c in (ROW_NO, CRAWLED_AT) if c in raw.columns]
    # One selectExpr builds all 78 typed columns in a single call to the JVM.
    typed = raw.selectExpr(*extra, *[f"{typed_field_sql(n)} AS `{n}`" for n in LISTING_FIELDS])
    if on_invalid == "drop":
        return typed.where(_all_numeric_parse_typed())
    if on_invalid == "fail":
        failing = F.filter(
            F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in NUMERIC_FIELDS]), lambda x: x.isNotNull()
        )
        check = F.when(
            F.size(failing) > 0,
            F.raise_error(F.concat(F.lit("unparsable listing fields: "), F.array_join(failing, ", "))),
        )
        return typed.withColumn("_check", check).where(F.col("_check").isNull()).drop("_check")
    raise ValueError(f"on_invalid must be 'drop' or 'fail', not {on_invalid!r}")


def _all_numeric_parse_typed() -> Column:
    return F.expr(" AND ".join(f"`{n}` IS NOT NULL" for n in NUMERIC_FIELDS))


def valid_rows(raw: DataFrame | None = None) -> Column:
    """Predicate over raw rows: every integer and price field parses."""
    return _all_numeric_parse()


def bad_fields() -> Column:
    """Names of the numeric fields that fail to parse, in column order."""
    flagged = ", ".join(f"CASE WHEN ({typed_field_sql(n)}) IS NULL THEN '{n}' END" for n in NUMERIC_FIELDS)
    return F.expr(f"filter(array({flagged}), x -> x IS NOT NULL)")


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that fail ingest: ``row_no``, ``crawled_at``, ``bad_fields`` and all raw fields."""
    return (
        raw.select("*", bad_fields().alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
        .select(ROW_NO, CRAWLED_AT, "bad_fields", *LISTING_FIELDS)
    )


def conversion_error_counts(raw: DataFrame) -> DataFrame:
    """Per typed field: null values and off-form values, in one pass.

    Off-form means failing the parse rule for integer and price fields, and
    anything other than exactly ``True``/``False`` for flags.
    """
    fields = [(n, "int") for n in INT_FIELDS] + [(n, "price") for n in PRICE_FIELDS] + [
        (n, "flag") for n in FLAG_FIELDS
    ]
    aggs = []
    for name, kind in fields:
        c = F.col(name)
        bad = (~is_exact_flag(c)) if kind == "flag" else typed_field(name).isNull()
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(c.isNotNull() & bad).alias(f"{name}__bad"))
    wide = raw.agg(*aggs)
    # Unpivot the single wide row into one row per field (no shuffle: one row).
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("field"), F.lit(k).alias("kind"),
                    F.col(f"{n}__null").alias("n_null"), F.col(f"{n}__bad").alias("n_bad"),
                )
                for n, k in fields
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")
