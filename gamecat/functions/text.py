"""Tokens, stopwords and keywords of description text.

Tokenisation splits on the space character U+0020 only, the way a
description is split everywhere in the catalogue jobs:

* ``''`` gives one empty token;
* text made only of spaces gives no tokens;
* otherwise trailing spaces are dropped, then the text is split on every
  space, so leading and inner empty tokens are kept.

Tabs, newlines and punctuation stay inside tokens. All helpers are Spark
higher-order functions, evaluated in the JVM without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(c: Column) -> Column:
    """Array of space-separated tokens of ``c``; null for null text."""
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def is_stopword(token: Column, stopwords: Sequence[str]) -> Column:
    """True when the token's lower-case form equals one of the entries exactly.

    Entries are compared as given, so an entry with upper case or spaces
    never matches. A long list becomes a hash-set lookup (``InSet``).
    """
    if not stopwords:
        return F.lit(False)
    return F.lower(token).isin(list(stopwords))


def content_tokens(toks: Column, stopwords: Sequence[str]) -> Column:
    """Tokens that are not stopwords, in order, case and repeats kept."""
    return F.filter(toks, lambda w: ~is_stopword(w, stopwords))


def rebuild_text(kept: Column) -> Column:
    """Each kept token followed by one space; '' when nothing is kept; null stays null."""
    return F.array_join(F.transform(kept, lambda w: F.concat(w, F.lit(" "))), "")


def cleaned_text(c: Column, stopwords: Sequence[str]) -> Column:
    """Description with stopwords removed, each kept token followed by a space."""
    return rebuild_text(content_tokens(tokens(c), stopwords))


def has_token(toks: Column, keyword: str) -> Column:
    """True when some token, lower-cased, equals ``keyword`` (lower-cased) exactly.

    Null token arrays give false.
    """
    kw = keyword.lower()
    return F.coalesce(F.exists(toks, lambda w: F.lower(w) == F.lit(kw)), F.lit(False))


def has_all_tokens(toks: Column, keywords: Sequence[str]) -> Column:
    """True when every keyword occurs as a whole token, ignoring case."""
    cond = F.lit(True)
    for kw in keywords:
        cond = cond & has_token(toks, kw)
    return cond


def contains_phrase(c: Column, phrase: str) -> Column:
    """Case-insensitive substring test; null text gives false."""
    return F.coalesce(F.lower(c).contains(phrase.lower()), F.lit(False))


def priced_at_least(min_price: float, price: str = "priceinitial") -> Column:
    """Price at or above ``min_price``; NaN never passes (unlike a plain ``>=``)."""
    return (F.col(price) >= F.lit(float(min_price))) & ~F.isnan(price)
