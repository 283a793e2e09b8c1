"""Parse rules for the text fields of a listing.

A listing is loadable when every integer and price field parses:

* integers: an optional ``+``/``-`` sign then one or more decimal digits
  (any Unicode decimal digit, so ``٣`` is 3), in the signed 32-bit range.
  No spaces, decimal points or exponents (`` 7``, ``12.0``, ``1e3`` fail).
* prices: a decimal floating-point literal after removing surrounding
  control characters and spaces: ``9.99``, ``10``, ``.5``, ``1e1``, ``1.5d``,
  ``NaN``, ``Infinity`` and hexadecimal literals parse; ``1,99``, ``$4.99``,
  ``free`` and the empty string do not.
* flags never fail: only ``true`` in any letter case is true, anything else
  (including null, ``1``, ``yes`` and `` True``) is false.

Everything is built from Spark SQL built-ins so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_maps() -> tuple[str, str]:
    """Every Unicode decimal digit, and the ASCII digit of the same value.

    Derived from the Unicode database rather than listed by hand.
    """
    digits = [
        chr(cp) for cp in range(0x10000)
        if unicodedata.category(chr(cp)) == "Nd" and not "0" <= chr(cp) <= "9"
    ]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_maps()

# Integer literal, once digits of other scripts are translated: optional sign,
# then digits up to the very end (``$`` would let a line break follow).
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Floating-point literal (after trimming): decimal with optional exponent and
# type suffix, NaN, Infinity, or a hexadecimal significand with binary exponent.
FLOAT_PATTERN = (
    r"^[+-]?(NaN|Infinity"
    r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))$"
)

# Characters removed around a price before parsing: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_int(c: Column) -> Column:
    """Integer value of ``c``, or null when it is null or off-form."""
    ascii_text = F.translate(c, UNICODE_DIGITS, ASCII_DIGITS)
    return F.when(ascii_text.rlike(INT_PATTERN), ascii_text.try_cast("int"))


def parse_price(c: Column) -> Column:
    """Double value of ``c``, or null when it is null or off-form. NaN is a value."""
    trimmed = F.regexp_replace(c, _EDGE_CONTROL, "")
    return F.when(trimmed.rlike(FLOAT_PATTERN), trimmed.try_cast("double"))


def parse_flag(c: Column) -> Column:
    """True only for ``true`` in any case; never null."""
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def is_exact_flag(c: Column) -> Column:
    """True when a flag is spelled exactly ``True`` or ``False``."""
    return c.isin("True", "False")


# The same rules as Spark SQL text, for building many typed columns in one
# ``selectExpr`` call (one round trip to the JVM instead of several per column).

def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_int_sql(name: str) -> str:
    """Spark SQL form of ``parse_int`` for column ``name``."""
    ascii_text = f"translate(`{name}`, {_sql_literal(UNICODE_DIGITS)}, {_sql_literal(ASCII_DIGITS)})"
    return f"CASE WHEN {ascii_text} RLIKE {_sql_literal(INT_PATTERN)} THEN try_cast({ascii_text} AS INT) END"


def parse_price_sql(name: str) -> str:
    """Spark SQL form of ``parse_price`` for column ``name``."""
    trimmed = f"regexp_replace(`{name}`, {_sql_literal(_EDGE_CONTROL)}, '')"
    return f"CASE WHEN {trimmed} RLIKE {_sql_literal(FLOAT_PATTERN)} THEN try_cast({trimmed} AS DOUBLE) END"


def parse_flag_sql(name: str) -> str:
    """Spark SQL form of ``parse_flag`` for column ``name``."""
    return f"coalesce(lower(`{name}`) = 'true', false)"
