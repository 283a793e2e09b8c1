"""Release dates as stores write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def release_date(text: Column) -> tuple[Column, Column]:
    """First day of the period that ``text`` names, and its precision: day, quarter or year.

    Reads ``Oct 21 2008``, ``2016-05-03``, ``Q3 2016`` and ``2016`` in any case, with spaces around.
    Both are null for anything else, days that don't exist included.
    """
    text = F.lower(F.trim(text))
    named, quarter = r"^([a-z]{3}) ([0-9]{1,2}) ([0-9]{4})\z", r"^q([1-4]) ([0-9]{4})\z"
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(text, named, 1))
    first_month = F.regexp_extract(text, quarter, 1).try_cast("int") * 3 - 2
    forms = [
        (named, "day", F.format_string("%s-%02d-%s", F.regexp_extract(text, named, 3), month, F.lpad(F.regexp_extract(text, named, 2), 2, "0"))),
        (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "day", text),
        (quarter, "quarter", F.format_string("%s-%02d-01", F.regexp_extract(text, quarter, 2), first_month)),
        (r"^[0-9]{4}\z", "year", F.concat(text, F.lit("-01-01"))),
    ]
    date = F.coalesce(*(F.when(text.rlike(form), iso.try_cast("date")) for form, _, iso in forms))
    date = F.when(date >= F.lit("0001-01-01").cast("date"), date)
    precision = F.coalesce(*(F.when(text.rlike(form), F.lit(name)) for form, name, _ in forms))
    return date, F.when(date.isNotNull(), precision)
