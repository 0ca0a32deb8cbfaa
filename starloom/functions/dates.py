"""Timestamp parsing and calendar attributes, all zone-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of, strip_text

# A real calendar date, alone or followed by a space or 'T' and a time of day.
# Bare years and other layouts do not match.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}%s)?$"
FRACTION = r"(\.[0-9]{1,9})?"


def parse_timestamp(c: str | Column, fractions: bool = False) -> Column:
    """Text to ``timestamp_ntz`` row by row; anything invalid gives NULL.

    The pattern rejects layouts Spark's cast would accept (bare years, short
    dates); the cast then rejects impossible dates such as 2023-02-30.
    ``fractions`` allows a fraction of a second.
    """
    t = strip_text(col_of(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN % (FRACTION if fractions else "")), t.try_cast("timestamp_ntz"))


def to_day(c: str | Column) -> Column:
    """Truncate a timestamp to its date."""
    return col_of(c).cast("date")


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(c: str | Column) -> list[Column]:
    """Calendar attributes of a date: Monday is day 1, the week is ISO-8601.

    The ISO week is reported beside the calendar year, so 2017-01-01 is in
    week 52 of year 2017 and 2018-12-31 in week 1 of year 2018.
    """
    d = col_of(c)
    return [
        date_key(d).alias("natural_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.weekday(d).isin(5, 6).alias("is_weekend"),
    ]
