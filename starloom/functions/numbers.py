"""Lenient number parsing and the measure rules of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of, strip_text

# Accepted number text: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent. Commas, currency,
# words and infinities do not match and parse to NULL.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough that any value overflowing it is outside every stored type.
WIDE_DECIMAL = "decimal(38,18)"


def parse_number(c: str | Column) -> Column:
    """Trimmed text as an exact wide decimal; NULL for anything not a number.

    The cast is ANSI, so a number too large even for the wide type fails the
    job instead of silently turning into NULL.
    """
    t = strip_text(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast(WIDE_DECIMAL))


def narrow(c: str | Column, target: str) -> Column:
    """Round half away from zero to the target's scale, then cast (ANSI).

    ``target`` is ``int``, ``smallint`` or ``decimal(p,s)``; overflow raises.
    """
    c = col_of(c)
    if target.startswith("decimal"):
        scale = int(target.split(",")[1].rstrip(")"))
        return F.round(c, scale).cast(target)
    return F.round(c, 0).cast(target)


def coerce_number(c: str | Column, target: str) -> Column:
    """Text to number in one step: parse, round, narrow."""
    return narrow(parse_number(c), target)


def round_measure(c: str | Column, scale: int, default: float | int | None = None) -> Column:
    """Round half away from zero; NULL becomes ``default`` when one is given."""
    c = col_of(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return F.round(c, scale)


def clamp_count(c: str | Column, floor: int = 0) -> Column:
    """NULL or values below ``floor`` become ``floor``."""
    c = col_of(c)
    return F.coalesce(F.greatest(c.cast("int"), F.lit(floor)), F.lit(floor))


def exact_int(c: str | Column, name: str) -> Column:
    """A decimal that must hold a whole number, as int; a fraction fails the job."""
    c = col_of(c)
    return F.when(
        c != F.floor(c),
        F.raise_error(F.concat(F.lit(f"{name} has a fractional value: "), c.cast("string"))),
    ).otherwise(c.cast("int"))
