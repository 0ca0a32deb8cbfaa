"""Code validation and lookups: state codes, regions, payment types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of, normalize_label
from starloom.model import (PAYMENT_ALIASES, PAYMENT_TYPES, STATE_REGION,
                            UNDEFINED_PAYMENT, UNKNOWN, UNKNOWN_STATE)

STATE_SHAPE = r"^[A-Z]{2}$"


def validate_code(c: str | Column, pattern: str = STATE_SHAPE,
                  sentinel: str = UNKNOWN_STATE) -> Column:
    """Keep values matching ``pattern``; replace everything else (NULL too)."""
    c = col_of(c)
    return F.when(c.rlike(pattern), c).otherwise(F.lit(sentinel))


def clean_state(c: str | Column) -> Column:
    """NULL to 'XX', trim, upper-case, then anything but two letters A-Z to 'XX'.

    Only the shape is checked: 'ZZ' passes and later maps to no region.
    """
    return validate_code(normalize_label(c, UNKNOWN_STATE, "upper"))


def lookup(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map values through a literal dictionary, ``default`` on a miss."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), col_of(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def map_region(c: str | Column, mapping: Mapping[str, str] = STATE_REGION,
               default: str = UNKNOWN) -> Column:
    """State code to region; codes outside the mapping give ``default``."""
    return lookup(c, mapping, default)


def normalize_payment_type(c: str | Column, allowed: Sequence[str] = PAYMENT_TYPES,
                           aliases: Mapping[str, str] = PAYMENT_ALIASES,
                           default: str = UNDEFINED_PAYMENT) -> Column:
    """NULL to the default, trim, lower, apply aliases, anything else to default.

    Idempotent: a normalised type normalises to itself.
    """
    label = normalize_label(c, default, "lower")
    table = {a: a for a in allowed}
    table.update(aliases)
    return lookup(label, table, default)
