"""Column expressions: the scalar vocabulary of every cleaning and modelling step."""

from starloom.functions.codes import (clean_state, lookup, map_region,
                                      normalize_payment_type, validate_code)
from starloom.functions.dates import (calendar_columns, date_key,
                                      parse_timestamp, to_day)
from starloom.functions.keys import composite_key, surrogate_key
from starloom.functions.numbers import (clamp_count, coerce_number, exact_int,
                                        narrow, parse_number, round_measure)
from starloom.functions.text import (blank_to_default, clean_city,
                                     fold_accents, is_blank, normalize_label,
                                     null_tokens_to_null, strip_text)

__all__ = [
    "blank_to_default", "calendar_columns", "clamp_count", "clean_city",
    "clean_state", "coerce_number", "composite_key", "date_key", "exact_int",
    "fold_accents", "is_blank", "lookup", "map_region", "narrow",
    "normalize_label", "normalize_payment_type", "null_tokens_to_null",
    "parse_number", "parse_timestamp", "round_measure", "strip_text",
    "surrogate_key", "to_day", "validate_code",
]
