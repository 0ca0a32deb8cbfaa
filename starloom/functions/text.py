"""Text cleaning expressions: NULL markers, trimming, case and accent folding.

All of them are native Column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model import NULL_TOKENS

# White space as Python's str.isspace sees it: the Unicode White_Space set plus
# the four information separators U+001C..U+001F. Spark's one-argument trim()
# only removes ASCII spaces, so trimming passes this whole set to trim().
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# The same set as a regular-expression class, with \x{..} escapes that Java
# and RE2 both read (for SQL engines whose trim takes no character set).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the field is exactly one of the missing-value markers.

    A column name is compiled from one SQL expression (one round trip to
    the JVM instead of one per marker).
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_text(c: str | Column, default: str | None = None) -> Column:
    """Trim all Unicode white space from both ends; NULL becomes ``default``."""
    c = col_of(c)
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL value that is empty after trimming; NULL stays NULL."""
    return strip_text(col_of(c).cast("string")) == F.lit("")


def normalize_label(c: str | Column, default: str, case: str = "lower") -> Column:
    """Default for NULL, trim, then lower or upper case; '' stays ''."""
    trimmed = strip_text(c, default)
    if case == "lower":
        return F.lower(trimmed)
    if case == "upper":
        return F.upper(trimmed)
    if case == "keep":
        return trimmed
    raise ValueError(f"unknown case {case!r}")


def blank_to_default(c: str | Column, default: str) -> Column:
    """NULL or a value that is blank after trimming becomes ``default``."""
    trimmed = strip_text(c)
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(default))


# Letters of Latin-1 Supplement and Latin Extended-A that do not decompose
# into an ASCII base letter plus combining marks, with their ASCII spelling.
_UNDECOMPOSED_LETTERS = {
    "Æ": "AE", "æ": "ae", "Ð": "D", "ð": "d", "Ø": "O", "ø": "o",
    "Þ": "TH", "þ": "th", "ß": "ss", "Đ": "D", "đ": "d", "Ħ": "H",
    "ħ": "h", "ı": "i", "Ĳ": "IJ", "ĳ": "ij", "ĸ": "k", "Ŀ": "L",
    "ŀ": "l", "Ł": "L", "ł": "l", "ŉ": "'n", "Ŋ": "NG", "ŋ": "ng",
    "Œ": "OE", "œ": "oe", "ſ": "s", "Ŧ": "T", "ŧ": "t",
}


def _fold_table() -> tuple[dict[str, str], dict[str, str]]:
    """ASCII spellings for every letter from U+00C0 to U+017F.

    Built from Unicode decomposition (drop the combining marks) plus the
    short list above, so one-to-one and one-to-many folds are returned apart.
    """
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for cp in range(0x00C0, 0x0180):
        ch = chr(cp)
        if not ch.isalpha():
            continue
        if ch in _UNDECOMPOSED_LETTERS:
            ascii_form = _UNDECOMPOSED_LETTERS[ch]
        else:
            ascii_form = "".join(
                d for d in unicodedata.normalize("NFKD", ch)
                if not unicodedata.combining(d))
        if not ascii_form.isascii() or not ascii_form:
            raise ValueError(f"no ASCII fold for {ch!r}")
        (single if len(ascii_form) == 1 else multi)[ch] = ascii_form
    return single, multi


FOLD_SINGLE, FOLD_MULTI = _fold_table()


def fold_accents(c: str | Column) -> Column:
    """Spell Latin-1 and Latin Extended-A letters in ASCII; leave the rest."""
    out = col_of(c)
    for ch, ascii_form in FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(ascii_form))
    src = "".join(FOLD_SINGLE)
    dst = "".join(FOLD_SINGLE.values())
    return F.translate(out, src, dst)


def clean_city(c: str | Column, default: str = "unknown") -> Column:
    """City names: fold accents, default for NULL, trim, lower-case."""
    return normalize_label(fold_accents(c), default, "lower")
