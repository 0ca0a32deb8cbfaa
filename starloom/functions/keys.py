"""Deterministic keys: composite natural keys and UUID-shaped surrogates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of


def composite_key(*parts: str | Column, sep: str = "-") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (never hidden)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(col_of(p).cast("string"))
    return F.concat(*cols)


def _marked(parts: Sequence[str | Column]) -> list[Column]:
    """Each part as text behind its length, or the marker of a NULL."""
    texts = [col_of(p).cast("string") for p in parts]
    return [F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~")) for s in texts]


def row_digest(*parts: str | Column) -> Column:
    """16 bytes that stand for a whole row in comparisons; NULLs are equal.

    They are half a SHA-256 digest, so different rows never share one in practice.
    """
    return F.substring(F.unhex(F.sha2(F.concat_ws("|", *_marked(parts)), 256)), 1, 16)


def short_key(c: str | Column) -> Column:
    """A long text key as 16 bytes, for joins that only compare it; NULL stays NULL."""
    return F.when(col_of(c).isNotNull(), row_digest(c))


def surrogate_key(table: str, *parts: str | Column) -> Column:
    """A stable UUID-shaped key from the table name and business key parts.

    Each part is length-prefixed so ('ab', 'c') and ('a', 'bc') differ, and a
    NULL part has its own marker. The md5 digest is laid out 8-4-4-4-12, so
    the same key in any run, on any partitioning, gives the same text.
    """
    digest = F.md5(F.concat_ws("|", F.lit(table), *_marked(parts)))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4),
        F.substring(digest, 13, 4), F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
