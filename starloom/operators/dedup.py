"""Deduplication: exact copies, keep-first per key, newest per key.

Keep-first is written as a grouped ``min`` over a struct rather than a
``row_number`` window. The aggregate is partial: each map task collapses its
own rows per key before the shuffle, so a key holding a third of all rows
ships one row per task instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove identical rows; NULLs compare equal."""
    return df.distinct()


def _ordering_struct(cols: Sequence[str], nulls_last: bool) -> Column:
    fields: list[Column] = []
    for i, c in enumerate(cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (),
               nulls_last: bool = True, descending: bool = False) -> DataFrame:
    """One whole row per key: the smallest by ``order_by`` then all other columns.

    The ordering always ends with every remaining column, so it is total and
    the winner never depends on row order or partitioning. Values compare as
    Spark orders them (text by code point); NULLs sort after values unless
    ``nulls_last`` is False. ``descending`` keeps the largest row instead.
    """
    keys = list(keys)
    order = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    if not ranked:
        return df.select(*keys).distinct()
    pick = F.max if descending else F.min
    best = df.groupBy(*keys).agg(pick(_ordering_struct(ranked, nulls_last)).alias("_best"))
    return best.select(
        *keys, *[F.col(f"_best.v{i}").alias(c) for i, c in enumerate(ranked)]
    ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Newest row per key by ``ts``; a later ``tie_break`` wins a tie in time."""
    return keep_first(df, keys, [ts, *tie_break], nulls_last=False, descending=True)
