"""Merging later snapshots into a versioned dimension.

Parquet tables have no MERGE, so both merges return a new snapshot of the
dimension for the caller to write elsewhere; the input is never rewritten.
Each is one full outer join on the business key (both sides are unique per
key among current rows, so no key is hot) followed by a projection that
emits zero, one or two rows per key through ``explode``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key

DIM_COLUMNS = ("surrogate_key", "natural_key", "valid_from", "valid_to", "is_current")


def _row(dim_columns: Sequence[str], values: dict[str, Column]) -> Column:
    return F.struct(*[values[c].alias(c) for c in dim_columns])


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def scd2_merge(dim: DataFrame, snapshot: DataFrame, tracked: Sequence[str], load_date: dt.date,
               table: str) -> DataFrame:
    """Type-2 merge of ``snapshot`` (natural_key + tracked columns) into ``dim``.

    A current row whose tracked values differ (NULL-safe) is closed at
    ``load_date`` and a new current version opens, unless ``load_date``
    equals its valid_from, in which case the values are replaced in place.
    New keys open a current row; unchanged and absent keys keep theirs;
    history rows pass through. Merging the same snapshot again changes
    nothing.
    """
    cols = list(dim.columns)
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current")).select(*[F.col(c).alias(f"d_{c}") for c in cols])
    snap = snapshot.select(F.col("natural_key").alias("s_natural_key"),
                           *[F.col(t).alias(f"s_{t}") for t in tracked])
    joined = current.join(snap, current["d_natural_key"] == snap["s_natural_key"], "full_outer")

    d2 = F.lit(load_date).cast("date")
    has_dim = F.col("d_natural_key").isNotNull()
    has_snap = F.col("s_natural_key").isNotNull()
    changed = has_dim & has_snap & ~_same([F.col(f"d_{t}") for t in tracked],
                                          [F.col(f"s_{t}") for t in tracked])
    new_version = changed & (d2 > F.col("d_valid_from"))
    in_place = changed & ~(d2 > F.col("d_valid_from"))

    kept = {c: F.col(f"d_{c}") for c in cols}
    closed = dict(kept, valid_to=d2, is_current=F.lit(False))
    replaced = dict(kept, **{t: F.col(f"s_{t}") for t in tracked})
    opened_key = F.coalesce(F.col("d_natural_key"), F.col("s_natural_key"))
    opened = dict(
        {c: F.lit(None) for c in cols},
        surrogate_key=surrogate_key(table, opened_key, d2), natural_key=opened_key,
        valid_from=d2, valid_to=F.lit(None).cast("date"), is_current=F.lit(True),
        **{t: F.col(f"s_{t}") for t in tracked})

    def typed(values: dict[str, Column]) -> dict[str, Column]:
        return {c: values[c].cast(dim.schema[c].dataType) for c in cols}

    candidates = F.array(
        F.when(has_dim & ~changed, _row(cols, typed(kept))),
        F.when(new_version, _row(cols, typed(closed))),
        F.when(in_place, _row(cols, typed(replaced))),
        F.when(new_version | ~has_dim, _row(cols, typed(opened))),
    )
    merged = joined.select(F.explode(F.filter(candidates, lambda r: r.isNotNull())).alias("r")) \
        .select("r.*")
    return merged.unionByName(history.select(*cols))


def upsert_dimension(dim: DataFrame, updates: DataFrame, attributes: Sequence[str],
                     load_date: dt.date, table: str) -> DataFrame:
    """Overwrite attributes by business key, keeping surrogate keys (type 1).

    Keys in both take the update's attributes and keep their key and
    validity; new keys are inserted current from ``load_date``; keys only in
    the dimension are unchanged. No history rows are made; applying the same
    updates twice equals applying them once.
    """
    cols = list(dim.columns)
    d = dim.select(*[F.col(c).alias(f"d_{c}") for c in cols])
    u = updates.select(F.col("natural_key").alias("u_natural_key"),
                       *[F.col(a).alias(f"u_{a}") for a in attributes])
    joined = d.join(u, d["d_natural_key"] == u["u_natural_key"], "full_outer")
    has_dim = F.col("d_natural_key").isNotNull()
    has_upd = F.col("u_natural_key").isNotNull()
    key = F.coalesce(F.col("d_natural_key"), F.col("u_natural_key"))
    d2 = F.lit(load_date).cast("date")
    out = {}
    for c in cols:
        if c == "natural_key":
            out[c] = key
        elif c in attributes:
            out[c] = F.when(has_upd, F.col(f"u_{c}")).otherwise(F.col(f"d_{c}"))
        elif c == "surrogate_key":
            out[c] = F.when(has_dim, F.col("d_surrogate_key")).otherwise(surrogate_key(table, key, d2))
        elif c == "valid_from":
            out[c] = F.when(has_dim, F.col("d_valid_from")).otherwise(d2)
        elif c == "valid_to":
            out[c] = F.when(has_dim, F.col("d_valid_to")).otherwise(F.lit(None).cast("date"))
        elif c == "is_current":
            out[c] = F.when(has_dim, F.col("d_is_current")).otherwise(F.lit(True))
        else:
            out[c] = F.col(f"d_{c}")
    return joined.select(*[out[c].cast(dim.schema[c].dataType).alias(c) for c in cols])
