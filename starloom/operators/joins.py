"""Join helpers: key lookups and referential audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_key(fact: DataFrame, dim: DataFrame, fact_cols: Sequence[str],
               dim_cols: Sequence[str], key_col: str, out: str) -> DataFrame:
    """Left-join a two-column key map: fact columns equal to dimension columns.

    The map must be unique on ``dim_cols`` (dimension keys are), so the
    fact's row count never changes. A miss gives a NULL key. Adaptive execution
    broadcasts the map where its measured size allows.
    """
    alias = [f"_lk_{i}" for i in range(len(dim_cols))]
    key_map = dim.select(*[F.col(d).alias(a) for d, a in zip(dim_cols, alias)],
                         F.col(key_col).alias(out))
    cond = None
    for f, a in zip(fact_cols, alias):
        eq = fact[f] == key_map[a]
        cond = eq if cond is None else cond & eq
    return fact.join(key_map, cond, "left").drop(*alias)


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """orphans, distinct_orphan_values: non-NULL child values with no parent.

    The child is first reduced to one row per value with its count (partial
    aggregation, so hot values collapse map-side), then anti-joined with the
    parent's distinct values.
    """
    per_value = child.where(F.col(child_col).isNotNull()) \
        .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = per_value.join(parents, "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_orphan_values"))
