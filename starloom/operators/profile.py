"""Column profiles of raw tables: NULLs, blanks, duplicates, cardinality.

Each profile is one aggregation pass per table with every column's counter
fused into the same ``agg``, returned in long form (one row per column) so
tables with different schemas union into one report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_blank


def _long_form(wide: DataFrame, table: str, columns: Sequence[str], prefix: str,
               value_name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Turn one wide row of ``prefix<i>`` counters into one row per column."""
    stack = ", ".join(f"'{c}', `{prefix}{i}`" for i, c in enumerate(columns))
    return wide.select(
        F.lit(table).alias("table_name"), *keep,
        F.expr(f"stack({len(columns)}, {stack}) AS (column_name, {value_name})"),
    )


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, rows, nulls for every column of ``df``."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    return _long_form(wide, table, cols, "n", "nulls", keep=["rows"]).select(
        "table_name", "column_name", "rows", "nulls")


def blank_counts(df: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, blanks: non-NULL values empty after trimming."""
    cols = df.columns
    wide = df.agg(*[F.count_if(is_blank(c)).alias(f"b{i}") for i, c in enumerate(cols)])
    return _long_form(wide, table, cols, "b", "blanks")


def approx_cardinality(df: DataFrame, table: str, rsd: float = 0.02) -> DataFrame:
    """table_name, column_name, rows, distinct_estimate (HyperLogLog++).

    The table is unpivoted to (column, value) and one sketch is kept per
    column. Partial aggregation builds the sketches inside each task, so the
    shuffle carries one small sketch per column per task, never the values.
    A relative standard deviation of 2% keeps almost every estimate within
    5% of the exact count; the estimate is capped at the row count.
    """
    cols = df.columns
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {stack}) AS (column_name, value)"))
    sketches = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("value", rsd).alias("est"))
    return sketches.select(
        F.lit(table).alias("table_name"), "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.least("est", "rows").cast("bigint").alias("distinct_estimate"))


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row holding the rows beyond the first per key value (NULLs equal).

    Grouping is by the key with map-side partial counts, so a hot key costs
    one row per task in the shuffle. Zero keys means no key: the count is 0.
    """
    if not keys:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("repeats"))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def duplicate_counts(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """table_name, key_duplicates, exact_duplicates for one table."""
    by_key = repeated_rows(df, keys).select(F.lit("key").alias("kind"), "repeats")
    exact = repeated_rows(df, df.columns).select(F.lit("exact").alias("kind"), "repeats")
    both = by_key.unionByName(exact)
    return both.agg(
        F.sum(F.when(F.col("kind") == "key", F.col("repeats"))).cast("bigint").alias("key_duplicates"),
        F.sum(F.when(F.col("kind") == "exact", F.col("repeats"))).cast("bigint").alias("exact_duplicates"),
    ).select(F.lit(table).alias("table_name"), "key_duplicates", "exact_duplicates")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_tables(tables: Mapping[str, DataFrame], profile) -> DataFrame:
    """Apply a per-table profile and union the results."""
    return union_all([profile(df, name) for name, df in tables.items()])
