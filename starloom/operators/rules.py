"""Row rules counted over a table: allowed values, numeric ranges, predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_number
from starloom.functions.text import col_of


def domain_violation(c: str | Column, allowed: Sequence[str]) -> Column:
    """True for a non-NULL value outside ``allowed`` (exact, case-sensitive)."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(list(allowed))


def range_violation(c: str | Column, lo: float | Decimal | None, hi: float | Decimal | None) -> Column:
    """True for a value read as a number below ``lo`` or above ``hi``.

    NULL and text that does not read as a number pass; a missing bound is
    not checked.
    """
    n = parse_number(col_of(c).cast("string"))
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (n < F.lit(Decimal(str(lo))))
    if hi is not None:
        cond = cond | (n > F.lit(Decimal(str(hi))))
    return F.coalesce(cond, F.lit(False))


def count_rules(df: DataFrame, table: str, rules: Mapping[str, Column]) -> DataFrame:
    """table_name, rule, violations for named boolean rule columns, one pass."""
    names = list(rules)
    wide = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"r{i}")
                    for i, n in enumerate(names)])
    stack = ", ".join(f"'{n}', `r{i}`" for i, n in enumerate(names))
    return wide.select(F.lit(table).alias("table_name"),
                       F.expr(f"stack({len(names)}, {stack}) AS (rule, violations)"))


def extra_metrics(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """metric, value: rows where each named predicate is true (NULL is false)."""
    out = count_rules(df, "", predicates)
    return out.select(F.col("rule").alias("metric"), F.col("violations").cast("bigint").alias("value"))
