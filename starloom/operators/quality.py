"""Quality reports and the scorecard.

A report compares a source table, the transformed table built from it and
the stored table: NULLs and blanks in required columns, repeated business
keys, values outside allowed lists and ranges, and named business rules.
Every counter of one side is fused into a single aggregation; with a
business key the aggregation runs in two levels (per key, then overall), so
duplicates are counted in the same pass and a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import row_digest
from starloom.functions.text import is_blank
from starloom.operators.rules import domain_violation, range_violation

# A rule that names a column the table lacks reports this instead of a count.
ABSENT = -1

CHECKS_TYPE = T.StructType([
    T.StructField("null_required", T.MapType(T.StringType(), T.LongType())),
    T.StructField("empty_required", T.MapType(T.StringType(), T.LongType())),
    T.StructField("duplicate_business_keys", T.LongType()),
    T.StructField("domain_violations", T.MapType(T.StringType(), T.LongType())),
    T.StructField("range_violations", T.MapType(T.StringType(), T.LongType())),
])
COUNTS_TYPE = T.StructType([
    T.StructField(n, T.LongType()) for n in (
        "source_rows", "transformed_rows", "loaded_rows",
        "source_to_transformed_delta", "transformed_to_loaded_delta")
])
REPORT_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("loaded_table_name", T.StringType()),
    T.StructField("counts", COUNTS_TYPE),
    T.StructField("source_checks", CHECKS_TYPE),
    T.StructField("transformed_checks", CHECKS_TYPE),
    T.StructField("extra_metrics", T.MapType(T.StringType(), T.LongType())),
    T.StructField("status", T.StringType()),
])
STRING_LONG_MAP = "map<string,bigint>"


@dataclass(frozen=True)
class SideRules:
    """Rules for one side of a report. Ranges are (min, max), either may be None."""

    required: Sequence[str] = ()
    key: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[Decimal | int | None, Decimal | int | None]] = field(default_factory=dict)


@dataclass(frozen=True)
class QualitySuite:
    """A named report: its stored table, the rules per side, extra metrics.

    Extra metrics are predicates over the transformed rows; each counts the
    rows for which it is true.
    """

    job_name: str
    loaded_table_name: str
    source: SideRules
    transformed: SideRules
    extra: Mapping[str, Callable[[], Column]] = field(default_factory=dict)


def _map(entries: list[tuple[str, Column]]) -> Column:
    if not entries:
        return F.create_map().cast(STRING_LONG_MAP)
    parts: list[Column] = []
    for name, value in entries:
        parts += [F.lit(name), value.cast("bigint")]
    return F.create_map(*parts)


def side_checks(df: DataFrame, rules: SideRules,
                extra: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """One row: ``rows``, ``checks`` (the report's check block) and ``extra``."""
    present = set(df.columns)
    counters: dict[str, Column] = {}

    def counter(pred: Column) -> str:
        name = f"_c{len(counters)}"
        counters[name] = pred
        return name

    def plan(columns: Sequence[str], make: Callable[[str], Column]) -> list[tuple[str, str | None]]:
        return [(c, counter(make(c)) if c in present else None) for c in columns]

    nulls = plan(rules.required, lambda c: F.col(c).isNull())
    blanks = plan(rules.required, lambda c: is_blank(c))
    domains = plan(list(rules.allowed), lambda c: domain_violation(c, rules.allowed[c]))
    ranges = plan(list(rules.ranges), lambda c: range_violation(c, *rules.ranges[c]))
    extras = [(n, counter(p())) for n, p in (extra or {}).items()]

    key = list(rules.key)
    key_present = all(k in present for k in key)
    if key and key_present:
        per_key = df.groupBy(row_digest(*key)).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in counters.items()])
        totals = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_dups"),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counters])
    else:
        totals = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.lit(0 if not key else ABSENT).alias("_dups"),
            *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in counters.items()])

    def entries(planned: list[tuple[str, str | None]]) -> list[tuple[str, Column]]:
        return [(c, F.col(n) if n else F.lit(ABSENT)) for c, n in planned]

    checks = F.struct(
        _map(entries(nulls)).alias("null_required"),
        _map(entries(blanks)).alias("empty_required"),
        F.col("_dups").cast("bigint").alias("duplicate_business_keys"),
        _map(entries(domains)).alias("domain_violations"),
        _map(entries(ranges)).alias("range_violations"),
    )
    return totals.select(
        F.col("_rows").cast("bigint").alias("rows"),
        checks.alias("checks"),
        _map([(n, F.col(c)) for n, c in extras]).alias("extra"),
    )


def _any_positive(m: Column) -> Column:
    return F.exists(F.map_values(m), lambda x: x > 0)


def dq_report(suite: QualitySuite, source: DataFrame, transformed: DataFrame,
              loaded: DataFrame | None, built_rows: int | None = None) -> DataFrame:
    """A one-row report in the shape of ``REPORT_SCHEMA``.

    ``loaded`` is the stored table read back; None counts 0 rows. The status
    is WARNING when the stored count differs from the transformed count, or
    the transformed side has NULLs, blanks or repeated keys; domain, range,
    extra and source-side findings never change it. Where ``transformed`` is read back from storage
    itself, ``built_rows`` gives the rows counted while it was written.
    """
    src = side_checks(source, suite.source).select(
        F.lit("source").alias("side"), "rows", "checks")
    trf = side_checks(transformed, suite.transformed, suite.extra).select(
        F.lit("transformed").alias("side"), "rows", "checks", "extra")
    if loaded is None:
        ld = transformed.sparkSession.range(1).select(
            F.lit("loaded").alias("side"), F.lit(0).cast("bigint").alias("rows"))
    else:
        ld = loaded.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit("loaded").alias("side"), "rows")
    sides = src.unionByName(trf, allowMissingColumns=True).unionByName(ld, allowMissingColumns=True)

    def pick(side: str, c: str) -> Column:
        return F.first(F.when(F.col("side") == side, F.col(c)), ignorenulls=True)

    one = sides.agg(
        pick("source", "rows").alias("s_rows"),
        (pick("transformed", "rows") if built_rows is None else F.lit(built_rows).cast("bigint")).alias("t_rows"),
        pick("loaded", "rows").alias("l_rows"),
        pick("source", "checks").alias("source_checks"),
        pick("transformed", "checks").alias("transformed_checks"),
        pick("transformed", "extra").alias("extra_metrics"),
    )
    tc = F.col("transformed_checks")
    warning = (
        (F.col("l_rows") != F.col("t_rows"))
        | _any_positive(tc["null_required"])
        | _any_positive(tc["empty_required"])
        | (tc["duplicate_business_keys"] > 0)
    )
    return one.select(
        F.lit(suite.job_name).alias("job_name"),
        F.lit(suite.loaded_table_name).alias("loaded_table_name"),
        F.struct(
            F.col("s_rows").alias("source_rows"),
            F.col("t_rows").alias("transformed_rows"),
            F.col("l_rows").alias("loaded_rows"),
            (F.col("t_rows") - F.col("s_rows")).alias("source_to_transformed_delta"),
            (F.col("l_rows") - F.col("t_rows")).alias("transformed_to_loaded_delta"),
        ).alias("counts"),
        "source_checks", "transformed_checks", "extra_metrics",
        F.when(warning, "WARNING").otherwise("OK").alias("status"),
    )


# ---------------------------------------------------------------- scorecard

def _kept(m: Column) -> Column:
    return F.filter(F.map_values(m), lambda x: x != ABSENT)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _ratio(num: Column, den: Column) -> Column:
    """100 * num / den as an exact decimal; NULL when den is 0."""
    return F.try_divide((num * 100).cast("decimal(20,0)"), den.cast("decimal(20,0)"))


def _pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to two places; NULL when den is 0."""
    return F.round(_ratio(num, den), 2).cast("decimal(5,2)")


def table_type(job_name: Column) -> Column:
    return (F.when(job_name.contains("dim_"), "dimension")
            .when(job_name.contains("fact_"), "fact")
            .otherwise("unknown"))


def scorecard(reports: DataFrame) -> DataFrame:
    """Score reports for completeness, validity, uniqueness and consistency.

    Scores use the transformed side only and skip entries of absent columns.
    Extra-metric violations replace the stored-count ratio in consistency.
    ``reports`` needs ``file_name`` beside the report columns.
    """
    tc = F.col("transformed_checks")
    r = F.col("counts.transformed_rows")
    loaded = F.col("counts.loaded_rows")
    required = F.size(_kept(tc["null_required"]))
    missing = _sum(_kept(tc["null_required"])) + _sum(_kept(tc["empty_required"]))
    rules = F.size(_kept(tc["domain_violations"])) + F.size(_kept(tc["range_violations"]))
    violations = _sum(_kept(tc["domain_violations"])) + _sum(_kept(tc["range_violations"]))
    dups = tc["duplicate_business_keys"]
    extra = _sum(_kept(F.coalesce(F.col("extra_metrics"), F.create_map().cast(STRING_LONG_MAP))))
    consistency = F.when(
        extra > 0,
        F.round(F.greatest(_ratio(r - extra, r), F.lit(0)), 2).cast("decimal(5,2)"),
    ).otherwise(_pct(F.least(r, loaded), r))
    return reports.select(
        "file_name", "job_name",
        F.col("loaded_table_name").alias("table_name"),
        table_type(F.col("job_name")).alias("table_type"),
        F.col("counts.source_rows").alias("source_rows"),
        F.col("counts.transformed_rows").alias("transformed_rows"),
        F.col("counts.loaded_rows").alias("loaded_rows"),
        _pct(r * rules - violations, r * rules).alias("validity_pct"),
        _pct(r * required - missing, r * required).alias("completeness_pct"),
        consistency.cast("decimal(5,2)").alias("consistency_pct"),
        F.when(dups != ABSENT, _pct(r - dups, r)).cast("decimal(5,2)").alias("uniqueness_pct"),
        "status",
    )
