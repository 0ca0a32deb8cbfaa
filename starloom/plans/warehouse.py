"""Full refresh of the star schema, audited and published all together.

The build writes every table to a fresh, unpublished segment first, and every
later step reads it back from there, which also cuts the lineage. Constraint and
foreign-key audits run on what was stored. Only when all of that passes does one commit record publish the six
tables; otherwise nothing changes and readers keep the previous star.
Quality findings are reported, never blocking.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import STAR_TABLES
from starloom.operators.constraints import check_columns, check_predicate, check_unique
from starloom.operators.profile import union_all
from starloom.operators.quality import QualitySuite, dq_report
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.reconcile import CLEANERS, resolve_selection
from starloom.plans.rules import STAR_COLUMN_RULES, STAR_SUITES, STAR_UNIQUE_KEYS
from starloom.session import run_together
from starloom.sources.reports import save_report
from starloom.sources.tables import TableStore

log = logging.getLogger(__name__)

Reconciled = Callable[[str], DataFrame]

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("report_status", T.StringType()),
])


class PublishBlocked(RuntimeError):
    """An audit failed; nothing was published."""


def build_dimensions(rcl: Reconciled, load_date: dt.date) -> dict[str, DataFrame]:
    dates = dims.observed_dates(rcl("orders"), rcl("order_items"))
    return {
        "dim_date": dims.dim_date(dates),
        "dim_customer": dims.dim_customer(rcl("customers"), load_date),
        "dim_seller": dims.dim_seller(rcl("sellers"), load_date),
        "dim_product": dims.dim_product(rcl("products"), rcl("product_category_translation")),
        "dim_payment": dims.dim_payment(rcl("order_payments")),
    }


@dataclass(frozen=True)
class StoredStar:
    """Star tables written to segments that no reader sees yet."""

    segments: dict[str, str]
    rows: dict[str, int]
    tables: dict[str, DataFrame]
    fact_source: DataFrame | None = None
    fact_prepared: DataFrame | None = None


def store_star(rcl: Reconciled, store: TableStore, load_date: dt.date, for_report: bool = False) -> StoredStar:
    """Write the five dimensions and the item fact, each computed once.

    The dimensions and the fact don't need each other's stored rows, so they run together. With
    ``for_report`` the joined and the prepared rows are stored as well, for the quality report.
    """
    write = store.write_segment

    source = facts.fact_source(rcl("order_items"), rcl("orders"), rcl("customers"),
                               facts.avg_review_score(rcl("order_reviews")),
                               facts.primary_payment(rcl("order_payments")))
    built = build_dimensions(rcl, load_date)
    built |= {"fact_source": source} if for_report else {
        "fact_sale_item": facts.fact_sale_item(facts.fact_prepared(source), built["dim_payment"], load_date)}
    written = run_together({name: partial(write, name, df) for name, df in reversed(built.items())})  # the fact first
    tables = {name: store.read_segment(name, segment) for name, (segment, _) in written.items()}
    if not for_report:
        return StoredStar(*({n: w[k] for n, w in written.items()} for k in (0, 1)), tables)

    written["fact_prepared"] = write("fact_prepared", facts.fact_prepared(tables["fact_source"]))
    prepared = store.read_segment("fact_prepared", written["fact_prepared"][0])
    written["fact_sale_item"] = write("fact_sale_item", facts.fact_sale_item(prepared, tables["dim_payment"], load_date))
    tables["fact_sale_item"] = store.read_segment("fact_sale_item", written["fact_sale_item"][0])
    return StoredStar({n: written[n][0] for n in STAR_TABLES}, {n: written[n][1] for n in STAR_TABLES},
                      {n: tables[n] for n in STAR_TABLES}, tables["fact_source"], prepared)


def report_sources(rcl: Reconciled) -> dict[str, DataFrame]:
    """The reconciled rows that each dimension's quality report starts from."""
    return {
        "dim_date": dims.observed_dates(rcl("orders"), rcl("order_items")),
        "dim_customer": rcl("customers"),
        "dim_seller": rcl("sellers"),
        "dim_product": dims.product_rows(rcl("products"), rcl("product_category_translation")),
        "dim_payment": rcl("order_payments").select("payment_type", "payment_installments"),
    }


def audit_star(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Column, key and foreign-key violations of stored star tables (long form)."""
    parts = [check_columns(stored[t], t, STAR_COLUMN_RULES[t])
             .select("table_name", F.concat_ws(":", "rule", "column_name").alias("check"), "violations")
             for t in STAR_TABLES]
    for table, keys, current_only in STAR_UNIQUE_KEYS:
        where = F.col("is_current") if current_only else None
        parts.append(check_unique(stored[table], table, keys, where, current_only)
                     .select("table_name", F.concat(F.lit("unique:"), "key_columns").alias("check"),
                             "violations"))
    valid_interval = F.expr("valid_to IS NULL OR valid_to >= valid_from")
    for table in ("dim_customer", "dim_seller"):
        parts.append(check_predicate(stored[table], table, "valid_interval", valid_interval)
                     .select("table_name", F.col("rule_name").alias("check"), "violations"))
    parts.append(facts.missing_members(stored["fact_sale_item"], stored).select(
        F.lit("fact_sale_item").alias("table_name"),
        F.concat(F.lit("foreign_key:"), "dimension").alias("check"), "violations"))
    return union_all(parts)


def require_sound(stored: Mapping[str, DataFrame]) -> None:
    """Raise with every violated constraint of the stored star tables."""
    failed = audit_star(stored).where(F.col("violations") > 0).collect()
    if failed:
        raise PublishBlocked("constraint audit failed: " + ", ".join(
            f"{r['table_name']} {r['check']}={r['violations']}" for r in failed))


def build_warehouse(spark: SparkSession, rcl: Reconciled, store: TableStore, load_date: dt.date,
                    reports_dir: str,
                    suites: Mapping[str, QualitySuite] = STAR_SUITES) -> DataFrame:
    """Build, audit and publish the star; one status row per table.

    Returns table_name, rows, status ('COMPLETED', or 'FAILED' on every row
    when anything fails) and report_status.
    """
    def report(name: str, source: DataFrame) -> str:
        if name == "fact_sale_item":
            found = dq_report(suites[name], star.fact_source, star.fact_prepared, star.tables[name])
        else:
            found = dq_report(suites[name], source, dims.dim_rows(star.tables[name]), star.tables[name], star.rows[name])
        return save_report(found, reports_dir, suites[name].job_name)

    try:
        star = store_star(rcl, store, load_date, for_report=True)
        sources = {**report_sources(rcl), "fact_sale_item": star.fact_source}
        done = run_together({"audit": partial(require_sound, star.tables),
                             **{name: partial(report, name, source) for name, source in sources.items()}})
        store.commit({n: [star.segments[n]] for n in STAR_TABLES})
        result = [(n, star.rows[n], "COMPLETED", done[n]) for n in STAR_TABLES]
    except Exception as exc:
        log.error("build_warehouse failed, nothing published: %s", exc)
        return failed_star(spark)
    return spark.createDataFrame(result, STATUS_SCHEMA)


def failed_star(spark: SparkSession) -> DataFrame:
    """The status rows of a build that published nothing."""
    return spark.createDataFrame([(n, None, "FAILED", None) for n in STAR_TABLES], STATUS_SCHEMA)


# ------------------------------------------------------------ reconcile job

RECONCILE_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def reconcile_sources(spark: SparkSession, staging: Callable[[str], DataFrame], store: TableStore,
                      selection: list[str] | None = None, fail_fast: bool = False) -> DataFrame:
    """Clean selected staging tables into stored reconciled tables.

    ``staging`` maps a staging table name to its DataFrame. None selects all
    nine jobs, an empty list none; an unknown name raises before any work.
    Each job replaces its table only on success; failed and unselected
    tables keep their contents. The successful tables are published by one
    commit record at the end. Returns job, table_name, status, rows.
    """
    def clean(job: str) -> tuple[str | None, int | None]:
        cleaner = CLEANERS[job]
        try:
            segment, stored = store.write_segment(cleaner.table, cleaner.run(staging(cleaner.source.staging_table), check_rows=False))
            if stored == 0:
                raise ValueError(f"{cleaner.table}: no rows to store")
            return segment, stored
        except Exception as exc:
            log.error("reconcile %s failed: %s", job, exc)
            return None, None

    jobs = resolve_selection(selection, list(CLEANERS))
    results: dict[str, tuple[str | None, int | None]] = {}
    if fail_fast:
        for job in jobs:
            results[job] = clean(job)
            if results[job][0] is None:
                break
    else:
        results = run_together({job: partial(clean, job) for job in jobs})
    done = {CLEANERS[job].table: [segment] for job, (segment, _) in results.items() if segment}
    if done:
        store.commit(done)
    return spark.createDataFrame(
        [(job, CLEANERS[job].table, "COMPLETED" if segment else "FAILED", rows)
         for job, (segment, rows) in results.items()], RECONCILE_SCHEMA)


def stored_reconciled(store: TableStore) -> Reconciled:
    """Read reconciled tables back from a store (one read of its log)."""
    current = store.current()
    cache: dict[str, DataFrame] = {}

    def read(entity: str) -> DataFrame:
        name = f"rcl_{entity}"
        if not current.get(name):
            raise ValueError(f"{name} has not been stored")
        if entity not in cache:
            cache[entity] = store.spark.read.parquet(*[f"{store.root}/{name}/{s}" for s in current[name]])
        return cache[entity]
    return read


def row_reconciliation(spark: SparkSession, staging: Callable[[str], DataFrame],
                       store: TableStore) -> DataFrame:
    """Per reconciled table: staging rows, cleaned rows, stored rows and deltas.

    Writes each table through the store (as the reconcile job does) and
    reads the stored count back; a table whose write fails counts 0 stored.
    """
    parts = []
    for job, cleaner in CLEANERS.items():
        stg = staging(cleaner.source.staging_table)
        built = cleaner.run(stg)
        try:
            store.overwrite(cleaner.table, built)
        except Exception as exc:
            log.error("storing %s failed: %s", cleaner.table, exc)
        loaded = store.read(cleaner.table)
        sides = [stg.agg(F.count(F.lit(1)).alias("n")).select(F.lit("s").alias("side"), "n"),
                 built.agg(F.count(F.lit(1)).alias("n")).select(F.lit("t").alias("side"), "n")]
        if loaded is not None:
            sides.append(loaded.agg(F.count(F.lit(1)).alias("n")).select(F.lit("l").alias("side"), "n"))
        counts = union_all(sides).agg(*[
            F.coalesce(F.sum(F.when(F.col("side") == s, F.col("n"))), F.lit(0)).cast("bigint").alias(a)
            for s, a in (("s", "source_rows"), ("t", "transformed_rows"), ("l", "loaded_rows"))])
        parts.append(counts.select(
            F.lit(cleaner.table).alias("table_name"), "source_rows", "transformed_rows", "loaded_rows",
            (F.col("transformed_rows") - F.col("source_rows")).alias("source_to_transformed_delta"),
            (F.col("loaded_rows") - F.col("transformed_rows")).alias("transformed_to_loaded_delta")))
    return union_all(parts)
