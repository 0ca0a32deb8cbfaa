"""Whole-table jobs over the sf0.01 staged tables, checked against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle_compare import compare, duckdb_rows
from starloom import jobs
from starloom.oracle import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    expected = duckdb_rows(sf001, ORACLES[name])
    extra, missing = compare(got, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_sales_totals_equal_the_whole_fact(spark, sf001):
    star = jobs.stored_star(spark, sf001)
    fact = star["fact_sale_item"]
    sales = jobs.facts.sales_by_region_year(fact, star["dim_customer"], star["dim_date"])
    by_group = sales.agg(F.sum("items").alias("n"), F.sum("revenue").alias("r"),
                         F.sum("freight").alias("f")).first()
    whole = fact.agg(F.sum("item_count").alias("n"), F.sum("price").alias("r"),
                     F.sum("freight_value").alias("f")).first()
    assert (by_group.n, by_group.r, by_group.f) == (whole.n, whole.r, whole.f)


def test_fact_keys_unique_and_mandatory_keys_resolve(spark, sf001):
    fact = jobs.fact_sale_item(spark, sf001)
    assert fact.count() == fact.select("natural_key").distinct().count()
    for k in ("product_key", "customer_key", "seller_key", "purchase_date_key"):
        assert fact.where(f"{k} IS NULL").count() == 0


def test_geo_rollup_levels_sum_to_grand_total(spark, sf001):
    rows = jobs.geo_rollup(spark, sf001).collect()
    grand = [r for r in rows if r.level == 3]
    assert len(grand) == 1
    for level in (0, 1, 2):
        assert sum(r.items for r in rows if r.level == level) == grand[0].items
        assert sum(r.revenue for r in rows if r.level == level) == grand[0].revenue


def test_cardinality_estimates_within_bound(spark, sf001):
    est = {(r.table_name, r.column_name): r for r in jobs.approx_key_cardinality(spark, sf001).collect()}
    exact = {(r.table_name, r.column_name): r.nulls for r in jobs.dq_null_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(r.distinct_estimate <= r.rows for r in est.values())


def test_warehouse_build_is_deterministic(spark, sf001):
    first, run1 = jobs.warehouse_run(spark, sf001)
    second, run2 = jobs.warehouse_run(spark, sf001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert all(r.status == "COMPLETED" for r in first.collect())
