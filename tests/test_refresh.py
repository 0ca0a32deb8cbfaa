"""A refreshed star equals one built from all deliveries together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.keys import row_digest
from starloom.plans.refresh import GROWING, named_fact, refresh_star
from starloom.plans.warehouse import PublishBlocked


@pytest.fixture(scope="module")
def whole(spark, sf001):
    store = jobs.star_from(spark, jobs.Staged(spark, sf001).staging)[1]
    return {name: sorted(map(str, store.read(name).collect())) for name in jobs.STAR_TABLES}


def split(spark, folder, parts):
    """Staged rows dealt into deliveries by their contents: an order's rows land in several."""
    st = jobs.Staged(spark, folder)
    tables = {f"stg_{entity}": st.staging(f"stg_{entity}") for entity in GROWING}
    part = lambda name, k: tables[name].where(F.pmod(F.xxhash64(*tables[name].columns, F.lit(parts)), F.lit(parts)) == k)
    first = lambda name: part(name, 0) if name in tables else st.staging(name)
    return first, [{entity: part(f"stg_{entity}", k) for entity in GROWING} for k in range(1, parts)]


@pytest.mark.parametrize("parts", [2, 3])
def test_refreshed_star_equals_a_full_build(spark, sf001, whole, parts):
    first, later = split(spark, sf001, parts)
    store = jobs.star_from(spark, first)[1]
    for delivery in later:
        assert all(refresh_star(store, delivery, jobs.LOAD_DATE).values())
    for name in jobs.STAR_TABLES:
        assert sorted(map(str, store.read(name).collect())) == whole[name], name
    before = store.current()
    assert not any(refresh_star(store, later[0], jobs.LOAD_DATE).values())
    assert store.current() == before
    named = named_fact({name: store.read(name) for name in jobs.STAR_TABLES})
    assert named.count() == len(whole["fact_sale_item"]) and named.where("product_natural_key IS NULL").isEmpty()


def test_a_refused_refresh_keeps_the_star(spark, sf001):
    st = jobs.Staged(spark, sf001)
    store = jobs.star_from(spark, st.staging)[1]
    before = store.current()
    item = st.staging("stg_order_items").where("price = '9.90' OR price > '1'").limit(1) \
        .withColumns({"order_item_id": F.lit("77"), "product_id": F.lit("no such product")})
    known = st.rcl("orders").join(st.rcl("customers"), "customer_id").select("order_id").first()[0]
    with pytest.raises(PublishBlocked, match="foreign_key:dim_product=1"):
        refresh_star(store, {"order_items": item.withColumn("order_id", F.lit(known))}, jobs.LOAD_DATE)
    assert store.current() == before
    with pytest.raises(ValueError, match="customers"):
        refresh_star(store, {"customers": st.staging("stg_customers")}, jobs.LOAD_DATE)


def test_dates_are_named_before_the_large_dimensions(spark, sf001):
    """Rows shuffled for customers and products carry short dates and keys instead of eight long ones."""
    plan = named_fact(jobs.stored_star(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert ["customer_key" in joins[0], "product_key" in joins[1], "seller_key" in joins[2]] == [True] * 3


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), ("a", None), (None, "a"), ("a", ""), (None, None), ("~", None), ("1:a", "")]
    digests = spark.createDataFrame(rows * 2, "x string, y string").select(row_digest("x", "y").alias("d"))
    assert digests.distinct().count() == len(rows) and {len(r.d) for r in digests.collect()} == {16}
