"""Stored tables, dimension merges and payment allocation, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.dimensions import stamp_versions
from starloom.plans.facts import allocate_payment
from starloom.plans.history import scd2_merge, upsert_dimension
from starloom.session import new_run_dir
from starloom.sources.tables import EmptyInputError, TableStore

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
ATTRS = ("customer_region", "customer_city", "customer_state")
SCHEMA = "natural_key string, customer_region string, customer_city string, customer_state string"


def test_overwrite_refuses_empty_and_keeps_old(spark):
    store = TableStore(spark, new_run_dir(spark, "test_store"), fresh=True)
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    assert store.overwrite("t", df) == 3
    assert store.overwrite("t", df) == 3
    with pytest.raises(EmptyInputError):
        store.overwrite("t", df.limit(0))
    assert sorted(map(tuple, store.read("t").collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_append_and_publish_together(spark):
    store = TableStore(spark, new_run_dir(spark, "test_store"), fresh=True)
    df = spark.createDataFrame([("a",)], "k string")
    store.append("t", df)
    store.append("t", df)
    assert store.read("t").count() == 2
    seg_x, _ = store.write_segment("x", df)
    seg_y, _ = store.write_segment("y", df)
    assert store.read("x") is None
    store.commit({"x": [seg_x], "y": [seg_y]})
    assert store.read("x").count() == 1 and store.read("y").count() == 1
    store.empty(["x"])
    assert store.read("x").count() == 0


def _dim(spark, rows):
    return stamp_versions(spark.createDataFrame(rows, SCHEMA), "dim_customer", D1)


def test_scd2_closes_opens_and_is_idempotent(spark):
    dim = _dim(spark, [("p1", "sul", "a", "PR"), ("p2", "norte", "b", "AM"), ("p3", None, "c", "XX")])
    snap = spark.createDataFrame(
        [("p1", "sul", "a", "PR"), ("p2", "sul", "b2", "RS"), ("p3", None, "c", "XX"), ("p4", "sul", "d", "SC")],
        SCHEMA)
    once = scd2_merge(dim, snap, ATTRS, D2, "dim_customer")
    rows = once.collect()
    current = [r for r in rows if r.is_current]
    assert sorted(r.natural_key for r in current) == ["p1", "p2", "p3", "p4"]
    closed = [r for r in rows if not r.is_current]
    assert [(r.natural_key, r.valid_to) for r in closed] == [("p2", D2)]
    twice = scd2_merge(once, snap, ATTRS, D2, "dim_customer")
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, rows), key=str)
    keys = {r.natural_key: r.surrogate_key for r in dim.collect()}
    assert {r.natural_key: r.surrogate_key for r in rows if r.valid_from == D1} == keys


def test_scd2_same_day_change_replaces_in_place(spark):
    dim = _dim(spark, [("p1", "sul", "a", "PR")])
    snap = spark.createDataFrame([("p1", "sul", "z", "PR")], SCHEMA)
    rows = scd2_merge(dim, snap, ATTRS, D1, "dim_customer").collect()
    assert len(rows) == 1 and rows[0].customer_city == "z" and rows[0].is_current


def test_upsert_keeps_keys_and_is_idempotent(spark):
    dim = _dim(spark, [("p1", "sul", "a", "PR"), ("p2", "norte", "b", "AM")])
    upd = spark.createDataFrame([("p2", "sul", "b2", "RS"), ("p9", "sul", "n", "SC")], SCHEMA)
    once = upsert_dimension(dim, upd, ATTRS, D2, "dim_customer")
    rows = {r.natural_key: r for r in once.collect()}
    assert rows["p2"].customer_city == "b2" and rows["p2"].valid_from == D1
    assert rows["p9"].valid_from == D2 and rows["p1"].customer_city == "a"
    old = {r.natural_key: r.surrogate_key for r in dim.collect()}
    assert all(rows[k].surrogate_key == v for k, v in old.items())
    twice = upsert_dimension(once, upd, ATTRS, D2, "dim_customer")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_allocation_sums_exactly_against_brute_force(spark):
    items = [("o1-1", "o1", 1, "10.00", "0.00"), ("o1-2", "o1", 2, "10.00", "0.00"),
             ("o1-3", "o1", 3, "10.00", "0.00"), ("o2-1", "o2", 1, "0.00", "0.00"),
             ("o2-2", "o2", 2, "0.00", "0.00"), ("o3-1", "o3", 1, "5.00", "1.00")]
    fact = spark.createDataFrame(items, "natural_key string, order_id string, order_item_id int, "
                                        "price string, freight_value string") \
        .select("natural_key", "order_id", F.col("order_item_id").cast("smallint").alias("order_item_id"),
                F.col("price").cast("decimal(10,2)").alias("price"),
                F.col("freight_value").cast("decimal(10,2)").alias("freight_value"))
    pays = spark.createDataFrame([("o1", "100.00"), ("o1", None), ("o2", "0.05")],
                                 "order_id string, payment_value string") \
        .select("order_id", F.col("payment_value").cast("decimal(10,2)").alias("payment_value"))
    out = {r.natural_key: r for r in allocate_payment(fact, pays).collect()}
    assert out["o1-1"].allocated_payment == Decimal("33.33")
    assert out["o1-3"].allocated_payment == Decimal("33.34")
    assert out["o2-1"].allocated_payment == Decimal("0.03")
    assert out["o2-2"].allocated_payment == Decimal("0.02")
    assert out["o3-1"].allocated_payment is None and out["o3-1"].order_payment is None
    for order, total in (("o1", Decimal("100.00")), ("o2", Decimal("0.05"))):
        assert sum(r.allocated_payment for r in out.values() if r.order_id == order) == total


def test_stored_keys_take_little_more_than_their_information(spark, tmp_path):
    """Keys are hexadecimal text, half of which is redundant."""
    store = TableStore(spark, str(tmp_path / "keys"), fresh=True)
    store.overwrite("keys", spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("key")))
    size = sum(f.stat().st_size for f in (tmp_path / "keys" / "keys").rglob("*.parquet"))
    assert size < 0.7 * 32 * 50_000
