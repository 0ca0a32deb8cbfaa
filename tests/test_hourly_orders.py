"""Orders per hour from a stream against plain Python, over deliveries, re-sent rows and restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from starloom import jobs
from starloom.plans.reconcile import order_columns
from starloom.sources.tables import stream_staged
from starloom.streaming import hourly_orders as hourly

NAMES = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
         "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
TWO_DAYS = dt.timedelta(hours=49)


def expected(rows):
    """Hours and late ids from (order_id, purchased, arrived)."""
    first = {}
    for order, bought, came in rows:
        if bought and came:
            first[order] = min(first.get(order, (came, bought)), (came, bought))
    hours, late = defaultdict(lambda: [0, 0]), set()
    for order, (came, bought) in first.items():
        hour = bought.replace(minute=0, second=0, microsecond=0)
        hours[hour][came >= hour + TWO_DAYS] += 1
        if came >= hour + TWO_DAYS:
            late.add(order)
    return {hour: tuple(counts) for hour, counts in hours.items()}, late


def found(spark, output):
    rows = hourly.hourly_orders(spark, output).collect()
    late = [r.order_id for r in hourly.late_orders(spark, output).collect()]
    assert len(late) == len(set(late))
    return {r.hour: (r.orders, r.late_orders) for r in rows}, set(late)


def deliver(spark, folder, rows):
    """Add made-up order rows as one more file of the staged table."""
    text = [(order, "c", None, bought and str(bought), came and str(came), None, None, None) for order, bought, came in rows]
    spark.createDataFrame(text, ", ".join(f"{n} string" for n in NAMES)).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/stg_orders.parquet")


def follow(spark, folder, output):
    hourly.follow_orders(order_columns(stream_staged(spark, str(folder), "stg_orders")), str(output))


def test_late_arrivals_resent_orders_and_restarts(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    bought = day.replace(hour=10, minute=20)
    rng = random.Random(4)
    deliveries = [
        [("a", bought, day.replace(day=3, hour=11)), ("b", bought, day.replace(day=3, hour=10, minute=59)), ("c", None, bought)],
        [("a", bought, bought), ("d", bought, bought - dt.timedelta(days=1)), ("b", bought, day.replace(day=9))],
        [(str(rng.randrange(60)), bought + dt.timedelta(hours=rng.randrange(5), seconds=rng.randrange(9)),
          bought + dt.timedelta(hours=rng.randrange(90), microseconds=rng.choice([0, 450000]))) for _ in range(200)],
    ]
    output, sent = str(tmp_path / "out"), []
    assert found(spark, output) == ({}, set())
    for rows in deliveries:
        deliver(spark, tmp_path, rows)
        sent += rows
        for _ in range(2):  # the second run finds nothing new
            follow(spark, tmp_path, output)
            assert found(spark, output) == expected(sent)
    rng.shuffle(sent)
    deliver(spark, tmp_path / "at_once", sent)
    follow(spark, tmp_path / "at_once", tmp_path / "other")
    assert found(spark, str(tmp_path / "other")) == expected(sent)


def test_a_stopped_batch_counts_once(spark, tmp_path, monkeypatch):
    day, output, write = dt.datetime(2024, 3, 1), str(tmp_path / "out"), hourly._write_changes
    deliver(spark, tmp_path, [(str(i), day, day) for i in range(20)])

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped after writing")

    monkeypatch.setattr(hourly, "_write_changes", stop)
    try:
        follow(spark, tmp_path, output)
    except Exception as problem:
        assert "stopped after writing" in str(problem)
    monkeypatch.undo()
    follow(spark, tmp_path, output)
    assert found(spark, output) == ({day: (20, 0)}, set())


def test_all_staged_orders(spark, sf001):
    orders = jobs.rcl_orders(spark, sf001).collect()
    hours, _ = expected((r.order_id, r.order_purchase_timestamp, r.order_approved_at) for r in orders)
    assert {r.hour: (r.orders, r.late_orders) for r in jobs.hourly_orders_stream(spark, sf001).collect()} == hours
