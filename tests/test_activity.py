"""Reports over time and space against plain Python over all items."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import activity
from starloom.plans.refresh import named_fact

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs.stored_star(spark, sf001)


@pytest.fixture(scope="module")
def items(star):
    """All fact rows with the business keys and dates behind their keys."""
    orders = {r.natural_key: r.order_id for r in star["fact_sale_item"].select("natural_key", "order_id").collect()}
    return [(orders[r.natural_key], r) for r in named_fact(star).collect()]


def test_lanes_match_distances_computed_one_by_one(spark, sf001, star, items):
    points = {r[0]: (r[1], r[2]) for r in jobs.geolocation_zip_centroids(spark, sf001).collect()
              if abs(r[1]) <= 90 and abs(r[2]) <= 180}
    st = jobs.Staged(spark, sf001)
    zips, to, origin = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in st.rcl("customers").collect():
        zips[r.customer_id].add(r.customer_zip_code_prefix)
    for r in st.rcl("orders").collect():
        to[r.order_id] |= zips[r.customer_id] & points.keys()
    for r in st.rcl("sellers").collect():
        origin[r.seller_id.strip()] |= {r.seller_zip_code_prefix} & points.keys()
    seller = {r.natural_key: r.seller_region for r in star["dim_seller"].collect()}
    buyer = {r.natural_key: r.customer_region for r in star["dim_customer"].collect()}
    lanes = defaultdict(list)
    for order, r in items:
        ends = min(origin[r.seller_natural_key], default=None), min(to[order], default=None)
        km = None
        if None not in ends:
            (a, b), (c, d) = ([math.radians(x) for x in points[end]] for end in ends)
            cosine = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(d - b)
            km = 6371 * math.acos(min(1.0, cosine))
        lanes[seller[r.seller_natural_key], buyer[r.customer_natural_key]].append((km, float(r.freight_value)))
    found = {tuple(r[:2]): r for r in jobs.shipping_lanes(spark, sf001).collect()}
    assert found.keys() == lanes.keys()
    for lane, rows in lanes.items():
        known = [row for row in rows if row[0] is not None]
        assert (found[lane]["items"], found[lane].located_items) == (len(rows), len(known))
        if known:
            means = [sum(column) / len(known) for column in zip(*known)]
            assert [found[lane].mean_distance_km, found[lane].mean_freight] == pytest.approx(means, abs=1e-3)


def test_streaks_match_a_walk_through_the_days(star, items):
    days = defaultdict(lambda: defaultdict(list))
    for _, r in items:
        days[r.seller_natural_key][r.purchase_date].append(r.price)
    expected = []
    for seller, sold in days.items():
        last = None
        for day in sorted(sold):
            if day - DAY not in sold:
                expected.append([seller, day, day, 0, 0, Decimal(0), (day - last).days - 1 if last else None])
            own = expected[-1]
            own[2:6] = day, own[3] + 1, own[4] + len(sold[day]), own[5] + sum(sold[day])
            last = day
    found = sorted(map(tuple, activity.seller_sales_streaks(star).collect()))
    assert found == sorted(map(tuple, expected)) and max(row[3] for row in found) > 2


def test_backlog_matches_a_count_for_every_day(star, items):
    latest = max(r.purchase_date for _, r in items)
    days = sorted(r.full_date for r in star["dim_date"].collect() if r.full_date <= latest)
    opened, overdue = defaultdict(set), defaultdict(set)
    for order, r in items:
        if r.delivered_date is None and r.order_status in ("canceled", "unavailable"):
            continue
        for day in days:
            if r.purchase_date <= day and (r.delivered_date is None or day < r.delivered_date):
                opened[r.seller_natural_key, day].add(order)
                if r.estimated_delivery_date and day > r.estimated_delivery_date:
                    overdue[r.seller_natural_key, day].add(order)
    expected = {key: (len(orders), len(overdue[key])) for key, orders in opened.items()}
    rows = activity.seller_backlog_daily(star).collect()
    assert {(r.seller_id, r.day): (r.open_orders, r.overdue_orders) for r in rows} == expected
    assert len(rows) == len(expected)


def test_buyers_of_any_period_are_within_the_error(spark, sf001, star, items):
    bought = defaultdict(set)
    for _, r in items:
        bought[r.purchase_date].add(r.customer_natural_key)

    def close(estimate: int, last: dt.date, days: int) -> bool:
        exact = len(set().union(*(bought.get(last - k * DAY, ()) for k in range(days))))
        return abs(estimate - exact) <= 0.05 * exact + 1

    summaries = jobs._stored(spark, "test_buyers", activity.daily_buyers(star))
    rows = activity.active_buyers(summaries).collect()
    assert len(rows) == 4 * len(bought)
    for window in activity.BUYER_WINDOWS:
        own = [close(r.buyers_estimate, r.day, window) for r in rows if r.window_days == window]
        assert len(own) == len(bought) and sum(own) >= 0.95 * len(own)
    rng = random.Random(2)
    for _ in range(10):
        last, days = rng.choice(sorted(bought)), rng.randint(2, 500)
        found = activity.buyers_between(summaries, str(last - (days - 1) * DAY), str(last)).first()[0]
        assert close(found, last, days)


def test_windows_over_days_without_sales(spark):
    days = [dt.date(1969, 12, 20) + k * DAY for k in (0, 1, 5, 12, 13, 40, 41, 371, 406, 1200)]
    sales = spark.createDataFrame([(day, f"p{(7 * i + k) % 23}") for i, day in enumerate(days) for k in range(9)],
                                  "day date, person string")
    summaries = sales.groupBy("day").agg(F.hll_sketch_agg("person", activity.SKETCH_BITS).alias("buyers"))
    bought = defaultdict(set)
    for r in sales.collect():
        bought[r.day].add(r.person)
    result = activity.active_buyers(summaries)
    assert {(r.day, r.window_days): r.buyers_estimate for r in result.collect()} == {
        (day, n): len(set().union(*(bought[other] for other in days if 0 <= (day - other).days < n)))
        for day in days for n in activity.BUYER_WINDOWS}
    # The work per window stays the same however long it is.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("hll_union_agg") <= 2 * len(activity.BUYER_WINDOWS)


def test_wide_item_rows_move_once_for_their_joins(spark, sf001):
    """Customers join the narrow orders, so all joins of the items share one key."""
    plan = jobs.fact_source(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 4 and "customer_id" in joins[-1]
    assert all("order_id" in line and "customer_id" not in line for line in joins[:-1])


def test_payments_against_items(spark, sf001):
    money = "order_id string, order_item_id int, price decimal(10,2), freight_value decimal(10,2)"
    D = Decimal
    goods = spark.createDataFrame([("a", 1, D(5), D(1)), ("a", 1, D(4), None), ("a", None, D(2), D(1)), ("a", None, D(2), D(1)),
                                   ("b", 1, D(3), D(0)), ("c", 1, None, None), ("d", 1, D(7), D(0))], money)
    paid = spark.createDataFrame([("a", D(10)), ("b", D(4)), ("b", D(-2)), ("c", None), ("e", D(1)), ("d", D(8)), ("f", None)],
                                 "order_id string, payment_value decimal(10,2)")
    found = {r[0]: tuple(r)[1:] for r in activity.payment_reconciliation(goods, paid).collect()}
    assert found == {"a": (10, 10, 0, "settled"), "b": (3, 2, -1, "underpaid"), "c": (0, None, 0, "unpaid"),
                     "d": (7, 8, 1, "overpaid"), "e": (None, 1, 1, "no_items"), "f": (None, None, 0, "no_items")}
    whole = jobs.payment_reconciliation(spark, sf001).selectExpr("sum(paid_value)").first()[0]
    assert whole == jobs.rcl_order_payments(spark, sf001).selectExpr("sum(payment_value)").first()[0]
