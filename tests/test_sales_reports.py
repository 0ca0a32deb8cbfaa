"""Sales reports: exact medians and rejections against brute force, totals against the whole fact."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from starloom import jobs


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return jobs.fact_sale_item(spark, sf001)


def test_centroids_are_the_medians_of_all_points(spark, sf001):
    points = defaultdict(list)
    for r in jobs.rcl_geolocation(spark, sf001).collect():
        if None not in r[:3]:
            points[r[0]].append((r[1], r[2]))
    got = {r[0]: (r[1], r[2]) for r in jobs.geolocation_zip_centroids(spark, sf001).collect()}
    assert got.keys() == points.keys()
    for zip_code, found in points.items():
        assert got[zip_code] == pytest.approx([float(median(axis)) for axis in zip(*found)], abs=1e-9)


def test_seller_measures_match_a_plain_count(spark, sf001, fact):
    days = {r.surrogate_key: r.full_date for r in jobs.dim_date(spark, sf001).collect()}
    items, scores = defaultdict(list), defaultdict(dict)
    names = {r.surrogate_key: r.natural_key for r in jobs.dim_seller(spark, sf001).collect()}
    for r in fact.where("delivered_date_key IS NOT NULL").collect():
        bought, came, due = (days.get(k) for k in (r.purchase_date_key, r.delivered_date_key,
                                                   r.estimated_delivery_date_key))
        items[names[r.seller_key]].append(((came - bought).days, due and came > due))
        scores[names[r.seller_key]][r.order_id] = r.review_score
    got = {r.seller_id: r for r in jobs.seller_delivery_performance(spark, sf001).collect()}
    assert got.keys() == set(names.values())
    for seller, row in got.items():
        own = sorted(d for d, _ in items[seller])
        assert row.delivered_items == len(own)
        if own:
            assert row.p90_delivery_days == own[-(-9 * len(own) // 10) - 1]
            assert row.mean_delivery_days == pytest.approx(sum(own) / len(own))
            late = [x for _, x in items[seller] if x is not None]
            assert row.late_share == (pytest.approx(sum(late) / len(late)) if late else None)
        rated = [float(s) for s in scores[seller].values() if s is not None]
        assert row.mean_review_score == (pytest.approx(sum(rated) / len(rated)) if rated else None)


def test_sales_reports_add_up_to_the_fact(spark, sf001, fact):
    revenue, items = fact.agg(F.sum("price"), F.count("*")).first()
    monthly = jobs.category_sales_monthly(spark, sf001).agg(F.sum("revenue"), F.sum("items")).first()
    buyers = jobs.customer_repeat_purchases(spark, sf001).agg(F.sum("one_order_revenue") + F.sum("repeat_revenue"))
    assert tuple(monthly) == (revenue, items) and buyers.first()[0] == revenue


def test_payment_mix_covers_all_primary_payments(spark, sf001):
    primary = jobs.Staged(spark, sf001).rcl("order_payments").where("payment_sequential = 1")
    mix = jobs.payment_mix_by_installments(spark, sf001)
    assert mix.agg(F.sum("paid_value")).first()[0] == primary.agg(F.sum("payment_value")).first()[0]
    assert mix.count() == mix.select("payment_type", "payment_installments").distinct().count()


def test_purchases_take_the_version_of_their_day(spark, sf001, fact):
    rows = jobs.fact_as_of_purchase(spark, sf001).collect()
    assert Counter(r.natural_key for r in rows) == Counter(r[0] for r in fact.select("natural_key").collect())
    assert any(r.moved for r in rows)
    for r in rows:
        later = r.purchase_date >= jobs.SECOND_VERSION_DATE
        assert not (later and r.moved) and (later or r.valid_from in (jobs.FIRST_VERSION_DATE, jobs.SECOND_VERSION_DATE))


def test_rejected_and_sold_items_make_up_all_items(spark, sf001, fact):
    items = jobs.rcl_order_items(spark, sf001)
    rejected = jobs.rejected_sale_items(spark, sf001)
    assert items.exceptAll(rejected.drop("reason")).select("order_id", "order_item_id").distinct().count() \
        == fact.count()
