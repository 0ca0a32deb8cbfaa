"""Repaired places against plain Python; the small tables are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

from starloom import jobs
from starloom.model import STATE_REGION
from starloom.plans.locations import repair_locations

NO_CITY = ("unknown", "")


def padded(prefix):
    prefix = prefix and prefix.strip()
    return prefix.zfill(5) if prefix and len(prefix) < 5 and prefix.isascii() and prefix.isdigit() else prefix


def commonest(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def expected(people, points):
    """People are (entity, id, prefix, city, state), points (prefix, city, state)."""
    near = defaultdict(list)
    for prefix, city, state in points:
        near[padded(prefix)].append((city, state))
    rows = []
    for entity, name, prefix, city, state in people:
        around = near[padded(prefix)] if padded(prefix) else []
        now = state if state in STATE_REGION else commonest(s for _, s in around if s in STATE_REGION) or state
        town = commonest(c for c, s in around if s == now and c not in NO_CITY) if city in NO_CITY else None
        rows.append((entity, name, padded(prefix), town or city, now, STATE_REGION.get(now, "unknown"),
                     now != state, (town or city) != city))
    return Counter(rows)


def test_small_cases(spark):
    known, other = sorted(STATE_REGION)[:2]
    points = [("1001", "b", known), (" 01001", "a", known), ("01001", "unknown", known), ("01001", "c", other),
              ("2", "x", "XX"), ("2", "x", "ZZ"), ("", "no", known), (None, "no", known), ("3", "d", other), ("3", "e", known)]
    people = [("1001", "unknown", "XX"), ("01001 ", "", other), ("1001", "kept", "ZZ"), ("2", "unknown", "XX"), ("", "", "XX"),
              (None, "unknown", "XX"), ("3", "unknown", "XX"), ("3", "unknown", "XX"), ("99999", "unknown", known), ("abc", "", "ZZ")]
    places = spark.createDataFrame(
        points, "geolocation_zip_code_prefix string, geolocation_city string, geolocation_state string")
    tables = [spark.createDataFrame([(f"{e}{i // 2}", *row) for i, row in enumerate(people)],
                                    f"{e}_id string, {e}_zip_code_prefix string, {e}_city string, {e}_state string")
              for e in ("customer", "seller")]
    rows = [(e, f"{e}{i // 2}", *row) for e in ("customer", "seller") for i, row in enumerate(people)]
    found = repair_locations(*tables, places)
    assert Counter(map(tuple, found.collect())) == expected(rows, points)
    again = repair_locations(*[found.where(f"entity = '{e}'").selectExpr(
        f"id {e}_id", f"zip_code_prefix {e}_zip_code_prefix", f"city {e}_city", f"state {e}_state")
        for e in ("customer", "seller")], places)
    assert again.where("state_repaired OR city_repaired").count() == 0
    assert repair_locations(*tables, places.limit(0)).where("state_repaired OR city_repaired").count() == 0


def test_all_customers_and_sellers(spark, sf001):
    people = [(e, *row) for e, table in (("customer", jobs.rcl_customers), ("seller", jobs.rcl_sellers))
              for row in table(spark, sf001).select(f"{e}_id", f"{e}_zip_code_prefix", f"{e}_city", f"{e}_state").collect()]
    points = jobs.rcl_geolocation(spark, sf001).select(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state").collect()
    found = Counter(map(tuple, jobs.repair_locations(spark, sf001).collect()))
    assert found == expected(people, points)
    assert any(row[6] for row in found) and any(row[7] for row in found)
