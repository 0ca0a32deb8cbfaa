"""Bringing a stored star up to date from a new delivery, without building it again.

Orders, items, payments and reviews arrive in deliveries; customers, sellers, products and the
category dictionary are complete. Every fact row is derived from the rows of its own order, so a
delivery can only change the orders it names. Only those are derived again, from all their rows
old and new, and take the place of what was stored for them. One more change crosses orders: a
payment pair that turns up for the first time gives a key to items that had none.

Cleaned rows already stored are recognised and left out, so delivering the same rows again changes
nothing, and the result never depends on how rows were split into deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import row_digest, short_key
from starloom.model import STAR_TABLES
from starloom.operators.profile import union_all
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.reconcile import CLEANERS
from starloom.plans.warehouse import require_sound
from starloom.session import run_together
from starloom.sources.tables import TableStore

#: The cleaned tables that grow with each delivery; all of them name an order.
GROWING = ("orders", "order_items", "order_payments", "order_reviews")


def _unseen(store: TableStore, entity: str, staged: DataFrame) -> tuple[str, int]:
    """Write the delivery's cleaned rows that are not stored yet to a new segment."""
    table = f"rcl_{entity}"
    rows = CLEANERS[entity].run(staged, check_rows=False)
    known = store.read(table).select(row_digest(*rows.columns).alias("digest"))
    return store.write_segment(table, rows.withColumn("digest", row_digest(*rows.columns))
                               .join(known, "digest", "left_anti").drop("digest"))


def _new_members(stored: DataFrame, found: DataFrame, key: list[str]) -> DataFrame:
    return found.join(stored.select(*key), key, "left_anti").select(*stored.columns)


def refresh_star(store: TableStore, delivered: Mapping[str, DataFrame], load_date: dt.date) -> dict[str, int]:
    """Add a delivery to the cleaned tables and the star that ``store`` holds; all of it or nothing.

    ``delivered`` maps growing tables ("orders", ...) to their staged rows. Returns the number of rows
    that were new in each of them. The star must have been built for the same ``load_date``. Readers see
    the previous star until the refreshed tables have passed the audit of constraints and foreign keys.
    """
    unknown = set(delivered) - set(GROWING)
    if unknown:
        raise ValueError(f"not delivered in parts: {sorted(unknown)}")
    added = run_together({entity: partial(_unseen, store, entity, staged) for entity, staged in delivered.items()})
    counts = {entity: rows for entity, (_, rows) in added.items()}
    if not any(counts.values()):
        return counts

    current = store.current()
    new = {entity: store.read_segment(f"rcl_{entity}", segment) for entity, (segment, _) in added.items()}
    stored = {table: store.read(table) for table in STAR_TABLES}
    rcl = {entity: store.read(f"rcl_{entity}") for entity in (*GROWING, "customers")}
    rcl |= {entity: rcl[entity].unionByName(rows) for entity, rows in new.items()}

    empty = {entity: rcl[entity].limit(0) for entity in GROWING}
    dates = dims.observed_dates(new.get("orders", empty["orders"]), new.get("order_items", empty["order_items"]))
    payments = dims.dim_payment(new.get("order_payments", empty["order_payments"]))
    grown = {"dim_date": _new_members(stored["dim_date"], dims.dim_date(dates), ["full_date"]),
             "dim_payment": _new_members(stored["dim_payment"], payments, ["payment_type", "payment_installments"])}
    segments = run_together({table: partial(store.write_segment, table, rows) for table, rows in grown.items()})
    star = {table: stored[table].unionByName(store.read_segment(table, segment))
            for table, (segment, _) in segments.items()}

    touched = [rows.select("order_id") for rows in new.values()]
    if segments["dim_payment"][1]:
        touched.append(stored["fact_sale_item"].where("payment_key IS NULL").select("order_id"))
    names, _ = store.write_segment("changed_orders", union_all(touched).distinct())
    changed = store.read_segment("changed_orders", names)
    own = {entity: rcl[entity].join(changed, "order_id", "left_semi").select(*rcl[entity].columns) for entity in GROWING}
    source = facts.fact_source(own["order_items"], own["orders"], rcl["customers"],
                               facts.avg_review_score(own["order_reviews"]), facts.primary_payment(own["order_payments"]))
    derived = facts.fact_sale_item(facts.fact_prepared(source), star["dim_payment"], load_date)
    rest = stored["fact_sale_item"].join(changed, "order_id", "left_anti").select(*derived.columns)
    fact, _ = store.write_segment("fact_sale_item", rest.unionByName(derived))

    star["fact_sale_item"] = store.read_segment("fact_sale_item", fact)
    require_sound({**stored, **star})
    grown_tables = {**{f"rcl_{entity}": written for entity, written in added.items()}, **segments}
    store.commit({"fact_sale_item": [fact],
                  **{table: [*current[table], segment] for table, (segment, rows) in grown_tables.items() if rows}})
    return counts


def named_fact(star: Mapping[str, DataFrame]) -> DataFrame:
    """The stored item fact with the business key, pair or date of the member behind each key."""
    def member(dim: str, key: str, **names: str) -> DataFrame:
        return star[dim].select(F.col("surrogate_key").alias(key), *[F.col(c).alias(name) for name, c in names.items()])

    # The small dimensions first: their long keys are gone when the rows are shuffled for the large ones.
    fact = star["fact_sale_item"].join(member("dim_payment", "payment_key", payment_type="payment_type",
                                              payment_installments="payment_installments"), "payment_key", "left")
    for role, key in facts.DATE_ROLES.items():
        fact = fact.join(member("dim_date", key, **{role: "full_date"}), key, "left")
    large = {"dim_seller": "seller", "dim_product": "product", "dim_customer": "customer"}
    fact = fact.withColumns({f"{key}_key": short_key(f"{key}_key") for key in large.values()})
    for dim, key in large.items():
        named = star[dim].select(short_key("surrogate_key").alias(f"{key}_key"), F.col("natural_key").alias(f"{key}_natural_key"))
        fact = fact.join(named, f"{key}_key", "left")
    return fact.select("natural_key", "order_status", "price", "freight_value", "review_score", "product_natural_key",
                       "customer_natural_key", "seller_natural_key", "payment_type", "payment_installments",
                       *facts.DATE_ROLES)
