"""Facts and the reports built on them.

The item fact is assembled in the order that keeps shuffles down: orders
find their customers first, while their rows are still narrow. Items, orders,
the per-order review mean and the primary payment then all join on
``order_id``, so the wide rows never move between joins. Timestamps become
dates before they travel. Per-order inputs are aggregated before they are
joined, so a join never multiplies rows it does not have to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import to_day
from starloom.functions.keys import composite_key, short_key, surrogate_key
from starloom.functions.text import normalize_label, strip_text
from starloom.model import UNDEFINED_PAYMENT, UNKNOWN
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup_key, orphan_counts
from starloom.operators.profile import union_all

REVIEW_MEAN_TYPE = "decimal(3,1)"


def avg_review_score(rcl_reviews: DataFrame) -> DataFrame:
    """Mean score per order, rounded half away from zero to one decimal.

    The mean is exact (decimal arithmetic), NULL scores are skipped, scores
    flagged out of range count like any other, and an order whose scores
    are all NULL gets NULL.
    """
    mean = F.avg(F.col("review_score").cast("decimal(20,10)"))
    return rcl_reviews.groupBy("order_id").agg(
        F.round(mean, 1).cast(REVIEW_MEAN_TYPE).alias("review_score"))


def primary_payment(rcl_payments: DataFrame) -> DataFrame:
    """Payment rows with sequence number exactly 1 (not the lowest sequence)."""
    return rcl_payments.where(F.col("payment_sequential") == 1) \
        .select("order_id", "payment_type", "payment_installments")


def fact_source(rcl_items: DataFrame, rcl_orders: DataFrame, rcl_customers: DataFrame,
                review_means: DataFrame, primary: DataFrame) -> DataFrame:
    """Item-level view: every item joined with every order row of its id and
    every customer row of the order's customer_id (exact text); items
    missing either vanish. Review mean and primary payments attach by order,
    two primary payments giving two rows."""
    items = rcl_items.select("order_id", "order_item_id", "product_id", "seller_id",
                             to_day("shipping_limit_date").alias("shipping_limit_date"), "price", "freight_value")
    orders = rcl_orders.select("order_id", "customer_id", "order_status",
                               to_day("order_purchase_timestamp").alias("purchase_date"),
                               to_day("order_delivered_customer_date").alias("delivered_date"),
                               to_day("order_estimated_delivery_date").alias("estimated_delivery_date"))
    customers = rcl_customers.select("customer_id", "customer_unique_id")
    bought = orders.join(customers, "customer_id").drop("customer_id")
    joined = items.join(bought, "order_id") \
        .join(review_means, "order_id", "left") \
        .join(primary, "order_id", "left")
    return joined.select(
        "order_id", "order_item_id", "order_status",
        F.col("product_id").alias("product_natural_key"),
        F.col("customer_unique_id").alias("customer_natural_key"),
        F.col("seller_id").alias("seller_natural_key"),
        "price", "freight_value", "review_score", "payment_type", "payment_installments",
        "purchase_date", "shipping_limit_date", "delivered_date", "estimated_delivery_date")


FACT_KEYS = ("order_id", "product_natural_key", "customer_natural_key", "seller_natural_key")
PREPARED_COLUMNS = (
    "natural_key", "order_id", "order_item_id", "order_status", "item_count", "price",
    "freight_value", "review_score", "product_natural_key", "customer_natural_key",
    "seller_natural_key", "payment_type", "payment_installments", "purchase_date",
    "shipping_limit_date", "delivered_date", "estimated_delivery_date")


def fact_prepared(source: DataFrame) -> DataFrame:
    """Trimmed keys, defaults, the order-item natural key, one row per key.

    Rows with a NULL or blank key or a NULL item number are dropped. Of rows
    sharing a natural key the smallest by the other columns (in output
    order, NULLs last) wins, so input order never matters.
    """
    trimmed = {k: strip_text(k) for k in FACT_KEYS}
    keep = F.col("order_item_id").isNotNull()
    for t in trimmed.values():
        keep = keep & t.isNotNull() & (t != "")
    rows = source.where(keep).select(
        composite_key(trimmed["order_id"], F.col("order_item_id")).alias("natural_key"),
        trimmed["order_id"].alias("order_id"),
        F.col("order_item_id").cast("smallint").alias("order_item_id"),
        normalize_label("order_status", UNKNOWN, "lower").alias("order_status"),
        F.lit(1).cast("smallint").alias("item_count"),
        F.coalesce("price", F.lit(0)).cast("decimal(10,2)").alias("price"),
        F.coalesce("freight_value", F.lit(0)).cast("decimal(10,2)").alias("freight_value"),
        F.col("review_score").cast(REVIEW_MEAN_TYPE).alias("review_score"),
        trimmed["product_natural_key"].alias("product_natural_key"),
        trimmed["customer_natural_key"].alias("customer_natural_key"),
        trimmed["seller_natural_key"].alias("seller_natural_key"),
        normalize_label("payment_type", UNDEFINED_PAYMENT, "lower").alias("payment_type"),
        F.coalesce("payment_installments", F.lit(0)).cast("int").alias("payment_installments"),
        "purchase_date", "shipping_limit_date", "delivered_date", "estimated_delivery_date")
    others = [c for c in PREPARED_COLUMNS if c != "natural_key"]
    return keep_first(rows, ["natural_key"], others).select(*PREPARED_COLUMNS)


class UnresolvedKeys(RuntimeError):
    """Items of the fact lack a mandatory key, or a dimension lacks a member that they name."""


DATE_ROLES = {
    "purchase_date": "purchase_date_key",
    "shipping_limit_date": "shipping_limit_date_key",
    "delivered_date": "delivered_date_key",
    "estimated_delivery_date": "estimated_delivery_date_key",
}
MANDATORY_KEYS = ("product_key", "customer_key", "seller_key", "purchase_date_key")
FACT_COLUMNS = (
    "surrogate_key", "natural_key", "order_id", "order_item_id", "order_status", "item_count",
    "price", "freight_value", "review_score", "product_key", "customer_key", "seller_key",
    "payment_key", "purchase_date_key", "shipping_limit_date_key", "delivered_date_key",
    "estimated_delivery_date_key")


def fact_sale_item(prepared: DataFrame, dim_payment: DataFrame, load_date: dt.date) -> DataFrame:
    """The item fact: prepared rows with their dimension keys.

    Surrogate keys are hashes of business keys, so they are computed here instead of being looked
    up; versioned members are those opened at ``load_date``. Whether the dimensions hold them is
    checked on the stored fact (``missing_members``). Only the payment pair is looked up, in a
    table of a few dozen rows, because a pair may rightly be missing and then has no key.
    """
    def key(dim: str, column: str, *more: Column) -> Column:
        return F.when(F.col(column).isNotNull(), surrogate_key(dim, F.col(column), *more))

    opened = F.lit(load_date).cast("date")
    paid = lookup_key(prepared, dim_payment, ["payment_type", "payment_installments"],
                      ["payment_type", "payment_installments"], "surrogate_key", "payment_key")
    return paid.withColumns({
        "surrogate_key": surrogate_key("fact_sale_item", F.col("natural_key")),
        "product_key": key("dim_product", "product_natural_key"),
        "customer_key": key("dim_customer", "customer_natural_key", opened),
        "seller_key": key("dim_seller", "seller_natural_key", opened),
        **{name: key("dim_date", role) for role, name in DATE_ROLES.items()},
    }).select(*FACT_COLUMNS)


#: The fact's key columns by the dimension that must hold them.
MEMBERS = {
    "dim_product": ("product_key",), "dim_customer": ("customer_key",), "dim_seller": ("seller_key",),
    "dim_payment": ("payment_key",), "dim_date": tuple(DATE_ROLES.values()),
}


def missing_members(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """dimension, violations: how many keys of the fact each dimension lacks.

    The fact is first reduced to its distinct keys, so each dimension costs one anti join of keys.
    """
    parts = []
    for dim, columns in MEMBERS.items():
        keys = fact.select(F.explode(F.array(*columns)).alias("key")) if len(columns) > 1 else \
            fact.select(F.col(columns[0]).alias("key"))
        members = dims[dim].select(short_key("surrogate_key").alias("key"))
        parts.append(orphan_counts(keys.select(short_key("key").alias("key")), "key", members, "key")
                     .select(F.lit(dim).alias("dimension"), F.col("orphans").alias("violations")))
    return union_all(parts)


def require_members(fact: DataFrame, dims: Mapping[str, DataFrame]) -> None:
    """Raise when an item lacks a mandatory key or names a member that its dimension doesn't hold."""
    empty = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in MANDATORY_KEYS]).first().asDict()
    missing = {r.dimension: r.violations for r in missing_members(fact, dims).collect()}
    gaps = {name: n for name, n in {**empty, **missing}.items() if n}
    if gaps:
        raise UnresolvedKeys(f"fact_sale_item: unresolved keys {gaps}")


# ------------------------------------------------------------ order grain


def order_payment_totals(rcl_payments: DataFrame) -> DataFrame:
    """order_id, order_payment: sum of non-NULL payment values over all sequences."""
    return rcl_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(12,2)").alias("order_payment"))


def fact_order(rcl_orders: DataFrame, rcl_customers: DataFrame, rcl_payments: DataFrame,
               review_means: DataFrame, primary: DataFrame) -> DataFrame:
    """One row per order: buyer, dates, delivery days, total paid, primary
    payment type and mean review score."""
    pairs = order_customer_pairs(rcl_orders, rcl_customers)
    one = keep_first(pairs, ["order_id"], ["customer_natural_key", "purchase_date", "delivered_date"])
    primary_type = primary.groupBy("order_id").agg(F.min("payment_type").alias("payment_type"))
    out = one.join(order_payment_totals(rcl_payments), "order_id", "left") \
        .join(primary_type, "order_id", "left") \
        .join(review_means, "order_id", "left")
    return out.select(
        F.col("order_id").alias("natural_key"), "order_id", "customer_natural_key",
        "purchase_date", "delivered_date",
        F.datediff("delivered_date", "purchase_date").cast("int").alias("delivery_days"),
        F.col("order_payment").alias("payment_value"),
        F.coalesce("payment_type", F.lit(UNDEFINED_PAYMENT)).alias("payment_type"),
        F.col("review_score").cast(REVIEW_MEAN_TYPE).alias("review_score"))


def order_customer_pairs(rcl_orders: DataFrame, rcl_customers: DataFrame) -> DataFrame:
    """Each order row with every customer row of equal customer_id (exact)."""
    orders = rcl_orders.select("order_id", "customer_id", "order_purchase_timestamp",
                               "order_delivered_customer_date")
    customers = rcl_customers.select("customer_id", "customer_unique_id")
    return orders.join(customers, "customer_id").select(
        "order_id", strip_text("customer_unique_id").alias("customer_natural_key"),
        to_day("order_purchase_timestamp").alias("purchase_date"),
        to_day("order_delivered_customer_date").alias("delivered_date"))


def allocate_payment(fact: DataFrame, rcl_payments: DataFrame) -> DataFrame:
    """Spread each order's payment over its items by price plus freight.

    Items weigh price + freight (all equal when an order's weights sum to
    0). All but the order's last item (highest item number) get their share
    rounded half away from zero to cents; the last takes the remainder, so
    the allocations add up exactly to the payment.
    """
    items = fact.select("natural_key", "order_id", "order_item_id", "price", "freight_value")
    joined = items.join(order_payment_totals(rcl_payments), "order_id", "left")
    by_order = Window.partitionBy("order_id")
    weight = (F.col("price") + F.col("freight_value"))
    total = F.sum(weight).over(by_order)
    w = F.when(total == 0, F.lit(1)).otherwise(weight).cast("decimal(11,2)")
    tw = F.when(total == 0, F.count(F.lit(1)).over(by_order)).otherwise(total).cast("decimal(21,2)")
    share = F.round((F.col("order_payment") * w).cast("decimal(24,4)") / tw, 2).cast("decimal(12,2)")
    is_last = F.col("order_item_id") == F.max("order_item_id").over(by_order)
    staged = joined.select("*", share.alias("_share"), is_last.alias("_last"))
    others = F.sum(F.when(~F.col("_last"), F.col("_share")).otherwise(F.lit(0))).over(by_order)
    allocated = F.when(F.col("_last"), F.col("order_payment") - others).otherwise(F.col("_share"))
    return staged.select(
        "natural_key", "order_id", "order_item_id", "price", "freight_value",
        F.col("order_payment").cast("decimal(12,2)").alias("order_payment"),
        allocated.cast("decimal(12,2)").alias("allocated_payment"))


# ------------------------------------------------------------ sales reports


def _sales_measures() -> list[Column]:
    return [
        F.sum("item_count").cast("bigint").alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    ]


def sales_by_region_year(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Items, revenue, freight and orders by customer region and purchase year."""
    cust = dim_customer.select(F.col("surrogate_key").alias("customer_key"), "customer_region")
    dates = dim_date.select(F.col("surrogate_key").alias("purchase_date_key"), "year")
    joined = fact.select("customer_key", "purchase_date_key", "item_count", "price",
                         "freight_value", "order_id") \
        .join(cust, "customer_key").join(dates, "purchase_date_key")
    return joined.groupBy("customer_region", "year").agg(*_sales_measures())


def geo_rollup(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales by region, state and city with state, region and grand subtotals.

    level 0 is (region, state, city), 1 (region, state), 2 region, 3 the
    grand total; columns finer than the level are NULL.
    """
    cust = dim_customer.where(F.col("is_current")).select(
        F.col("surrogate_key").alias("customer_key"),
        "customer_region", "customer_state", "customer_city")
    joined = fact.select("customer_key", "item_count", "price", "freight_value", "order_id") \
        .join(cust, "customer_key")
    rolled = joined.rollup("customer_region", "customer_state", "customer_city").agg(
        F.grouping_id().alias("_gid"), *_sales_measures())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1) \
        .when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "customer_region", "customer_state",
                         "customer_city", "items", "revenue", "freight", "orders")
