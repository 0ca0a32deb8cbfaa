"""Declared rules of the marketplace warehouse: domains, ranges, quality suites.

Each quality suite is data, not code: required columns, business keys,
allowed values and ranges per side of a report, compiled by
``starloom.operators.quality.dq_report`` into one aggregation per side.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.dates import to_day
from starloom.model import PAYMENT_TYPES, STATE_CODES, UNKNOWN_STATE
from starloom.operators.constraints import ColumnRules
from starloom.operators.quality import QualitySuite, SideRules

STATES_OR_UNKNOWN = (*STATE_CODES, UNKNOWN_STATE)

# (table, column, allowed values) audited on the reconciled layer.
DOMAIN_RULES = (
    ("rcl_customers", "customer_state", STATES_OR_UNKNOWN),
    ("rcl_sellers", "seller_state", STATES_OR_UNKNOWN),
    ("rcl_geolocation", "geolocation_state", STATES_OR_UNKNOWN),
    ("rcl_order_payments", "payment_type", PAYMENT_TYPES),
)

# (table, column, min, max) audited on the reconciled layer; None: unbounded.
RANGE_RULES = (
    ("rcl_order_payments", "payment_installments", 0, 100),
    ("rcl_order_payments", "payment_value", 0, None),
    ("rcl_order_items", "price", 0, None),
    ("rcl_order_items", "freight_value", 0, None),
    ("rcl_order_reviews", "review_score", 0, 5),
)


def _negative_delivery_days():
    delivered = to_day("order_delivered_customer_date")
    bought = to_day("order_purchase_timestamp")
    return F.coalesce(delivered < bought, F.lit(False))


# Named business rules over reconciled orders.
EXTRA_ORDER_METRICS = {"negative_delivery_days": _negative_delivery_days}


# ------------------------------------------------------------ quality suites

PLACE = ("region", "city", "state")

DQ_DIM_CUSTOMER = QualitySuite(
    "dq_dim_customer", "dim_customer",
    source=SideRules(required=("customer_unique_id", *(f"customer_{p}" for p in PLACE)),
                     key=("customer_unique_id",)),
    transformed=SideRules(required=("natural_key", *(f"customer_{p}" for p in PLACE)),
                          key=("natural_key",),
                          allowed={"customer_state": STATES_OR_UNKNOWN}),
)

DQ_DIM_SELLER = QualitySuite(
    "dq_dim_seller", "dim_seller",
    source=SideRules(required=("seller_id", *(f"seller_{p}" for p in PLACE)), key=("seller_id",)),
    transformed=SideRules(required=("natural_key", *(f"seller_{p}" for p in PLACE)),
                          key=("natural_key",),
                          allowed={"seller_state": STATES_OR_UNKNOWN}),
)

DQ_DIM_PRODUCT = QualitySuite(
    "dq_dim_product", "dim_product",
    source=SideRules(required=("natural_key",), key=("natural_key",)),
    transformed=SideRules(required=("natural_key",), key=("natural_key",)),
)

DQ_DIM_DATE = QualitySuite(
    "dq_dim_date", "dim_date",
    source=SideRules(required=("full_date",), key=("full_date",)),
    transformed=SideRules(required=("full_date",), key=("full_date",)),
)

_INSTALLMENTS = {"payment_installments": (0, 100)}
DQ_DIM_PAYMENT = QualitySuite(
    "dq_dim_payment", "dim_payment",
    source=SideRules(required=("payment_type", "payment_installments"),
                     key=("payment_type", "payment_installments"), ranges=_INSTALLMENTS),
    transformed=SideRules(required=("payment_type", "payment_installments"),
                          key=("payment_type", "payment_installments"),
                          allowed={"payment_type": PAYMENT_TYPES}, ranges=_INSTALLMENTS),
)

_ITEM_REQUIRED = ("order_id", "order_item_id", "product_natural_key", "customer_natural_key",
                  "seller_natural_key", "purchase_date")
DQ_FACT_SALE_ITEM = QualitySuite(
    "dq_fact_sale_item", "fact_sale_item",
    source=SideRules(required=_ITEM_REQUIRED, key=("order_id", "order_item_id")),
    transformed=SideRules(required=(*_ITEM_REQUIRED, "natural_key"), key=("natural_key",),
                          ranges={"price": (0, None), "freight_value": (0, None),
                                  "item_count": (1, None)}),
)

DQ_FACT_ORDER = QualitySuite(
    "dq_fact_order", "fact_order",
    source=SideRules(required=("order_id", "customer_natural_key", "purchase_date"),
                     key=("order_id",)),
    transformed=SideRules(required=("natural_key", "order_id", "customer_natural_key",
                                    "purchase_date"),
                          key=("natural_key",),
                          allowed={"payment_type": PAYMENT_TYPES},
                          ranges={"payment_value": (0, None), "review_score": (0, 5)}),
    extra={"negative_delivery_days":
           lambda: F.coalesce(F.col("delivery_days") < 0, F.lit(False))},
)

DQ_RCL_ORDERS = QualitySuite(
    "dq_rcl_orders", "rcl_orders",
    source=SideRules(required=("order_id", "customer_id", "order_status"), key=("order_id",)),
    transformed=SideRules(required=("order_id", "customer_id", "order_status"), key=("order_id",)),
)

STAR_SUITES = {
    "dim_date": DQ_DIM_DATE, "dim_customer": DQ_DIM_CUSTOMER, "dim_seller": DQ_DIM_SELLER,
    "dim_product": DQ_DIM_PRODUCT, "dim_payment": DQ_DIM_PAYMENT,
    "fact_sale_item": DQ_FACT_SALE_ITEM,
}


# ------------------------------------------------------------ column rules

_VERSIONED = ("surrogate_key", "natural_key", "valid_from", "is_current")

STAR_COLUMN_RULES = {
    "dim_product": ColumnRules(
        required=("surrogate_key", "natural_key", "category_name_en"),
        max_length={"natural_key": 255, "category_name_en": 255}),
    "dim_date": ColumnRules(
        required=("surrogate_key", "natural_key", "full_date", "day", "month", "quarter", "year",
                  "day_of_week", "week_of_year", "is_weekend")),
    "dim_payment": ColumnRules(
        required=("surrogate_key", "payment_type", "payment_installments"),
        max_length={"payment_type": 100}),
    "dim_customer": ColumnRules(
        required=(*_VERSIONED[:2], "customer_region", "customer_city", "customer_state",
                  *_VERSIONED[2:]),
        max_length={"natural_key": 255, "customer_region": 50, "customer_city": 255,
                    "customer_state": 2}),
    "dim_seller": ColumnRules(
        required=(*_VERSIONED[:2], "seller_region", "seller_city", "seller_state",
                  *_VERSIONED[2:]),
        max_length={"natural_key": 255, "seller_region": 50, "seller_city": 255,
                    "seller_state": 2}),
    "fact_sale_item": ColumnRules(
        required=("surrogate_key", "natural_key", "order_id", "order_item_id", "order_status",
                  "item_count", "price", "freight_value", "product_key", "customer_key",
                  "seller_key", "purchase_date_key"),
        max_length={"natural_key": 255, "order_id": 255, "order_status": 50}),
}

# (table, key columns, current rows only)
STAR_UNIQUE_KEYS = (
    ("dim_product", ("surrogate_key",), False),
    ("dim_product", ("natural_key",), False),
    ("dim_date", ("surrogate_key",), False),
    ("dim_date", ("natural_key",), False),
    ("dim_date", ("full_date",), False),
    ("dim_payment", ("surrogate_key",), False),
    ("dim_payment", ("payment_type", "payment_installments"), False),
    ("dim_customer", ("surrogate_key",), False),
    ("dim_customer", ("natural_key",), True),
    ("dim_seller", ("surrogate_key",), False),
    ("dim_seller", ("natural_key",), True),
    ("fact_sale_item", ("surrogate_key",), False),
    ("fact_sale_item", ("natural_key",), False),
)

LOAD_STATUSES = ("CREATED", "RUNNING", "FAILED", "COMPLETED")

