"""Star-schema dimensions: date, customer, seller, product, payment.

Every dimension row gets a deterministic surrogate key hashed from the table
name and business key (plus ``valid_from`` for versioned members), so two
builds of the same input give identical tables. Keep-one-per-key choices use
a total order, so the winner never depends on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import normalize_payment_type
from starloom.functions.dates import calendar_columns, to_day
from starloom.functions.keys import surrogate_key
from starloom.functions.numbers import clamp_count, exact_int
from starloom.functions.text import blank_to_default, normalize_label, strip_text
from starloom.model import UNKNOWN, UNKNOWN_STATE
from starloom.operators.dedup import keep_first



def observed_dates(rcl_orders: DataFrame, rcl_order_items: DataFrame) -> DataFrame:
    """Distinct dates of the four role timestamps, ascending, NULL last.

    Purchase, delivered-to-customer and estimated-delivery come from orders
    (one scan, unpivoted with ``explode``), shipping limit from items.
    Approval and carrier timestamps do not count. NULL appears once when
    any role date is NULL.
    """
    from_orders = rcl_orders.select(F.explode(F.array(
        to_day("order_purchase_timestamp"),
        to_day("order_delivered_customer_date"),
        to_day("order_estimated_delivery_date"))).alias("full_date"))
    from_items = rcl_order_items.select(to_day("shipping_limit_date").alias("full_date"))
    return from_orders.unionByName(from_items).distinct() \
        .orderBy(F.col("full_date").asc_nulls_last())


def dim_date(dates: DataFrame) -> DataFrame:
    """One row per observed non-NULL date with calendar attributes; no gaps filled."""
    days = dates.where(F.col("full_date").isNotNull()).select("full_date").distinct()
    return days.select(
        surrogate_key("dim_date", F.col("full_date")).alias("surrogate_key"),
        *calendar_columns(F.col("full_date")))


def _versioned_member(rcl: DataFrame, table: str, key_col: str, prefix: str,
                      load_date: dt.date) -> DataFrame:
    """A versioned dimension with one current row per trimmed business key.

    Rows with a NULL or blank key are dropped. Region and city are
    defaulted and trimmed, state defaulted, trimmed and upper-cased; the
    smallest (region, city, state) wins for each key.
    """
    key = strip_text(key_col)
    rows = rcl.where(key.isNotNull() & (key != "")).select(
        key.alias("natural_key"),
        normalize_label(f"{prefix}_region", UNKNOWN, "keep").alias(f"{prefix}_region"),
        normalize_label(f"{prefix}_city", UNKNOWN, "keep").alias(f"{prefix}_city"),
        normalize_label(f"{prefix}_state", UNKNOWN_STATE, "upper").alias(f"{prefix}_state"))
    members = keep_first(rows, ["natural_key"],
                         [f"{prefix}_region", f"{prefix}_city", f"{prefix}_state"])
    return stamp_versions(members, table, load_date)


def stamp_versions(members: DataFrame, table: str, load_date: dt.date) -> DataFrame:
    """Add validity columns (current from ``load_date``) and surrogate keys."""
    attrs = [c for c in members.columns if c != "natural_key"]
    valid_from = F.lit(load_date).cast("date")
    return members.select(
        surrogate_key(table, F.col("natural_key"), valid_from).alias("surrogate_key"),
        "natural_key", *attrs,
        valid_from.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def dim_customer(rcl_customers: DataFrame, load_date: dt.date) -> DataFrame:
    """Customer dimension keyed by the person (trimmed customer_unique_id)."""
    return _versioned_member(rcl_customers, "dim_customer", "customer_unique_id",
                             "customer", load_date)


def dim_seller(rcl_sellers: DataFrame, load_date: dt.date) -> DataFrame:
    """Seller dimension keyed by the trimmed seller_id."""
    return _versioned_member(rcl_sellers, "dim_seller", "seller_id", "seller", load_date)


PRODUCT_SIZES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def product_rows(rcl_products: DataFrame, rcl_translation: DataFrame) -> DataFrame:
    """Products with their English category, before one row per product is kept.

    The category matches the dictionary exactly ('unknown' matches a
    dictionary row named 'unknown'); a miss or a blank name gives 'unknown'.
    The dictionary is unique per name, so the join never adds rows. It is a
    few dozen rows, so adaptive execution broadcasts it once its measured
    size is known, with a shuffle join as the fallback.
    """
    dictionary = rcl_translation.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_en"))
    joined = rcl_products.join(dictionary, rcl_products["product_category_name"] == dictionary["_cat"], "left")
    return joined.select(
        strip_text("product_id").alias("natural_key"),
        blank_to_default("_en", UNKNOWN).alias("category_name_en"),
        *[F.col(c) for c in PRODUCT_SIZES])


def dim_product(rcl_products: DataFrame, rcl_translation: DataFrame) -> DataFrame:
    """Product dimension: English category and integer weight and sizes.

    A weight or size with a nonzero fraction fails the job.
    """
    rows = product_rows(rcl_products, rcl_translation)
    rows = rows.where(F.col("natural_key").isNotNull() & (F.col("natural_key") != "")).select(
        "natural_key", "category_name_en", *[exact_int(c, c).alias(c) for c in PRODUCT_SIZES])
    one = keep_first(rows, ["natural_key"], ["category_name_en", *PRODUCT_SIZES])
    return one.select(surrogate_key("dim_product", F.col("natural_key")).alias("surrogate_key"),
                      "natural_key", "category_name_en", *PRODUCT_SIZES)


def payment_pairs(rcl_payments: DataFrame) -> DataFrame:
    """(payment_type, payment_installments) of every payment, normalised and clamped."""
    return rcl_payments.select(
        normalize_payment_type("payment_type").alias("payment_type"),
        clamp_count("payment_installments", 0).cast("smallint").alias("payment_installments"))


def dim_payment(rcl_payments: DataFrame) -> DataFrame:
    """Every distinct normalised type and clamped installment pair, all sequences."""
    pairs = payment_pairs(rcl_payments).distinct()
    return pairs.select(
        surrogate_key("dim_payment", F.col("payment_type"), F.col("payment_installments"))
        .alias("surrogate_key"),
        "payment_type", "payment_installments")


def dim_rows(dim: DataFrame) -> DataFrame:
    """A dimension as built, before surrogate keys and validity columns."""
    drop = {"surrogate_key", "valid_from", "valid_to", "is_current"}
    return dim.select(*[c for c in dim.columns if c not in drop])
