"""The marketplace model: sources, value sets and reconciled schemas.

The operators elsewhere take column names and mappings as arguments; this
module is the one configuration of them that describes the marketplace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Missing-value markers of the CSV extracts. A field exactly equal to one of
# these (the empty field included) is NULL; a padded marker is ordinary text.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Brazilian state codes grouped by region.
REGION_STATES = {
    "norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "centro_oeste": ("DF", "GO", "MS", "MT"),
    "sudeste": ("ES", "MG", "RJ", "SP"),
    "sul": ("PR", "RS", "SC"),
}
STATE_REGION = {s: r for r, states in REGION_STATES.items() for s in states}
STATE_CODES = tuple(sorted(STATE_REGION))
UNKNOWN_STATE = "XX"
UNKNOWN = "unknown"

# Allowed payment types after normalisation; the input 'boleto' means 'ticket'.
PAYMENT_TYPES = ("credit_card", "debit_card", "voucher", "ticket", "not_defined")
PAYMENT_ALIASES = {"boleto": "ticket"}
UNDEFINED_PAYMENT = "not_defined"


@dataclass(frozen=True)
class Source:
    """One raw extract: its entity name, staging table and header columns."""

    entity: str
    staging_table: str
    columns: tuple[str, ...]
    multiline: bool = False

    @property
    def reconciled_table(self) -> str:
        return f"rcl_{self.entity}"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


SOURCES: dict[str, Source] = {s.entity: s for s in (
    Source("customers", "stg_customers", (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")),
    Source("sellers", "stg_sellers", (
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    Source("orders", "stg_orders", (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    Source("order_items", "stg_order_items", (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value")),
    Source("order_payments", "stg_order_payments", (
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value")),
    Source("order_reviews", "stg_order_reviews", (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp"), multiline=True),
    Source("products", "stg_products", (
        "product_id", "product_category_name", "product_name_length",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")),
    Source("product_category_translation", "stg_category_translation", (
        "product_category_name", "product_category_name_english")),
    Source("geolocation", "stg_geolocation", (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state")),
)}

# A later extract of the customer file, used for dimension merges.
CUSTOMERS_NEXT = Source("customers_next", "stg_customers_next",
                        SOURCES["customers"].columns)

# Every staging table with its business key (empty: no key).
STAGING_KEYS: dict[str, tuple[str, ...]] = {
    "stg_customers": ("customer_id",),
    "stg_sellers": ("seller_id",),
    "stg_orders": ("order_id",),
    "stg_order_items": ("order_id", "order_item_id"),
    "stg_order_payments": ("order_id", "payment_sequential"),
    "stg_order_reviews": ("review_id",),
    "stg_products": ("product_id",),
    "stg_category_translation": ("product_category_name",),
    "stg_geolocation": (),
    "stg_customers_next": ("customer_id",),
}

ALL_STAGING = tuple(STAGING_KEYS)

STAR_TABLES = ("dim_date", "dim_customer", "dim_seller", "dim_product",
               "dim_payment", "fact_sale_item")
