"""Reference SQL (DuckDB dialect) keyed by query name, for tests."""

from __future__ import annotations

from starloom.plans import reference_sql as R


def oracle_queries() -> dict[str, str]:
    return {
        "rcl_orders": R.RECONCILED_ORDERS_SQL,
        "rcl_order_items": R.RECONCILED_ORDER_ITEMS_SQL,
        "rcl_order_payments": R.RECONCILED_ORDER_PAYMENTS_SQL,
        "rcl_order_reviews": R.RECONCILED_ORDER_REVIEWS_SQL,
        "rcl_products": R.RECONCILED_PRODUCTS_SQL,
        "rcl_product_category_translation": R.RECONCILED_CATEGORY_TRANSLATION_SQL,
        "rcl_customers": R.RECONCILED_CUSTOMERS_SQL,
        "rcl_sellers": R.RECONCILED_SELLERS_SQL,
        "rcl_geolocation": R.RECONCILED_GEOLOCATION_SQL,
        "primary_payment": R.PRIMARY_PAYMENT_SQL,
        "avg_review_score": R.AVG_REVIEW_SCORE_SQL,
        "observed_dates": R.OBSERVED_DATES_SQL,
        "dim_date": R.DATE_DIMENSION_SQL,
        "dim_payment": R.PAYMENT_DIMENSION_SQL,
        "dim_customer": R.CUSTOMER_DIMENSION_SQL,
        "dim_seller": R.SELLER_DIMENSION_SQL,
        "dq_duplicate_count": R.DUPLICATE_COUNT_SQL,
        "dq_extra_metrics": R.EXTRA_METRICS_SQL,
        "dq_domain_violations": R.DOMAIN_VIOLATIONS_SQL,
        "dq_range_violations": R.RANGE_VIOLATIONS_SQL,
        "orphan_keys": R.ORPHAN_KEYS_SQL,
    }
