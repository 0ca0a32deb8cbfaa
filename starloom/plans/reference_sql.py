"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes one query's rows from the raw staged tables,
registered as views under their own names (NULL markers still text). The
tests run the Spark job and the SQL and compare the results as multisets.
The SQL is written independently of the DataFrame code: it shares only the
declared value lists (markers, white space, accent folds, regions).
"""

from __future__ import annotations

from starloom.functions.text import FOLD_MULTI, FOLD_SINGLE, WHITESPACE_CHARS
from starloom.model import NULL_TOKENS, PAYMENT_TYPES, REGION_STATES, STATE_CODES

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = "'" + WHITESPACE_CHARS.replace("'", "''") + "'"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}%s)?"
_FRACTION = r"(\.[0-9]{1,9})?"


def nt(c: str) -> str:
    """The field with NULL markers as NULL."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def tr(x: str) -> str:
    return f"trim({x}, {_WS})"


def num(c: str) -> str:
    t = tr(nt(c))
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN CAST({t} AS DECIMAL(38,18)) END)"


def ts(c: str, fraction: str = "") -> str:
    t = tr(nt(c))
    return f"(CASE WHEN regexp_full_match({t}, '{_TS % fraction}') THEN try_cast({t} AS TIMESTAMP) END)"


def label(c: str, default: str, case: str) -> str:
    return f"{case}({tr(f'coalesce({nt(c)}, {chr(39)}{default}{chr(39)})')})"


def fold(x: str) -> str:
    for ch, a in FOLD_MULTI.items():
        x = f"replace({x}, '{ch}', '{a.replace(chr(39), chr(39) * 2)}')"
    return f"translate({x}, '{''.join(FOLD_SINGLE)}', '{''.join(FOLD_SINGLE.values())}')"


def state(c: str) -> str:
    s = label(c, "XX", "upper")
    return f"(CASE WHEN regexp_full_match({s}, '[A-Z]{{2}}') THEN {s} ELSE 'XX' END)"


def region(s: str) -> str:
    cases = " ".join(f"WHEN {s} IN ({', '.join(repr(x) for x in states)}) THEN '{r}'"
                     for r, states in REGION_STATES.items())
    return f"(CASE {cases} ELSE 'unknown' END)"


def payment_type(c: str) -> str:
    p = label(c, "not_defined", "lower")
    allowed = ", ".join(f"'{t}'" for t in PAYMENT_TYPES)
    return f"(CASE WHEN {p} = 'boleto' THEN 'ticket' WHEN {p} IN ({allowed}) THEN {p} ELSE 'not_defined' END)"


def uuid_of(*parts: str) -> str:
    """The surrogate key layout: md5 of the table and length-prefixed parts."""
    pieces = [parts[0]] + [
        f"coalesce(CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR) || ':' || CAST({p} AS VARCHAR), '~')"
        for p in parts[1:]]
    h = f"md5({(' || ' + chr(39) + '|' + chr(39) + ' || ').join(pieces)})"
    return (f"(substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
            f"substr({h},17,4) || '-' || substr({h},21,12))")


RECONCILED_ORDERS_SQL = f"""
SELECT DISTINCT {tr(nt('order_id'))} AS order_id, {tr(nt('customer_id'))} AS customer_id,
  {label('order_status', 'unknown', 'lower')} AS order_status,
  {ts('order_purchase_timestamp', _FRACTION)} AS order_purchase_timestamp,
  {ts('order_approved_at', _FRACTION)} AS order_approved_at,
  {ts('order_delivered_carrier_date', _FRACTION)} AS order_delivered_carrier_date,
  {ts('order_delivered_customer_date', _FRACTION)} AS order_delivered_customer_date,
  {ts('order_estimated_delivery_date', _FRACTION)} AS order_estimated_delivery_date
FROM stg_orders"""

RECONCILED_ORDER_ITEMS_SQL = f"""
SELECT order_id, CAST(round(order_item_id, 0) AS INTEGER) AS order_item_id, product_id, seller_id,
  shipping_limit_date, CAST(round(price, 2) AS DECIMAL(10,2)) AS price,
  CAST(round(freight_value, 2) AS DECIMAL(10,2)) AS freight_value
FROM (SELECT DISTINCT {tr(nt('order_id'))} AS order_id, {num('order_item_id')} AS order_item_id,
  {tr(nt('product_id'))} AS product_id, {tr(nt('seller_id'))} AS seller_id,
  {ts('shipping_limit_date')} AS shipping_limit_date, {num('price')} AS price,
  {num('freight_value')} AS freight_value FROM stg_order_items)"""

RECONCILED_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, CAST(round(payment_sequential, 0) AS INTEGER) AS payment_sequential, payment_type,
  CAST(round(payment_installments, 0) AS INTEGER) AS payment_installments,
  CAST(round(payment_value, 2) AS DECIMAL(10,2)) AS payment_value
FROM (SELECT DISTINCT {tr(nt('order_id'))} AS order_id, {num('payment_sequential')} AS payment_sequential,
  {payment_type('payment_type')} AS payment_type, {num('payment_installments')} AS payment_installments,
  {num('payment_value')} AS payment_value FROM stg_order_payments)"""

RECONCILED_ORDER_REVIEWS_SQL = f"""
SELECT DISTINCT {tr(nt('review_id'))} AS review_id, {tr(nt('order_id'))} AS order_id,
  CAST(round({num('review_score')}, 0) AS INTEGER) AS review_score,
  coalesce(CAST(round({num('review_score')}, 0) AS INTEGER) BETWEEN 1 AND 5, false) AS review_score_valid_flag,
  {tr(f"coalesce({nt('review_comment_title')}, '')")} AS review_comment_title,
  {tr(f"coalesce({nt('review_comment_message')}, '')")} AS review_comment_message,
  {ts('review_creation_date')} AS review_creation_date,
  {ts('review_answer_timestamp')} AS review_answer_timestamp
FROM stg_order_reviews"""

_P_INTS = ("product_name_length", "product_description_length", "product_photos_qty")
_P_DECS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")

RECONCILED_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name,
  {', '.join(f'CAST(round({c}, 0) AS INTEGER) AS {c}' for c in _P_INTS)},
  {', '.join(f'CAST(round({c}, 2) AS DECIMAL(10,2)) AS {c}' for c in _P_DECS)}
FROM (SELECT DISTINCT {tr(nt('product_id'))} AS product_id,
  {label('product_category_name', 'unknown', 'lower')} AS product_category_name,
  {num('product_name_length')} AS product_name_length,
  {num('product_description_lenght')} AS product_description_length,
  {num('product_photos_qty')} AS product_photos_qty,
  {', '.join(f'{num(c)} AS {c}' for c in _P_DECS)} FROM stg_products)"""

RECONCILED_CATEGORY_TRANSLATION_SQL = f"""
SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
FROM (SELECT {label('product_category_name', 'unknown', 'lower')} AS product_category_name,
  {label('product_category_name_english', 'unknown', 'lower')} AS product_category_name_english
  FROM stg_category_translation)
GROUP BY product_category_name"""


def _place_sql(prefix: str, ids: str, table: str, with_region: bool = True) -> str:
    st = state(f"{prefix}_state")
    extra = f", {region(st)} AS {prefix}_region, {st} <> 'XX' AS state_valid_flag" if with_region else ""
    return f"""
SELECT DISTINCT {ids}, {fold(label(f'{prefix}_city', 'unknown', 'lower'))} AS {prefix}_city,
  {st} AS {prefix}_state{extra}
FROM {table}"""


RECONCILED_CUSTOMERS_SQL = _place_sql(
    "customer", f"{nt('customer_id')} AS customer_id, {nt('customer_unique_id')} AS customer_unique_id, "
    f"{nt('customer_zip_code_prefix')} AS customer_zip_code_prefix", "stg_customers")

RECONCILED_SELLERS_SQL = _place_sql(
    "seller", f"{nt('seller_id')} AS seller_id, {nt('seller_zip_code_prefix')} AS seller_zip_code_prefix",
    "stg_sellers")

RECONCILED_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, CAST(round(lat, 8) AS DECIMAL(12,8)) AS geolocation_lat,
  CAST(round(lng, 8) AS DECIMAL(12,8)) AS geolocation_lng, geolocation_city, geolocation_state
FROM (SELECT DISTINCT {nt('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
  {num('geolocation_lat')} AS lat, {num('geolocation_lng')} AS lng,
  {fold(label('geolocation_city', 'unknown', 'lower'))} AS geolocation_city,
  {state('geolocation_state')} AS geolocation_state FROM stg_geolocation)"""

PRIMARY_PAYMENT_SQL = f"""
WITH p AS ({RECONCILED_ORDER_PAYMENTS_SQL})
SELECT order_id, payment_type, payment_installments FROM p WHERE payment_sequential = 1"""

AVG_REVIEW_SCORE_SQL = f"""
WITH r AS ({RECONCILED_ORDER_REVIEWS_SQL})
SELECT order_id, CAST(round(avg(CAST(review_score AS DECIMAL(20,10))), 1) AS DECIMAL(3,1)) AS review_score
FROM r GROUP BY order_id"""

OBSERVED_DATES_SQL = f"""
WITH o AS ({RECONCILED_ORDERS_SQL}), i AS ({RECONCILED_ORDER_ITEMS_SQL})
SELECT DISTINCT full_date FROM (
  SELECT CAST(order_purchase_timestamp AS DATE) AS full_date FROM o
  UNION ALL SELECT CAST(order_delivered_customer_date AS DATE) FROM o
  UNION ALL SELECT CAST(order_estimated_delivery_date AS DATE) FROM o
  UNION ALL SELECT CAST(shipping_limit_date AS DATE) FROM i)"""

DATE_DIMENSION_SQL = f"""
WITH d AS ({OBSERVED_DATES_SQL})
SELECT {uuid_of("'dim_date'", 'full_date')} AS surrogate_key,
  CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS natural_key, full_date,
  CAST(day(full_date) AS SMALLINT) AS day, CAST(month(full_date) AS SMALLINT) AS month,
  CAST(quarter(full_date) AS SMALLINT) AS quarter, CAST(year(full_date) AS SMALLINT) AS year,
  CAST(isodow(full_date) AS SMALLINT) AS day_of_week, CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
  isodow(full_date) IN (6, 7) AS is_weekend
FROM d WHERE full_date IS NOT NULL"""

PAYMENT_DIMENSION_SQL = f"""
WITH p AS ({RECONCILED_ORDER_PAYMENTS_SQL}),
pairs AS (SELECT DISTINCT payment_type,
  CAST(CASE WHEN payment_installments IS NULL OR payment_installments < 0 THEN 0
       ELSE payment_installments END AS SMALLINT) AS payment_installments FROM p)
SELECT {uuid_of("'dim_payment'", 'payment_type', 'payment_installments')} AS surrogate_key,
  payment_type, payment_installments FROM pairs"""


def _member_sql(rcl_sql: str, table: str, key: str, prefix: str, load_date: str) -> str:
    return f"""
WITH r AS ({rcl_sql}),
m AS (SELECT {tr(key)} AS natural_key,
  {tr(f"coalesce({prefix}_region, 'unknown')")} AS {prefix}_region,
  {tr(f"coalesce({prefix}_city, 'unknown')")} AS {prefix}_city,
  upper({tr(f"coalesce({prefix}_state, 'XX')")}) AS {prefix}_state
  FROM r WHERE {tr(key)} IS NOT NULL AND {tr(key)} <> ''),
k AS (SELECT natural_key, min(({prefix}_region, {prefix}_city, {prefix}_state)) AS w FROM m GROUP BY natural_key)
SELECT {uuid_of(f"'{table}'", 'natural_key', f"DATE '{load_date}'")} AS surrogate_key, natural_key,
  w[1] AS {prefix}_region, w[2] AS {prefix}_city, w[3] AS {prefix}_state,
  DATE '{load_date}' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM k"""


CUSTOMER_DIMENSION_SQL = _member_sql(RECONCILED_CUSTOMERS_SQL, "dim_customer", "customer_unique_id",
                                     "customer", "2026-01-01")
SELLER_DIMENSION_SQL = _member_sql(RECONCILED_SELLERS_SQL, "dim_seller", "seller_id", "seller",
                                   "2026-01-01")

_KEYS = {
    "stg_customers": ["customer_id"], "stg_sellers": ["seller_id"], "stg_orders": ["order_id"],
    "stg_order_items": ["order_id", "order_item_id"],
    "stg_order_payments": ["order_id", "payment_sequential"], "stg_order_reviews": ["review_id"],
    "stg_products": ["product_id"], "stg_category_translation": ["product_category_name"],
    "stg_geolocation": [], "stg_customers_next": ["customer_id"],
}

DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    + (f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT "
       f"{', '.join(nt(k) for k in keys)} FROM {t}))" if keys else "0")
    + f" AS key_duplicates, (SELECT count(*) FROM {t}) - "
      f"(SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT COLUMNS(*) FROM {t}))) AS exact_duplicates"
    for t, keys in _KEYS.items())

EXTRA_METRICS_SQL = f"""
WITH o AS ({RECONCILED_ORDERS_SQL})
SELECT 'negative_delivery_days' AS metric,
  count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) < CAST(order_purchase_timestamp AS DATE))
  AS value FROM o"""

_STATES = ", ".join(f"'{s}'" for s in (*STATE_CODES, "XX"))
_PAYS = ", ".join(f"'{p}'" for p in PAYMENT_TYPES)

DOMAIN_VIOLATIONS_SQL = f"""
SELECT 'rcl_customers' AS table_name, 'customer_state' AS column_name,
  count(*) FILTER (WHERE customer_state NOT IN ({_STATES})) AS violations FROM ({RECONCILED_CUSTOMERS_SQL})
UNION ALL SELECT 'rcl_sellers', 'seller_state',
  count(*) FILTER (WHERE seller_state NOT IN ({_STATES})) FROM ({RECONCILED_SELLERS_SQL})
UNION ALL SELECT 'rcl_geolocation', 'geolocation_state',
  count(*) FILTER (WHERE geolocation_state NOT IN ({_STATES})) FROM ({RECONCILED_GEOLOCATION_SQL})
UNION ALL SELECT 'rcl_order_payments', 'payment_type',
  count(*) FILTER (WHERE payment_type NOT IN ({_PAYS})) FROM ({RECONCILED_ORDER_PAYMENTS_SQL})"""

RANGE_VIOLATIONS_SQL = f"""
SELECT 'rcl_order_payments' AS table_name, 'payment_installments' AS column_name,
  CAST(0 AS DECIMAL(10,2)) AS min_value, CAST(100 AS DECIMAL(10,2)) AS max_value,
  count(*) FILTER (WHERE payment_installments < 0 OR payment_installments > 100) AS violations
  FROM ({RECONCILED_ORDER_PAYMENTS_SQL})
UNION ALL SELECT 'rcl_order_payments', 'payment_value', 0, NULL,
  count(*) FILTER (WHERE payment_value < 0) FROM ({RECONCILED_ORDER_PAYMENTS_SQL})
UNION ALL SELECT 'rcl_order_items', 'price', 0, NULL,
  count(*) FILTER (WHERE price < 0) FROM ({RECONCILED_ORDER_ITEMS_SQL})
UNION ALL SELECT 'rcl_order_items', 'freight_value', 0, NULL,
  count(*) FILTER (WHERE freight_value < 0) FROM ({RECONCILED_ORDER_ITEMS_SQL})
UNION ALL SELECT 'rcl_order_reviews', 'review_score', 0, 5,
  count(*) FILTER (WHERE review_score < 0 OR review_score > 5) FROM ({RECONCILED_ORDER_REVIEWS_SQL})"""

_RELATIONS = (
    ("rcl_order_items", "order_id", "rcl_orders", "order_id"),
    ("rcl_order_items", "product_id", "rcl_products", "product_id"),
    ("rcl_order_items", "seller_id", "rcl_sellers", "seller_id"),
    ("rcl_orders", "customer_id", "rcl_customers", "customer_id"),
    ("rcl_order_payments", "order_id", "rcl_orders", "order_id"),
    ("rcl_order_reviews", "order_id", "rcl_orders", "order_id"),
    ("rcl_products", "product_category_name", "rcl_product_category_translation", "product_category_name"),
)
_RCL = {
    "rcl_orders": RECONCILED_ORDERS_SQL, "rcl_order_items": RECONCILED_ORDER_ITEMS_SQL,
    "rcl_products": RECONCILED_PRODUCTS_SQL, "rcl_sellers": RECONCILED_SELLERS_SQL,
    "rcl_customers": RECONCILED_CUSTOMERS_SQL, "rcl_order_payments": RECONCILED_ORDER_PAYMENTS_SQL,
    "rcl_order_reviews": RECONCILED_ORDER_REVIEWS_SQL,
    "rcl_product_category_translation": RECONCILED_CATEGORY_TRANSLATION_SQL,
}

ORPHAN_KEYS_SQL = "WITH " + ", ".join(f"{n} AS ({s})" for n, s in _RCL.items()) + " " + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column, "
        f"count(*) AS orphans, count(DISTINCT {c}.{cc}) AS distinct_orphan_values FROM {c} "
        f"WHERE {c}.{cc} IS NOT NULL AND {c}.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        for c, cc, p, pc in _RELATIONS)
