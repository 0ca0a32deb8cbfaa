"""Reconciled layer: nine cleaners from all-text staging rows to typed tables.

Each cleaner is one projection of Column expressions followed by one
deduplication, so a table costs one scan and one shuffle. Rules shared by
all cleaners:

* NULL markers were already turned into NULL when the staging table was read.
* Ids are trimmed of all Unicode white space (customer and seller ids are
  kept as they are); a NULL id fails the job at the row that carries it.
* Numbers and timestamps parse leniently row by row: junk gives NULL, a
  value outside the stored type fails the job (ANSI cast).
* Where rows are compared "before rounding", the exact copies are removed on
  the wide parsed values and only then narrowed to the stored type.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import clean_state, map_region, normalize_payment_type
from starloom.functions.dates import parse_timestamp
from starloom.functions.numbers import narrow, parse_number
from starloom.functions.text import clean_city, normalize_label, strip_text
from starloom.model import SOURCES, UNDEFINED_PAYMENT, UNKNOWN, UNKNOWN_STATE
from starloom.operators.dedup import dedup_exact, keep_first


class MissingColumnsError(ValueError):
    """A source lacks required columns; the message lists all of them."""


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what}: missing required columns {missing}")


def require_rows(df: DataFrame, what: str) -> None:
    """Fail on empty input (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"{what}: empty input")


def not_null_id(c: str | Column, what: str, name: str) -> Column:
    """Pass the id through; a NULL fails the job with a message naming it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.raise_error(F.lit(f"{what}: NULL {name}"))).otherwise(c)


def _ids(names: Sequence[str], what: str, trim: bool = True) -> list[Column]:
    return [not_null_id(strip_text(n) if trim else F.col(n), what, n).alias(n) for n in names]


def _place(prefix: str) -> list[Column]:
    city = clean_city(f"{prefix}_city")
    state = clean_state(f"{prefix}_state")
    return [city.alias(f"{prefix}_city"), state.alias(f"{prefix}_state")]


def rcl_customers(stg: DataFrame) -> DataFrame:
    """Customers: cities defaulted, trimmed, lower-cased and folded to ASCII;
    states defaulted to XX, upper-cased and shape-checked; region derived."""
    what = "rcl_customers"
    out = stg.select(
        not_null_id(F.col("customer_id"), what, "customer_id").alias("customer_id"),
        not_null_id(F.col("customer_unique_id"), what, "customer_unique_id").alias("customer_unique_id"),
        "customer_zip_code_prefix", *_place("customer"))
    out = out.select("*", map_region("customer_state").alias("customer_region"),
                     (F.col("customer_state") != UNKNOWN_STATE).alias("state_valid_flag"))
    return dedup_exact(out)


def rcl_sellers(stg: DataFrame) -> DataFrame:
    """Sellers, cleaned exactly as customers are."""
    what = "rcl_sellers"
    out = stg.select(
        not_null_id(F.col("seller_id"), what, "seller_id").alias("seller_id"),
        "seller_zip_code_prefix", *_place("seller"))
    out = out.select("*", map_region("seller_state").alias("seller_region"),
                     (F.col("seller_state") != UNKNOWN_STATE).alias("state_valid_flag"))
    return dedup_exact(out)


ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date")


def order_columns(stg: DataFrame) -> DataFrame:
    """Orders, row by row: trimmed ids, status defaulted and lower-cased, five timestamps."""
    return stg.select(
        *_ids(["order_id", "customer_id"], "rcl_orders"),
        normalize_label("order_status", UNKNOWN, "lower").alias("order_status"),
        *[parse_timestamp(c, fractions=True).alias(c) for c in ORDER_TIMESTAMPS])


def rcl_orders(stg: DataFrame) -> DataFrame:
    """Cleaned orders without exact copies."""
    return dedup_exact(order_columns(stg))


def rcl_order_items(stg: DataFrame) -> DataFrame:
    """Items: three trimmed ids, item number, money and shipping limit."""
    wide = stg.select(
        *_ids(["order_id"], "rcl_order_items"),
        parse_number("order_item_id").alias("order_item_id"),
        *_ids(["product_id", "seller_id"], "rcl_order_items"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_number("price").alias("price"),
        parse_number("freight_value").alias("freight_value"))
    return dedup_exact(wide).select(
        "order_id", narrow("order_item_id", "int").alias("order_item_id"),
        "product_id", "seller_id", "shipping_limit_date",
        narrow("price", "decimal(10,2)").alias("price"),
        narrow("freight_value", "decimal(10,2)").alias("freight_value"))


def rcl_order_payments(stg: DataFrame) -> DataFrame:
    """Payments: trimmed order id, normalised type, parsed numbers (no clamping)."""
    wide = stg.select(
        *_ids(["order_id"], "rcl_order_payments"),
        parse_number("payment_sequential").alias("payment_sequential"),
        normalize_payment_type("payment_type").alias("payment_type"),
        parse_number("payment_installments").alias("payment_installments"),
        parse_number("payment_value").alias("payment_value"))
    return dedup_exact(wide).select(
        "order_id", narrow("payment_sequential", "int").alias("payment_sequential"),
        "payment_type", narrow("payment_installments", "int").alias("payment_installments"),
        narrow("payment_value", "decimal(10,2)").alias("payment_value"))


def score_in_range(c: str | Column, lo: int = 1, hi: int = 5) -> Column:
    """True for a score from ``lo`` to ``hi``; false otherwise, NULL included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.between(lo, hi), F.lit(False))


def rcl_order_reviews(stg: DataFrame) -> DataFrame:
    """Reviews: trimmed ids, integer score with a validity flag, texts
    defaulted to '' and trimmed, two timestamps."""
    score = narrow(parse_number("review_score"), "int")
    out = stg.select(
        *_ids(["review_id", "order_id"], "rcl_order_reviews"),
        score.alias("review_score"),
        score_in_range(score).alias("review_score_valid_flag"),
        strip_text("review_comment_title", "").alias("review_comment_title"),
        strip_text("review_comment_message", "").alias("review_comment_message"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"))
    return dedup_exact(out)


PRODUCT_COUNTS = ("product_name_length", "product_description_length", "product_photos_qty")
PRODUCT_SIZES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def rcl_products(stg: DataFrame) -> DataFrame:
    """Products: the misspelt description column renamed, trimmed id,
    category defaulted and lower-cased (accents kept), seven numbers."""
    src = stg.withColumnRenamed("product_description_lenght", "product_description_length")
    wide = src.select(
        *_ids(["product_id"], "rcl_products"),
        normalize_label("product_category_name", UNKNOWN, "lower").alias("product_category_name"),
        *[parse_number(c).alias(c) for c in PRODUCT_COUNTS + PRODUCT_SIZES])
    return dedup_exact(wide).select(
        "product_id", "product_category_name",
        *[narrow(c, "int").alias(c) for c in PRODUCT_COUNTS],
        *[narrow(c, "decimal(10,2)").alias(c) for c in PRODUCT_SIZES])


def rcl_product_category_translation(stg: DataFrame) -> DataFrame:
    """Category dictionary: both names defaulted, trimmed and lower-cased;
    one row per Portuguese name, the smallest English name winning."""
    out = stg.select(
        normalize_label("product_category_name", UNKNOWN, "lower").alias("product_category_name"),
        normalize_label("product_category_name_english", UNKNOWN, "lower")
        .alias("product_category_name_english"))
    return keep_first(out, ["product_category_name"], ["product_category_name_english"])


def rcl_geolocation(stg: DataFrame) -> DataFrame:
    """Geolocation points: cities and states as for customers, coordinates
    parsed without bounds; exact copies removed before narrowing."""
    wide = stg.select(
        "geolocation_zip_code_prefix",
        parse_number("geolocation_lat").alias("geolocation_lat"),
        parse_number("geolocation_lng").alias("geolocation_lng"),
        *_place("geolocation"))
    return dedup_exact(wide).select(
        "geolocation_zip_code_prefix",
        narrow("geolocation_lat", "decimal(12,8)").alias("geolocation_lat"),
        narrow("geolocation_lng", "decimal(12,8)").alias("geolocation_lng"),
        "geolocation_city", "geolocation_state")


# --------------------------------------------------------------- registry


@dataclass(frozen=True)
class Cleaner:
    """A reconcile job: its builder and what its counters watch.

    ``defaults`` maps a column to the value a NULL receives. ``checks`` maps
    an output column to (input column, cleaned text, cleaned result,
    sentinel): a non-NULL input is invalid when the result is the sentinel
    (None: NULL) although its cleaned text was not already that value.
    """

    entity: str
    build: Callable[[DataFrame], DataFrame]
    defaults: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, tuple[str, Callable[[], Column], Callable[[], Column], str | None]] = \
        field(default_factory=dict)

    @property
    def source(self):
        return SOURCES[self.entity]

    @property
    def table(self) -> str:
        return self.source.reconciled_table

    def run(self, stg: DataFrame, check_rows: bool = True) -> DataFrame:
        """Validate the input's columns and rows, then build.

        ``check_rows=False`` skips the emptiness probe when the caller has
        already made it on the cheaper, unshuffled scan.
        """
        require_columns(stg, self.source.columns, self.table)
        if check_rows:
            require_rows(stg, self.table)
        return self.build(stg)


def _state_check(c: str):
    return (c, lambda: F.upper(strip_text(c)), lambda: clean_state(c), UNKNOWN_STATE)


def _parse_check(c: str, parse: Callable[[str], Column] = parse_number):
    return (c, lambda: strip_text(c), lambda: parse(c), None)


CLEANERS: dict[str, Cleaner] = {c.entity: c for c in (
    Cleaner("customers", rcl_customers,
            {"customer_city": UNKNOWN, "customer_state": UNKNOWN_STATE},
            {"customer_state": _state_check("customer_state")}),
    Cleaner("sellers", rcl_sellers,
            {"seller_city": UNKNOWN, "seller_state": UNKNOWN_STATE},
            {"seller_state": _state_check("seller_state")}),
    Cleaner("orders", rcl_orders, {"order_status": UNKNOWN},
            {c: _parse_check(c, partial(parse_timestamp, fractions=True)) for c in ORDER_TIMESTAMPS}),
    Cleaner("order_items", rcl_order_items, {}, {
        "order_item_id": _parse_check("order_item_id"),
        "shipping_limit_date": _parse_check("shipping_limit_date", parse_timestamp),
        "price": _parse_check("price"),
        "freight_value": _parse_check("freight_value")}),
    Cleaner("order_payments", rcl_order_payments, {"payment_type": UNDEFINED_PAYMENT}, {
        "payment_sequential": _parse_check("payment_sequential"),
        "payment_type": ("payment_type", lambda: F.lower(strip_text("payment_type")),
                         lambda: normalize_payment_type("payment_type"), UNDEFINED_PAYMENT),
        "payment_installments": _parse_check("payment_installments"),
        "payment_value": _parse_check("payment_value")}),
    Cleaner("order_reviews", rcl_order_reviews,
            {"review_comment_title": "", "review_comment_message": ""}, {
                "review_score": _parse_check("review_score"),
                "review_creation_date": _parse_check("review_creation_date", parse_timestamp),
                "review_answer_timestamp": _parse_check("review_answer_timestamp", parse_timestamp)}),
    Cleaner("products", rcl_products, {"product_category_name": UNKNOWN}, {
        **{c: _parse_check(c) for c in PRODUCT_COUNTS + PRODUCT_SIZES},
        "product_description_length": _parse_check("product_description_lenght")}),
    Cleaner("product_category_translation", rcl_product_category_translation,
            {"product_category_name": UNKNOWN, "product_category_name_english": UNKNOWN}),
    Cleaner("geolocation", rcl_geolocation,
            {"geolocation_city": UNKNOWN, "geolocation_state": UNKNOWN_STATE}, {
                "geolocation_lat": _parse_check("geolocation_lat"),
                "geolocation_lng": _parse_check("geolocation_lng"),
                "geolocation_state": _state_check("geolocation_state")}),
)}

ENTITIES = tuple(CLEANERS)


def resolve_selection(selection: Sequence[str] | None, known: Sequence[str]) -> list[str]:
    """None selects all, an empty list none; an unknown name raises first."""
    if selection is None:
        return list(known)
    unknown = [s for s in selection if s not in known]
    if unknown:
        raise ValueError(f"unknown jobs: {unknown}; known: {list(known)}")
    return [k for k in known if k in set(selection)]


def cleansing_counters(cleaner: Cleaner, stg: DataFrame) -> DataFrame:
    """table_name, metric, value for one reconcile job.

    rows_in and the per-column counters come from one pass over the input;
    rows_out from the cleaner's result.
    """
    metrics: list[tuple[str, Column]] = []
    for c, _default in cleaner.defaults.items():
        metrics.append((f"defaulted:{c}", F.col(c).isNull()))
    for out_name, (c, text, result, sentinel) in cleaner.checks.items():
        became = result().isNull() if sentinel is None else (result() == F.lit(sentinel))
        already = F.lit(False) if sentinel is None else F.coalesce(text() == F.lit(sentinel), F.lit(False))
        metrics.append((f"invalid:{out_name}", F.col(c).isNotNull() & became & ~already))
    ins = stg.agg(F.count(F.lit(1)).alias("rows_in"),
                  *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"m{i}")
                    for i, (_, p) in enumerate(metrics)])
    outs = cleaner.run(stg).agg(F.count(F.lit(1)).alias("rows_out"))
    both = ins.unionByName(outs, allowMissingColumns=True).agg(
        *[F.sum(c).alias(c) for c in ["rows_in", "rows_out"] + [f"m{i}" for i in range(len(metrics))]])
    names = ["rows_in", "rows_out", "duplicates_removed"] + [n for n, _ in metrics]
    values = ["rows_in", "rows_out", "rows_in - rows_out"] + [f"m{i}" for i in range(len(metrics))]
    stack = ", ".join(f"'{n}', CAST({v} AS BIGINT)" for n, v in zip(names, values))
    return both.select(F.lit(cleaner.table).alias("table_name"),
                       F.expr(f"stack({len(names)}, {stack}) AS (metric, value)"))
