"""Runnable jobs over a folder of staged tables.

Each job takes a session and the folder holding the staged extracts
(``<folder>/stg_<entity>.parquet``, every column text as the source file
held it) and returns a DataFrame. Jobs that store tables or write files put
them in a fresh folder under ``spark.checkpoint.dir``, the cluster's shared
scratch location, and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import ALL_STAGING, CUSTOMERS_NEXT, STAGING_KEYS, STAR_TABLES
from starloom.operators import constraints, profile
from starloom.operators.joins import orphan_counts
from starloom.operators.profile import union_all
from starloom.operators.quality import dq_report, scorecard
from starloom.operators.rules import count_rules, domain_violation, extra_metrics, range_violation
from starloom.plans import dimensions as dims
from starloom.plans import activity, facts, history, locations, sales
from starloom.plans.reconcile import CLEANERS, cleansing_counters as counters_of, order_columns
from starloom.plans.rules import (DOMAIN_RULES, DQ_FACT_ORDER, DQ_RCL_ORDERS, EXTRA_ORDER_METRICS,
                                  RANGE_RULES, STAR_COLUMN_RULES, STAR_SUITES, STAR_UNIQUE_KEYS)
from starloom.plans.warehouse import build_warehouse as build_star
from starloom.plans.warehouse import reconcile_sources as reconcile_job
from starloom.plans.warehouse import failed_star, row_reconciliation, store_star, stored_reconciled
from starloom.session import new_run_dir, run_together
from starloom.sources.csv import export_csv, read_exported_csv
from starloom.sources.jdbc import embedded_database_url, read_table_parallel, write_table
from starloom.sources.reports import read_reports, save_report
from starloom.sources.tables import TableStore, read_staged, staged_has_rows, stream_staged
from starloom.streaming.hourly_orders import follow_orders, hourly_orders

# The load date of the first build, and of the later customer extract.
LOAD_DATE = dt.date(2026, 1, 1)
NEXT_LOAD_DATE = dt.date(2026, 2, 1)
# Load dates within the sales period, for reports on what was valid at a purchase.
FIRST_VERSION_DATE = dt.date(2022, 1, 1)
SECOND_VERSION_DATE = dt.date(2024, 1, 1)


#: Cleaned tables that the star is built from; it holds no coordinates.
STAR_JOBS = [job for job in CLEANERS if job != "geolocation"]


class Staged:
    """Reads staged tables from one folder and memoises the derived layers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def staging(self, table: str) -> DataFrame:
        """A staged table with NULL markers turned into NULL."""
        return read_staged(self.spark, self.folder, table)

    def rcl(self, entity: str) -> DataFrame:
        key = f"rcl_{entity}"
        if key not in self._cache:
            cleaner = CLEANERS[entity]
            table = cleaner.source.staging_table
            if not staged_has_rows(self.spark, self.folder, table):
                raise ValueError(f"{cleaner.table}: empty input")
            self._cache[key] = cleaner.run(self.staging(table), check_rows=False)
        return self._cache[key]

    def store(self, *entities: str) -> None:
        """Clean these tables once, all together, and read them from storage from now on."""
        store = run_store(self.spark, "cleaned")[1]
        written = run_together({e: lambda e=e: store.write_segment(f"rcl_{e}", self.rcl(e)) for e in entities})
        for entity, (segment, _) in written.items():
            self._cache[f"rcl_{entity}"] = store.read_segment(f"rcl_{entity}", segment)

    def memo(self, key: str, make) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    # derived layers used by several jobs
    def review_means(self) -> DataFrame:
        return self.memo("avg", lambda: facts.avg_review_score(self.rcl("order_reviews")))

    def primary(self) -> DataFrame:
        return self.memo("primary", lambda: facts.primary_payment(self.rcl("order_payments")))

    def dates(self) -> DataFrame:
        return self.memo("dates", lambda: dims.observed_dates(self.rcl("orders"), self.rcl("order_items")))

    def dim(self, name: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
        builders = {
            "dim_date": lambda: dims.dim_date(self.dates()),
            "dim_customer": lambda: dims.dim_customer(self.rcl("customers"), load_date),
            "dim_seller": lambda: dims.dim_seller(self.rcl("sellers"), load_date),
            "dim_product": lambda: dims.dim_product(self.rcl("products"),
                                                    self.rcl("product_category_translation")),
            "dim_payment": lambda: dims.dim_payment(self.rcl("order_payments")),
        }
        return self.memo(f"{name}@{load_date}", builders[name])

    def star(self, load_date: dt.date = LOAD_DATE) -> dict[str, DataFrame]:
        """The six star tables, built once, stored, and read back.

        The reports start from them. The job fails when an item names a member that its dimension lacks.
        """
        _, store = run_store(self.spark, "star")
        self.store("orders", "order_items", "customers", "order_payments")  # the others are read once
        star = store_star(self.rcl, store, load_date)
        facts.require_members(star.tables["fact_sale_item"], star.tables)
        store.commit({name: [segment] for name, segment in star.segments.items()})
        return star.tables

    def fact_source(self) -> DataFrame:
        return self.memo("fact_source", lambda: facts.fact_source(
            self.rcl("order_items"), self.rcl("orders"), self.rcl("customers"),
            self.review_means(), self.primary()))

    def fact_prepared(self) -> DataFrame:
        return self.memo("fact_prepared", lambda: facts.fact_prepared(self.fact_source()))

    def fact_order(self) -> DataFrame:
        return self.memo("fact_order", lambda: facts.fact_order(
            self.rcl("orders"), self.rcl("customers"), self.rcl("order_payments"),
            self.review_means(), self.primary()))


# ------------------------------------------------------------ reconciled


def rcl_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_customers", Staged(spark, folder).rcl("customers"))


def rcl_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_sellers", Staged(spark, folder).rcl("sellers"))


def rcl_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_orders", Staged(spark, folder).rcl("orders"))


def rcl_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_order_items", Staged(spark, folder).rcl("order_items"))


def rcl_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_order_payments", Staged(spark, folder).rcl("order_payments"))


def rcl_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_order_reviews", Staged(spark, folder).rcl("order_reviews"))


def rcl_products(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_products", Staged(spark, folder).rcl("products"))


def rcl_product_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_product_category_translation", Staged(spark, folder).rcl("product_category_translation"))


def rcl_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, stored and read back."""
    return _stored(spark, "rcl_geolocation", Staged(spark, folder).rcl("geolocation"))


def cleansing_counters(spark: SparkSession, folder: str) -> DataFrame:
    """What each reconcile job changed: rows in/out, defaults, invalid values."""
    st = Staged(spark, folder)
    return union_all([counters_of(c, st.staging(c.source.staging_table)) for c in CLEANERS.values()])


# ------------------------------------------------------------ profiles


def _all_staging(st: Staged) -> dict[str, DataFrame]:
    return {t: st.staging(t) for t in ALL_STAGING}


def dq_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs (markers included) per column of every staged table."""
    return profile.profile_tables(_all_staging(Staged(spark, folder)), profile.null_counts)


def dq_empty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Blank (white space only) non-NULL values per column of every staged table."""
    return profile.profile_tables(_all_staging(Staged(spark, folder)), profile.blank_counts)


def dq_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating a business key, and exact copies, per staged table."""
    st = Staged(spark, folder)
    return union_all([profile.duplicate_counts(st.staging(t), t, STAGING_KEYS[t])
                      for t in ALL_STAGING])


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values per column of every staged table."""
    return profile.profile_tables(_all_staging(Staged(spark, folder)), profile.approx_cardinality)


def dq_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled values outside their allowed lists (states, payment types)."""
    st = Staged(spark, folder)
    parts = []
    for table, column, allowed in DOMAIN_RULES:
        rules = {column: domain_violation(column, allowed)}
        parts.append(count_rules(st.rcl(table.removeprefix("rcl_")), table, rules))
    return union_all(parts).select("table_name", F.col("rule").alias("column_name"),
                                   F.col("violations").cast("bigint").alias("violations"))


def dq_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled numbers outside their allowed ranges (inclusive bounds)."""
    st = Staged(spark, folder)
    parts = []
    for table in dict.fromkeys(table for table, *_ in RANGE_RULES):  # one pass a table
        bounds = {column: (lo, hi) for name, column, lo, hi in RANGE_RULES if name == table}
        bound = lambda at: F.coalesce(*[F.when(F.col("rule") == column, F.lit(own[at])) for column, own in bounds.items()])
        counted = count_rules(st.rcl(table.removeprefix("rcl_")), table,
                              {column: range_violation(column, *own) for column, own in bounds.items()})
        parts.append(counted.select(
            "table_name", F.col("rule").alias("column_name"),
            bound(0).cast("decimal(10,2)").alias("min_value"), bound(1).cast("decimal(10,2)").alias("max_value"),
            F.col("violations").cast("bigint").alias("violations")))
    return union_all(parts)


def dq_extra_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Named business-rule violations over reconciled orders."""
    orders = Staged(spark, folder).rcl("orders")
    return extra_metrics(orders, {n: p() for n, p in EXTRA_ORDER_METRICS.items()})


ORPHAN_RELATIONS = (
    ("rcl_order_items", "order_id", "rcl_orders", "order_id"),
    ("rcl_order_items", "product_id", "rcl_products", "product_id"),
    ("rcl_order_items", "seller_id", "rcl_sellers", "seller_id"),
    ("rcl_orders", "customer_id", "rcl_customers", "customer_id"),
    ("rcl_order_payments", "order_id", "rcl_orders", "order_id"),
    ("rcl_order_reviews", "order_id", "rcl_orders", "order_id"),
    ("rcl_products", "product_category_name", "rcl_product_category_translation",
     "product_category_name"),
)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows of the reconciled layer whose foreign key has no parent."""
    st = Staged(spark, folder)
    st.store(*{table.removeprefix("rcl_") for child, _, parent, _ in ORPHAN_RELATIONS for table in (child, parent)})
    parts = []
    for child, ccol, parent, pcol in ORPHAN_RELATIONS:
        counts = orphan_counts(st.rcl(child.removeprefix("rcl_")), ccol,
                               st.rcl(parent.removeprefix("rcl_")), pcol)
        parts.append(counts.select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            "orphans", "distinct_orphan_values"))
    return union_all(parts)


# ------------------------------------------------------------ star schema


def observed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(spark, folder).dates()


def avg_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(spark, folder).review_means()


def primary_payment(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(spark, folder).primary()


def fact_source(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(spark, folder).fact_source()


def fact_prepared(spark: SparkSession, folder: str) -> DataFrame:
    return Staged(spark, folder).fact_prepared()


def stored_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six star tables, built once from the staged tables, stored, and read back."""
    return Staged(spark, folder).star()


def allocate_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's payment, spread over its items."""
    st = Staged(spark, folder)
    return facts.allocate_payment(st.star()["fact_sale_item"], st.rcl("order_payments"))


def geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by region, state and city with subtotals."""
    star = stored_star(spark, folder)
    return facts.geo_rollup(star["fact_sale_item"], star["dim_customer"])


def sales_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Items, revenue, freight and orders by customer region and purchase year."""
    star = stored_star(spark, folder)
    return facts.sales_by_region_year(star["fact_sale_item"], star["dim_customer"], star["dim_date"])


def snapshot_customers(spark: SparkSession, folder: str, load_date: dt.date) -> DataFrame:
    """The later customer extract, cleaned as rcl_customers then dim_customer do."""
    st = Staged(spark, folder)
    stg = st.staging(CUSTOMERS_NEXT.staging_table)
    rcl = CLEANERS["customers"].run(stg)
    return dims.dim_customer(rcl, load_date)



# ------------------------------------------------------------ stored tables


def run_store(spark: SparkSession, purpose: str) -> tuple[str, TableStore]:
    """A fresh run folder under the shared checkpoint root, and a store in it."""
    run = new_run_dir(spark, purpose)
    return run, TableStore(spark, f"{run}/tables", fresh=True)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    _, store = run_store(spark, name)
    store.overwrite(name, df)
    return store.read(name)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension, written and read back."""
    return _stored(spark, "dim_date", Staged(spark, folder).dim("dim_date"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension (one current version per person), written and read back."""
    return _stored(spark, "dim_customer", Staged(spark, folder).dim("dim_customer"))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension, written and read back."""
    return _stored(spark, "dim_seller", Staged(spark, folder).dim("dim_seller"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, written and read back."""
    return _stored(spark, "dim_product", Staged(spark, folder).dim("dim_product"))


def dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Payment dimension, written and read back."""
    return _stored(spark, "dim_payment", Staged(spark, folder).dim("dim_payment"))


def fact_sale_item(spark: SparkSession, folder: str) -> DataFrame:
    """Item fact with resolved keys; a missing mandatory key fails before it is published."""
    return stored_star(spark, folder)["fact_sale_item"]


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact, written with its quality report; the stored rows are returned."""
    return _fact_order_run(spark, folder)[0]


def _fact_order_run(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    st = Staged(spark, folder)
    run, store = run_store(spark, "fact_order")
    built = st.fact_order()
    store.overwrite("fact_order", built)
    stored = store.read("fact_order")
    pairs = facts.order_customer_pairs(st.rcl("orders"), st.rcl("customers"))
    report = dq_report(DQ_FACT_ORDER, pairs, built, stored)
    save_report(report, f"{run}/reports", DQ_FACT_ORDER.job_name)
    return stored, f"{run}/reports"


def dq_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of the order fact, as saved."""
    _, reports = _fact_order_run(spark, folder)
    return read_reports(spark, reports).drop("file_name")


def _dim_report(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Build one dimension, store it, and save and return its quality report."""
    st = Staged(spark, folder)
    run, store = run_store(spark, f"dq_{table}")
    store.overwrite(table, st.dim(table))
    stored = store.read(table)
    sources = {
        "dim_date": lambda: st.dates(),
        "dim_customer": lambda: st.rcl("customers"),
        "dim_seller": lambda: st.rcl("sellers"),
        "dim_product": lambda: dims.product_rows(st.rcl("products"),
                                                 st.rcl("product_category_translation")),
        "dim_payment": lambda: st.rcl("order_payments").select("payment_type", "payment_installments"),
    }
    suite = STAR_SUITES[table]
    report = dq_report(suite, sources[table](), dims.dim_rows(st.dim(table)), stored)
    save_report(report, f"{run}/reports", suite.job_name)
    return read_reports(spark, f"{run}/reports").drop("file_name")


def dq_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_report(spark, folder, "dim_customer")


def dq_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_report(spark, folder, "dim_seller")


def dq_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_report(spark, folder, "dim_product")


def dq_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_report(spark, folder, "dim_date")


def dq_dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_report(spark, folder, "dim_payment")


def dq_report_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report from staged orders to reconciled orders and the stored table."""
    st = Staged(spark, folder)
    run, store = run_store(spark, "dq_rcl_orders")
    built = st.rcl("orders")
    store.overwrite("rcl_orders", built)
    report = dq_report(DQ_RCL_ORDERS, st.staging("stg_orders"), built, store.read("rcl_orders"))
    save_report(report, f"{run}/reports", DQ_RCL_ORDERS.job_name)
    return read_reports(spark, f"{run}/reports").drop("file_name")


# ------------------------------------------------------------ warehouse runs


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all nine staged tables into a fresh store; status per job."""
    _, store = run_store(spark, "reconcile")
    st = Staged(spark, folder)
    return reconcile_job(spark, st.staging, store)


def dq_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, cleaned and stored row counts per reconciled table."""
    _, store = run_store(spark, "row_reconciliation")
    return row_reconciliation(spark, Staged(spark, folder).staging, store)


def star_from(spark: SparkSession, staging: Callable[[str], DataFrame],
              load_date: dt.date = LOAD_DATE) -> tuple[DataFrame, TableStore]:
    """Reconcile staged tables into a fresh store, then build and publish the star in it.

    Returns status rows and the store, whose folder also holds the reports. The reconciled layer is stored
    first, so every later reader (dimensions, fact, reports) scans it instead of computing it again.
    """
    run, store = run_store(spark, "warehouse")
    status = reconcile_job(spark, staging, store, STAR_JOBS)
    if not status.where(F.col("status") != "COMPLETED").isEmpty():
        return failed_star(spark), store
    return build_star(spark, stored_reconciled(store), store, load_date, f"{run}/reports"), store


def warehouse_run(spark: SparkSession, folder: str, load_date: dt.date = LOAD_DATE) -> tuple[DataFrame, str]:
    """The star of a folder of staged tables: status rows and the run folder."""
    result, store = star_from(spark, Staged(spark, folder).staging, load_date)
    return result, store.root.removesuffix("/tables")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the star from the staged tables: status per star table."""
    return warehouse_run(spark, folder)[0]


def report_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The six saved reports of a warehouse build, read back from JSON."""
    result, run = warehouse_run(spark, folder)
    result.collect()
    return read_reports(spark, f"{run}/reports")


def dq_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the six saved reports; also written as a headered CSV."""
    result, run = warehouse_run(spark, folder)
    result.collect()
    card = scorecard(read_reports(spark, f"{run}/reports"))
    export_csv(card, f"{run}/dq_metrics_summary.csv", single_file=True)
    return card


def dq_fact_sale_item(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of the item fact, as saved by a warehouse build."""
    result, run = warehouse_run(spark, folder)
    result.collect()
    return read_reports(spark, f"{run}/reports").where(F.col("job_name") == "dq_fact_sale_item") \
        .drop("file_name")


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and maximum-length audits of the six star tables."""
    tables = stored_star(spark, folder)
    return union_all([constraints.check_columns(tables[t], t, STAR_COLUMN_RULES[t]) for t in STAR_TABLES])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key audits of the six star tables (versioned dimensions: current rows)."""
    tables = stored_star(spark, folder)
    return union_all([
        constraints.check_unique(tables[t], t, keys, F.col("is_current") if cur else None, cur)
        for t, keys, cur in STAR_UNIQUE_KEYS])


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The payment dimension exported as headered CSV and read back as text."""
    run = new_run_dir(spark, "csv_export")
    path = f"{run}/dim_payment.csv"
    export_csv(Staged(spark, folder).dim("dim_payment"), path, single_file=True)
    return read_exported_csv(spark, path)


def jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products through an embedded database and back, in parallel reads.

    The text goes through untouched (NULL markers stay text), so the read-back
    rows equal the staged rows exactly.
    """
    products = spark.read.parquet(f"{folder.rstrip('/')}/stg_products.parquet")
    url = embedded_database_url(new_run_dir(spark, "jdbc").rsplit("/", 1)[-1])
    write_table(products, url, "stg_products", batch_size=5000)
    return read_table_parallel(spark, url, "stg_products", products.columns, partitions=4)


# ------------------------------------------------------------ dimension merges


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The later customer extract merged as type-2 history, as a new snapshot."""
    st = Staged(spark, folder)
    current = st.dim("dim_customer", LOAD_DATE)
    snapshot = dims.dim_rows(snapshot_customers(spark, folder, NEXT_LOAD_DATE))
    merged = history.scd2_merge(current, snapshot, CUSTOMER_ATTRIBUTES, NEXT_LOAD_DATE, "dim_customer")
    return _stored(spark, "dim_customer", merged)


def upsert_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The later customer extract applied as in-place updates, as a new snapshot."""
    st = Staged(spark, folder)
    current = st.dim("dim_customer", LOAD_DATE)
    updates = dims.dim_rows(snapshot_customers(spark, folder, NEXT_LOAD_DATE))
    merged = history.upsert_dimension(current, updates, CUSTOMER_ATTRIBUTES, NEXT_LOAD_DATE,
                                      "dim_customer")
    return _stored(spark, "dim_customer", merged)


CUSTOMER_ATTRIBUTES = ("customer_region", "customer_city", "customer_state")


# ------------------------------------------------------------ sales reports


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How fast and how punctually each seller delivers, and how buyers rate it."""
    star = stored_star(spark, folder)
    return sales.seller_delivery_performance(star["fact_sale_item"], star["dim_seller"], star["dim_date"])


def customer_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One-time against repeat buyers by region and year."""
    star = stored_star(spark, folder)
    return sales.customer_repeat_purchases(star["fact_sale_item"], star["dim_customer"], star["dim_date"])


def category_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by product category."""
    star = stored_star(spark, folder)
    return sales.category_sales_monthly(star["fact_sale_item"], star["dim_product"], star["dim_date"])


def payment_mix_by_installments(spark: SparkSession, folder: str) -> DataFrame:
    """How orders are paid: by type and number of installments."""
    return sales.payment_mix_by_installments(Staged(spark, folder).rcl("order_payments"))


def geolocation_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per zip prefix."""
    return sales.geolocation_zip_centroids(rcl_geolocation(spark, folder))


def fact_as_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Sold items with the buyer's region, state and city at the time of purchase."""
    first = Staged(spark, folder).dim("dim_customer", FIRST_VERSION_DATE)
    later = snapshot_customers(spark, folder, SECOND_VERSION_DATE).select("natural_key", *sales.PLACE)
    versions = history.scd2_merge(first, later, sales.PLACE, SECOND_VERSION_DATE, "dim_customer")
    star = stored_star(spark, folder)
    return sales.fact_as_of_purchase(star["fact_sale_item"], star["dim_customer"], star["dim_date"], versions)


def rejected_sale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items that the item fact leaves out, stored with their reasons."""
    st = Staged(spark, folder)
    found = sales.rejected_sale_items(rcl_order_items(spark, folder), st.rcl("orders"), st.rcl("customers"))
    path = f"{new_run_dir(spark, 'rejected_sale_items')}/rejected_sale_items"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and freight from each seller region to each customer region."""
    st = Staged(spark, folder)
    return activity.shipping_lanes(st.star(), st.rcl("orders"), st.rcl("customers"), st.rcl("sellers"),
                                   geolocation_zip_centroids(spark, folder))


def seller_sales_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of selling days of each seller and the pauses between them."""
    return activity.seller_sales_streaks(stored_star(spark, folder))


def seller_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open and overdue orders per seller and day."""
    return activity.seller_backlog_daily(stored_star(spark, folder))


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of the last 1, 7, 30 and 365 days, from stored daily summaries."""
    return activity.active_buyers(_stored(spark, "daily_buyers", activity.daily_buyers(stored_star(spark, folder))))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's item value against its payments."""
    st = Staged(spark, folder)
    return activity.payment_reconciliation(st.rcl("order_items"), st.rcl("order_payments"))


def hourly_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase hour, with late arrivals apart, from the orders read as a stream."""
    output = new_run_dir(spark, "hourly_orders")
    follow_orders(order_columns(stream_staged(spark, folder, "stg_orders")), output)
    return hourly_orders(spark, output)


def repair_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and sellers with missing states, regions and cities filled in, stored and read back."""
    st = Staged(spark, folder)
    return _stored(spark, "repaired_locations", locations.repair_locations(
        st.rcl("customers"), st.rcl("sellers"), st.rcl("geolocation")))
