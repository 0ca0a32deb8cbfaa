"""Reports over time and space on the stored star: shipping lanes, seller backlogs and streaks, active buyers.

``star`` maps the six star tables to their stored rows. Days are joined by the date dimension, and each
report reduces the fact to one row per group and day before anything is ordered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import short_key
from starloom.functions.text import strip_text
from starloom.operators.profile import union_all

Star = Mapping[str, DataFrame]

EARTH_RADIUS_KM = 6371
#: Buckets of a buyer summary as a power of two: a standard error of 1.04 / 2**6 = 1.6%.
SKETCH_BITS = 12
BUYER_WINDOWS = (1, 7, 30, 365)


def _dated(star: Star, *roles: str) -> DataFrame:
    """The item fact with the given role dates (``purchase_date``, ...) and the seller's business key."""
    rows = star["fact_sale_item"]
    for role in roles:
        days = star["dim_date"].select(F.col("surrogate_key").alias(f"{role}_key"), F.col("full_date").alias(role))
        rows = rows.join(days, f"{role}_key", "left")
    sellers = star["dim_seller"].select(F.col("surrogate_key").alias("seller_key"), F.col("natural_key").alias("seller_id"))
    return rows.join(sellers, "seller_key")


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two structs of latitude and longitude in degrees, on a sphere."""
    lat1, lng1, lat2, lng2 = (F.radians(point[axis]) for point in (a, b) for axis in ("latitude", "longitude"))
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * half(lng2 - lng1)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes(star: Star, rcl_orders: DataFrame, rcl_customers: DataFrame, rcl_sellers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Items, mean distance and mean freight from each seller region to each customer region.

    Of several zip prefixes of a buyer or seller the smallest one with a usable point counts. Means
    cover the items located at both ends.
    """
    points = centroids.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    first = F.min(F.struct("zip", "latitude", "longitude"))

    def located(rows: DataFrame, key: Column, name: str, zip_code: str) -> DataFrame:
        return rows.select(key.alias(name), F.col(zip_code).alias("zip")) \
            .join(points.withColumnRenamed("zip_code_prefix", "zip"), "zip").groupBy(name).agg(first.alias("point"))

    buyers = located(rcl_customers, F.col("customer_id"), "customer_id", "customer_zip_code_prefix")
    to = rcl_orders.select("order_id", "customer_id").join(buyers, "customer_id") \
        .groupBy("order_id").agg(F.min("point").alias("to"))
    sellers = located(rcl_sellers, strip_text("seller_id"), "natural_key", "seller_zip_code_prefix")
    origin = star["dim_seller"].join(sellers, "natural_key", "left").select(
        short_key("surrogate_key").alias("seller_key"), "seller_region", F.col("point").alias("origin"))
    regions = star["dim_customer"].select(short_key("surrogate_key").alias("customer_key"), "customer_region")
    keys = [short_key(key).alias(key) for key in ("seller_key", "customer_key")]
    items = star["fact_sale_item"].select("order_id", *keys, "freight_value") \
        .join(to, "order_id", "left").join(origin, "seller_key").join(regions, "customer_key") \
        .withColumn("km", great_circle_km(F.col("origin"), F.col("to")))
    return items.groupBy("seller_region", "customer_region").agg(
        F.count("*").alias("items"), F.count("km").alias("located_items"), F.avg("km").alias("mean_distance_km"),
        F.avg(F.when(F.col("km").isNotNull(), F.col("freight_value").cast("double"))).alias("mean_freight"))


def seller_sales_streaks(star: Star) -> DataFrame:
    """Unbroken runs of selling days per seller, with the pause before each."""
    days = _dated(star, "purchase_date").groupBy("seller_id", "purchase_date").agg(
        F.count("*").alias("items"), F.sum("price").alias("revenue"))
    seller = Window.partitionBy("seller_id")
    # Consecutive days keep the same distance from their own number in the list.
    run = F.date_sub("purchase_date", F.row_number().over(seller.orderBy("purchase_date")))
    streaks = days.withColumn("run", run).groupBy("seller_id", "run").agg(
        F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day"),
        F.count("*").cast("int").alias("days"), F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    pause = F.datediff("first_day", F.lag("last_day").over(seller.orderBy("first_day"))) - 1
    return streaks.select("seller_id", "first_day", "last_day", "days", "items", "revenue", pause.alias("pause_days"))


def seller_backlog_daily(star: Star) -> DataFrame:
    """Open and overdue orders of each seller on each day of the date dimension.

    An item is open from its purchase to the day before its delivery, and overdue after its estimated
    date. The spans of an order's items are merged first, so it counts once. Then only the days on which
    a seller's numbers change are summed up, and the days between them filled in.
    """
    rows = _dated(star, "purchase_date", "delivered_date", "estimated_delivery_date")
    latest = rows.agg(F.max("purchase_date")).first()[0]
    after = F.date_add(F.lit(latest).cast("date"), 1)
    given_up = F.col("delivered_date").isNull() & F.col("order_status").isin("canceled", "unavailable")
    end = F.least(F.coalesce("delivered_date", after), after)
    late = F.greatest("purchase_date", F.date_add("estimated_delivery_date", 1))
    spans = rows.where(~given_up).select("seller_id", "order_id", end.alias("end"), F.explode(F.array(
        F.struct(F.lit(0).alias("overdue"), F.col("purchase_date").alias("start")),
        F.struct(F.lit(1).alias("overdue"), F.when(F.col("estimated_delivery_date").isNotNull(), late).alias("start"))
    )).alias("s")) \
        .select("seller_id", "order_id", "s.overdue", "s.start", "end").where("start < end").distinct()

    order = Window.partitionBy("seller_id", "order_id", "overdue").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = spans.withColumn("part", F.when(reached >= F.col("start"), 0).otherwise(1)) \
        .withColumn("part", F.sum("part").over(order)) \
        .groupBy("seller_id", "order_id", "overdue", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    change = lambda overdue: F.sum(F.when(F.col("overdue") == overdue, F.col("step")).otherwise(0))
    changes = merged.select("seller_id", "overdue", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))).alias("e")) \
        .select("seller_id", "overdue", "e.*").groupBy("seller_id", "day").agg(change(0).alias("open"), change(1).alias("late"))
    seller = Window.partitionBy("seller_id").orderBy("day")
    levels = changes.select("seller_id", "day", F.lead("day").over(seller).alias("next"),
                            F.sum("open").over(seller).alias("open_orders"), F.sum("late").over(seller).alias("overdue_orders"))
    return levels.where("open_orders > 0").select(
        "seller_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "open_orders", "overdue_orders") \
        .join(star["dim_date"].select(F.col("full_date").alias("day")), "day", "left_semi") \
        .select("seller_id", "day", "open_orders", "overdue_orders")


def daily_buyers(star: Star) -> DataFrame:
    """One small summary (a HyperLogLog sketch) of the persons who bought on each day."""
    persons = star["dim_customer"].select(F.col("surrogate_key").alias("customer_key"), "natural_key")
    days = star["dim_date"].select(F.col("surrogate_key").alias("purchase_date_key"), F.col("full_date").alias("day"))
    return star["fact_sale_item"].select("purchase_date_key", "customer_key").join(days, "purchase_date_key") \
        .select("day", "customer_key").distinct().join(persons, "customer_key") \
        .groupBy("day").agg(F.hll_sketch_agg("natural_key", SKETCH_BITS).alias("buyers"))


def buyers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of different buyers from one day to another, from the daily summaries."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers_estimate"))


def active_buyers(summaries: DataFrame, windows: tuple[int, ...] = BUYER_WINDOWS) -> DataFrame:
    """Estimated different buyers in the windows that end on each day with sales.

    A person who is in two summaries counts once in their union. The calendar is cut into blocks as long
    as the window, so each window is the end of one block and the start of the next. Running unions from
    both ends of every block give these parts, with one pass over the summaries for each window.
    """
    days = summaries.where("day IS NOT NULL").select("day", "buyers")
    found = [_buyers_until(days, window).select(
        "day", F.lit(window).alias("window_days"), F.hll_sketch_estimate("buyers").alias("buyers_estimate"))
        for window in windows]
    return union_all(found)


def _buyers_until(days: DataFrame, window: int) -> DataFrame:
    """One summary of the ``window`` days up to each of the given days."""
    if window == 1:
        return days
    number = F.unix_date("day")
    blocks = days.withColumn("first", F.date_sub("day", F.pmod(number, F.lit(window))))
    block = Window.partitionBy("first")
    union = F.hll_union_agg("buyers")
    starts = blocks.select("day", union.over(block.orderBy("day")).alias("starts"))
    # The union from a day to the end of its block also serves the days without sales just before it.
    since = F.coalesce(F.date_add(F.lag("day").over(block.orderBy("day")), 1), "first")
    ends = blocks.select(union.over(block.orderBy(F.desc("day"))).alias("ends"), F.sequence(since, "day").alias("from")) \
        .select("ends", F.explode("from").alias("from")).select(F.date_add("from", window - 1).alias("day"), "ends")
    return starts.join(ends, "day", "left").select(
        "day", F.coalesce(F.hll_union("starts", "ends"), "starts").alias("buyers"))


def payment_reconciliation(rcl_items: DataFrame, rcl_payments: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid for it.

    Of rows repeating an item number the cheapest counts, as in the item fact.
    """
    amount = lambda column: F.coalesce(F.col(column), F.lit(0))
    cost = F.struct(amount("price").alias("price"), amount("freight_value").alias("freight"))
    numbered = rcl_items.where("order_item_id IS NOT NULL").groupBy("order_id", "order_item_id").agg(F.min(cost).alias("c"))
    items = numbered.select("order_id", "c").unionByName(
        rcl_items.where("order_item_id IS NULL").select("order_id", cost.alias("c"))) \
        .groupBy("order_id").agg(F.sum(F.col("c.price") + F.col("c.freight")).cast("decimal(20,2)").alias("items_value"))
    paid = rcl_payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(20,2)").alias("paid_value"))
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("items_value", F.lit(0))
    status = F.when(F.col("items_value").isNull(), "no_items").when(F.col("paid_value").isNull(), "unpaid") \
        .when(F.col("difference") == 0, "settled").when(F.col("difference") < 0, "underpaid").otherwise("overpaid")
    return items.join(paid, "order_id", "full_outer").withColumn("difference", difference.cast("decimal(20,2)")) \
        .select("order_id", "items_value", "paid_value", "difference", status.alias("status"))
