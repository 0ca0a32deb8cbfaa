"""Repair of customers' and sellers' places from the geolocation points of their zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import map_region
from starloom.functions.text import strip_text
from starloom.model import UNKNOWN

NO_CITY = (UNKNOWN, "")


def zip_prefix(c: str | Column) -> Column:
    """Trimmed; one to four digits are filled with leading zeros to five, as spreadsheets drop them."""
    text = strip_text(c)
    return F.when(text.rlike("^[0-9]{1,4}$"), F.lpad(text, 5, "0")).otherwise(text)


def usual_places(points: DataFrame) -> DataFrame:
    """Per zip prefix, its commonest state with a region and the commonest known city of each of its states.

    Of equally common values the smallest is taken. The points are counted per place first, so a prefix
    with many of them is no large group.
    """
    places = points.select(zip_prefix("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_state").alias("state"),
                           F.col("geolocation_city").alias("city")).where("zip != ''") \
        .groupBy("zip", "state", "city").agg(F.count("*").alias("n"))
    per_state = places.groupBy("zip", "state").agg(
        F.sum("n").alias("n"), F.min(F.when(~F.col("city").isin(*NO_CITY), F.struct(-F.col("n"), "city")))["city"].alias("city"))
    located = map_region("state") != UNKNOWN
    return per_state.groupBy("zip").agg(
        F.min(F.when(located, F.struct(-F.col("n"), "state")))["state"].alias("usual_state"),
        F.map_from_entries(F.collect_list(F.struct("state", "city"))).alias("usual_cities"))


def repair_locations(customers: DataFrame, sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Every cleaned customer and seller row with missing places filled in.

    A state without a region takes the usual one of the zip prefix, then an unknown city the usual one within that state.
    Valid values never change, and values without a usable point stay.
    """
    rows = [table.select(F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("id"),
                         zip_prefix(f"{entity}_zip_code_prefix").alias("zip_code_prefix"),
                         F.col(f"{entity}_city").alias("old_city"), F.col(f"{entity}_state").alias("old_state"))
            for entity, table in (("customer", customers), ("seller", sellers))]
    usual = usual_places(points)
    state = F.when(map_region("old_state") == UNKNOWN, F.col("usual_state"))
    city = F.when(F.col("old_city").isin(*NO_CITY), F.try_element_at("usual_cities", F.col("state")))
    return rows[0].unionByName(rows[1]).join(usual, F.col("zip_code_prefix") == F.col("zip"), "left") \
        .withColumn("state", F.coalesce(state, "old_state")).withColumn("city", F.coalesce(city, "old_city")) \
        .select("entity", "id", "zip_code_prefix", "city", "state", map_region("state").alias("region"),
                (F.col("state") != F.col("old_state")).alias("state_repaired"),
                (F.col("city") != F.col("old_city")).alias("city_repaired"))
