"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node, the smallest node linked with it."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked with exactly one centre."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("centre")) \
        .unionByName(links.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("centre")))
    return ends.groupBy("node").agg(F.min("centre").alias("low"), F.max("centre").alias("high"),
                                    F.max(F.isnull("centre")).alias("is_centre")) \
        .where("low < high OR is_centre AND low IS NOT NULL").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternating star contraction: every node first hands the smallest node it sees to its
    larger neighbours, then to its smaller ones, until only stars around the smallest nodes
    are left. A round turns every link into one other link. Rounds grow with the logarithm of the
    graph; each is stored, so the plan stays short and a lost executor repeats one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = large.join(_lowest(large), "a")
        links = stored(small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                    .alias("a"), F.col("low").alias("b")), "components")
        if _are_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
