"""Connected components of a large set of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; component is its smallest reachable node.

    Alternates two steps until nothing changes: each node points its larger
    neighbours to the smallest node it knows, then its smaller ones. The
    number of links never grows, the rounds grow with the logarithm of the
    longest path, and each round is written to the shared folder. Loops and
    repeated links do no harm; links with a null end are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.where("a != b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a")
        links = written(
            moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
            .union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links: one row, whatever their number."""
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
