"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored, work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``edges`` (a, b): one row (id, component) per id.

    Each pass links all larger neighbours of an id to its smallest neighbour, then
    does the same for the smaller ones, until every component is a star around
    its smallest id. The number of passes grows with the logarithm of a
    component's diameter. Neighbours are joined, never gathered into one row; the
    join of an id with very many of them is one task's work unless Spark splits it
    as skewed. Loops and repeated edges are ignored.
    """
    spark = edges.sparkSession
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    folder = work_folder(spark, "components")
    stars, step, before = stored(edges.filter("a <> b").select(low, high).distinct(), f"{folder}/0"), 0, None
    while True:
        # Larger neighbours go to the smallest of an id and its neighbours.
        both = stars.select(F.col("low").alias("u"), F.col("high").alias("v")).union(stars.select("high", "low"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high"))
        # Smaller neighbours of an id, and the id itself, go to the smallest of them.
        large = large.filter("low <> high").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(least, "high").select(F.col("m").alias("low"), F.explode(F.array("high", "low")).alias("high"))
                 .filter("low <> high").distinct())
        step += 1
        stars = stored(small, f"{folder}/{step}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select("low").distinct().select(F.col("low").alias("id"), F.col("low").alias("component"))
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
