"""Connected components of a link table, by alternating star contractions.

Each pass links the neighbours of every node to the smallest of them: first
the larger neighbours, then the smaller ones. Components shrink to stars
around their smallest node in a number of passes that grows with the
logarithm of the longest path. Links stay in Spark tables throughout; a node
with very many links meets partial aggregation and joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.materialize import materialize


def _larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("m").alias("low")).distinct())


def _smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("m"))
             .select(F.col("low").alias("high"), F.col("m").alias("low")))
    return moved.unionByName(least.select("high", F.col("m").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b`` of one orderable type, without nulls.

    Returns ``node`` and ``component``, the smallest node it reaches, for every
    node that is not itself the smallest of its component.
    """
    stars = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        stars = materialize(_smaller(_larger(stars)), "components")
