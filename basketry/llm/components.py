"""Connected components of a link table, computed by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Links end
    as stars around the smallest node of each component, after a number of rounds that
    grows with the logarithm of the longest path. No group of links is collected; a node with very many links
    is a skewed join key, which adaptive execution splits.

    Null ends and links of a node to itself are ignored; repeated links count once.
    An empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = _signature(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        # Larger neighbours of a node move to its smallest neighbour (or to the node, if it is the smallest).
        wide = (stars.select(F.col("low").alias("node"), F.col("high").alias("moved"))
                .join(least.withColumnRenamed("high", "node"), "node")
                .select(F.col("moved").alias("high"), F.col("root").alias("low")).distinct())
        least = wide.groupBy("high").agg(F.min("low").alias("root"))
        near = wide.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        stars = saved(near.where("high != low").unionByName(
            least.select("high", F.col("root").alias("low"))).distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _signature(links: DataFrame) -> tuple:
    """Count and order-free hash of a link table."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
