"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  Both keep the components and flatten them towards
    stars, so the number of steps grows with the logarithm of the longest path.  Minima combine
    before the shuffle, and the joins back may be split, so a node with very many links is no
    bottleneck.  Each step is written to the shared checkpoint folder.
    """
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    links, before = materialize(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        hubs = both.groupBy("node").agg(F.min("component").alias("low")).withColumn("low", F.least("node", "low"))
        large = (
            both.join(hubs, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node").where(F.col("component") != F.col("low"))
        links = materialize(
            lowest.select("node", F.col("low").alias("component"))
            .unionByName(small.select(F.col("component").alias("node"), F.col("low").alias("component")))
            .distinct(),
            "components",
        )
