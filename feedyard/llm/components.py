"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach, as columns ``node`` and ``component``.

    ``links`` has two columns of comparable ids, in any direction and with repeats. Only nodes
    with a link to another node are returned. Each round ties every node's larger neighbours,
    then its smaller ones, to the smallest node around it (the large-star and small-star steps
    of Kiveris et al.), so that a component becomes a star after about log(size) rounds. All
    steps are joins and partial aggregates, so no component gathers in one task.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        large = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = (large.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
                 .union(least.select("node", "least")).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select("component", "component").distinct())
        before = now
