"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm.scratch import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    The smallest neighbours are stored before the join, so both of its sides are
    shuffled for it and adaptive execution can split a node with very many links.
    """
    sides = links
    if both_ways:
        sides = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = stored(
        sides.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least")),
        "smallest-neighbours",
    )
    near = sides.join(smallest, "high")
    if both_ways:
        moved = near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = near.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            smallest.select("high", F.col("least").alias("low"))
        )
    return stored(moved.where("high <> low").distinct(), "links")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link to another one.

    ``component`` is the smallest node that can be reached. Rounds alternate between
    moving larger neighbours and moving smaller ones to each node's smallest
    neighbour; the links turn into one star around each component's smallest node
    after a number of rounds that grows with the logarithm of the longest path.
    Links with a null end, loops and repeated links have no effect.
    """
    links = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**31)).first()
        if found[0] == 0 or found == mark:
            break
        mark = found
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False)
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
