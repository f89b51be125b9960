"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that can be reached), for every node with a link.

    `links` has a and b. In each round a node takes the smallest component among its own and its
    neighbours'. What it finds also goes to the component that it leaves, and so to all its nodes, and
    every node takes its component's own component. Even a chain ends after about as many rounds as
    its length has binary digits."""
    edges = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "components")
    found = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = edges.join(found, edges.b == found.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = written(found.join(near, found.node == near.a).select("node", F.col("component").alias("before"), F.least("component", "near").alias("low")), "components")
        moved = lower.where("low < before").groupBy("before").agg(F.min("low").alias("moved"))
        joined = lower.join(moved, "before", "left").select("node", "before", F.least("low", "moved").alias("component"))
        above = joined.select(F.col("node").alias("up"), F.col("component").alias("top"))
        after = written(joined.join(above, joined.component == above.up, "left").select(
            "node", "before", F.least("component", "top").alias("component")), "components")
        found = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return found
