"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Every round gives each node the smallest name among its neighbours and then
    the name that this name itself has, so long chains shorten by half. Only
    the count of changes reaches the driver.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    names = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        names = saved(names, "components")
        heard = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = names.join(heard, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("was"), F.least("component", "heard").alias("near")
        )
        jump = names.select(F.col("node").alias("_via"), F.col("component").alias("_far"))
        moved = saved(
            nearer.join(jump, F.col("near") == F.col("_via"), "left").select("node", "was", F.least("near", "_far").alias("component")),
            "components",
        )
        names = moved.select("node", "component")
        if not moved.where(F.col("was") != F.col("component")).count():
            return names
