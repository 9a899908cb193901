"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node in ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours, and then
    its label's own label, so that long chains shorten by half.  Every round is
    stored; labels never pass through the driver.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "_near").alias("component"), F.col("component").alias("_old"))
        nearer = stage(nearer)
        jump = nearer.select(F.col("node").alias("_n"), F.col("component").alias("_jump"))
        after = stage(nearer.join(jump, nearer["component"] == jump["_n"]).select(
            "node", F.least("component", "_jump").alias("component"), "_old"))
        labels = after.select("node", "component")
        if after.where("component <> _old").isEmpty():
            return labels
