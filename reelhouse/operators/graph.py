"""Graph walks over an incidence table: vertices that share a group are linked.

The co-credit graph links two actors when they appear in the same title.
Materializing those links would emit every pair of a cast, so both
algorithms here work on the (vertex, group) incidence rows instead: one step
goes vertex -> group -> vertex through two equi-joins, and the cost of a
group is its size, not its size squared.

Both loops cut lineage every iteration with ``checkpoint()`` (written to the
shared checkpoint folder), so a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(incidence: DataFrame, vertex: str, group: str,
                         max_iterations: int = 200) -> DataFrame:
    """Label each vertex with the smallest vertex (binary order) of its connected component.

    Each round merges every vertex into the first one it meets through its
    groups, in an order by hash that keeps chains of merges short, and goes on
    with the merged vertices and the groups that still hold several of them.
    So the rounds shrink quickly.  Returns (vertex, component).
    """
    first_of = lambda c: F.min(F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("name")))["name"]
    links = incidence.select(vertex, group).distinct().checkpoint(eager=True)
    labels = links.select(vertex).distinct().withColumn("_label", F.col(vertex))
    links = links.where(F.col(vertex).isNotNull() & F.col(group).isNotNull()).select(F.col(vertex).alias("_node"), group)
    for _ in range(max_iterations):
        first = (links.groupBy(group).agg(first_of("_node").alias("_first"), F.count(F.lit(1)).alias("_nodes"))
                 .where("_nodes > 1").drop("_nodes"))
        near = links.join(first, group).groupBy("_node").agg(first_of("_first").alias("_to")).checkpoint(eager=True)
        if near.isEmpty():
            smallest = labels.groupBy("_label").agg(F.min(vertex).alias("component"))
            return labels.join(smallest, "_label").select(vertex, "component")
        further = near.select(F.col("_node").alias("_to"), F.col("_to").alias("_next"))
        merged = near.join(further, "_to").select("_node", F.col("_next").alias("_to")).checkpoint(eager=True)
        labels = (labels.join(merged, F.col("_label") == F.col("_node"), "left")
                  .select(vertex, F.coalesce("_to", "_label").alias("_label")).checkpoint(eager=True))
        links = links.join(merged, "_node").select(F.col("_to").alias("_node"), group).distinct().checkpoint(eager=True)
    raise RuntimeError(f"components did not converge in {max_iterations} rounds")


def hop_distances(incidence: DataFrame, vertex: str, group: str, source: str,
                  max_hops: int | None = None) -> DataFrame:
    """Fewest links from ``source`` to every reachable vertex (breadth-first, level by level).

    Each level expands the frontier through groups not yet used, then keeps
    vertices not yet reached.  Returns (vertex, hops); unreachable vertices
    are absent.
    """
    spark = incidence.sparkSession
    edges = incidence.select(vertex, group).distinct().checkpoint(eager=True)
    reached = spark.createDataFrame([(source, 0)], f"{vertex} string, hops int")
    reached = reached.join(edges.select(vertex).distinct(), vertex, "left_semi").checkpoint(eager=True)
    frontier = reached
    used_groups = edges.select(group).limit(0)
    level = 0
    while max_hops is None or level < max_hops:
        groups = (frontier.join(edges, vertex).select(group).distinct()
                  .join(used_groups, group, "left_anti").checkpoint(eager=True))
        level += 1
        nxt = (groups.join(edges, group).select(vertex).distinct()
               .join(reached.select(vertex), vertex, "left_anti")
               .withColumn("hops", F.lit(level)).checkpoint(eager=True))
        if nxt.isEmpty():
            break
        used_groups = used_groups.unionByName(groups).checkpoint(eager=True)
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return reached
