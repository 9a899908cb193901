"""Actor communities and degrees of separation in the co-credit graph.

Vertices are the distinct actor names of the cast links except the ``''``
and ``Unknown`` placeholders; two names are linked when they share a title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components, hop_distances
from reelhouse.operators.ranking import count_by, top_k

PLACEHOLDERS = ("", "Unknown")


def credited(actor_map: DataFrame) -> DataFrame:
    """Cast links of real names only."""
    return actor_map.where(~F.col("actor_name").isin(*PLACEHOLDERS))


def collaboration_components(actor_map: DataFrame) -> DataFrame:
    """Per actor: its community (smallest name reachable) and the community's size."""
    labels = connected_components(credited(actor_map), "actor_name", "show_id")
    sizes = count_by(labels, ["component"], "component_size")
    return labels.join(sizes, "component").select("actor_name", "component", "component_size")


def most_credited_actor(actor_map: DataFrame) -> str | None:
    """The real name with the most cast links, ties to the smallest name."""
    top = top_k(count_by(credited(actor_map), ["actor_name"]), "total_titles", 1).first()
    return None if top is None else top.actor_name


def actor_distance(actor_map: DataFrame, source: str | None = None) -> DataFrame:
    """Hops from ``source`` (default: the most credited actor) to every reachable actor."""
    links = credited(actor_map)
    source = source if source is not None else most_credited_actor(actor_map)
    if source is None:
        return links.select("actor_name", F.lit(0).alias("hops")).limit(0)
    return hop_distances(links, "actor_name", "show_id", source).select("actor_name", "hops")
