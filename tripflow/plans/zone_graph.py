"""The zone graph: zones as nodes, valid trips as weighted directed edges.

Edges come from one partial aggregate over the trips, so their number is
bounded by the number of distinct zone pairs, not by the number of trips;
the iterative algorithms then run on that edge table alone. It is kept, since they
use it several times and the trips should be read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import NODE, checkpointed, connected_components, edge_nodes, pagerank, weighted_edges


def zone_edges(valid: DataFrame) -> DataFrame:
    """(src, dst, weight): valid trips from pickup zone to dropoff zone."""
    trips = valid.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return checkpointed(weighted_edges(trips, "pu_location_id", "do_location_id"))


def zone_flow_rank(valid: DataFrame) -> DataFrame:
    """PageRank of each zone over trip counts (self-trips included), damping 0.85."""
    edges = zone_edges(valid)
    ranks = pagerank(edge_nodes(edges), edges, damping=0.85)
    return ranks.select(F.col(NODE).cast("bigint").alias("location_id"), F.col("score").cast("double"))


def zone_components(valid: DataFrame) -> DataFrame:
    """Connected components of the undirected trip graph, labelled by their
    smallest zone id."""
    edges = zone_edges(valid)
    labels = connected_components(edge_nodes(edges), edges)
    return labels.select(
        F.col(NODE).cast("bigint").alias("location_id"), F.col("component").cast("bigint").alias("component_id")
    )
