"""Graph analytics over an edge list held as DataFrames.

Both algorithms are iterative joins and aggregations; every few rounds the
working frame is checkpointed to the shared checkpoint folder, which cuts
the lineage (a lost executor recomputes from the last checkpoint, not from
the first round) and keeps the plans small. Only one number per round, the
convergence measure, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

NODE = "node"
SRC = "src"
DST = "dst"
WEIGHT = "weight"


def weighted_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, weight): how often each directed pair occurs.

    The count is a partial aggregate, so each task ships at most one row per
    pair it saw, however many rows share a pair.
    """
    return pairs.groupBy(F.col(src).alias(SRC), F.col(dst).alias(DST)).agg(F.count(F.lit(1)).alias(WEIGHT))


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Every id that is an endpoint of an edge, once."""
    return edges.select(F.col(SRC).alias(NODE)).union(edges.select(F.col(DST).alias(NODE))).distinct()


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed once and kept in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _scalar(df: DataFrame, column: Column):
    return df.agg(column.alias("v")).first()["v"]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    rounds_per_check: int = 10,
) -> DataFrame:
    """PageRank by power iteration: (node, score), scores summing to one.

    ``edges`` holds (src, dst, weight); a node's out-weights are normalised
    to transition probabilities. The rank of nodes without out-edges is
    spread evenly over all nodes, and every node gets the teleport share
    (1 - damping) / N.

    The spread goes through one extra sink node: every node without
    out-edges links to the sink, and the sink links to every node with
    probability 1 / N, passing on what it received one round earlier. The
    fixed point is the same, and each round reads the previous ranks once,
    so ``rounds_per_check`` rounds form one linear plan between checkpoints.
    Iteration stops when the largest change of a score over those rounds,
    relative to the score, falls below ``tolerance``.
    """
    nodes = checkpointed(nodes.select(F.col(NODE)).distinct())
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.max(NODE).alias("top")).first()
    n = stats["n"]
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    sink = stats["top"] + 1
    out_weight = edges.groupBy(SRC).agg(F.sum(WEIGHT).alias("out_weight"))
    moves = edges.join(out_weight, SRC).select(SRC, DST, (F.col(WEIGHT) / F.col("out_weight")).alias("p"))
    to_sink = nodes.join(out_weight.select(F.col(SRC).alias(NODE)), NODE, "left_anti").select(
        F.col(NODE).alias(SRC), F.lit(sink).cast(nodes.schema[NODE].dataType).alias(DST), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(F.lit(sink).cast(nodes.schema[NODE].dataType).alias(SRC), F.col(NODE).alias(DST), F.lit(1.0 / n).alias("p"))
    transitions = checkpointed(moves.union(to_sink).union(from_sink))
    all_nodes = checkpointed(nodes.union(nodes.sparkSession.range(1).select(F.lit(sink).cast(nodes.schema[NODE].dataType).alias(NODE))))
    is_sink = F.col(NODE) == F.lit(sink)
    teleport = (1.0 - damping) / n

    ranks = all_nodes.select(NODE, F.when(is_sink, F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("score"))
    while True:
        previous = ranks
        for _ in range(rounds_per_check):
            flow = (
                ranks.join(transitions, ranks[NODE] == transitions[SRC])
                .groupBy(F.col(DST).alias(NODE))
                .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            )
            inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
            ranks = all_nodes.join(flow, NODE, "left").select(
                NODE, F.when(is_sink, inflow).otherwise(F.lit(teleport) + F.lit(damping) * inflow).alias("score")
            )
        ranks = checkpointed(ranks)
        change = _scalar(
            ranks.alias("new").join(previous.alias("old"), NODE).where(~F.col(f"new.{NODE}").eqNullSafe(F.lit(sink))),
            F.max(F.abs(F.col("new.score") - F.col("old.score")) / F.col("new.score")),
        )
        if change is None or change < tolerance:
            # Rank still in transit through the sink is spread like teleport
            # mass, so the returned scores sum to one.
            found = ranks.where(~is_sink)
            total = _scalar(found, F.sum("score"))
            return found.select(NODE, (F.col("score") / F.lit(total)).alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): each node labelled with the smallest id reachable
    from it over undirected edges; a node without edges is its own component.

    Uses the alternating large-star / small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014), which need
    O(log^2 n) rounds on any graph instead of one round per unit of
    diameter. Each round works on edges (hi, lo) with lo < hi; at the fixed
    point every edge joins a node to its component's smallest id.
    """
    nodes = nodes.select(F.col(NODE)).distinct()
    current = checkpointed(
        edges.where(F.col(SRC) != F.col(DST))
        .select(F.greatest(SRC, DST).alias("hi"), F.least(SRC, DST).alias("lo"))
        .distinct()
    )
    state = _summary(current)
    while True:
        current = checkpointed(_small_star(_large_star(current)))
        previous, state = state, _summary(current)
        if state == previous:
            break
    labels = current.groupBy(F.col("hi").alias(NODE)).agg(F.min("lo").alias("component"))
    return nodes.join(labels, NODE, "left").select(NODE, F.coalesce(F.col("component"), F.col(NODE)).alias("component"))


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal sets."""
    sums = (F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.sum(F.xxhash64("lo", "hi", F.lit(1)).cast("decimal(38,0)")))
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest id among itself
    and its neighbours."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of
    them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, "hi")
    others = linked.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    selves = smallest.select("hi", F.col("m").alias("lo"))
    return others.union(selves).distinct()
