"""Graph operators against brute force: an exact linear solve for PageRank
and union-find for components."""

from __future__ import annotations

import os

import numpy as np

from tripflow.plans.zone_graph import zone_edges
from tripflow import jobs
from tripflow.operators.graph import connected_components, edge_nodes, pagerank, weighted_edges

# A small graph with odd parts: a self-loop, a node with no out-edges,
# repeated pairs, a long chain and an isolated self-trip node.
PAIRS = (
    [(1, 2), (1, 2), (2, 1), (2, 3), (3, 3), (3, 4)]
    + [(10, 11), (11, 12), (12, 13), (13, 14), (14, 15), (15, 16), (16, 17)]
    + [(9, 9), (20, 5), (5, 21), (21, 20)]
)


def exact_pagerank(pairs, damping=0.85):
    nodes = sorted({u for p in pairs for u in p})
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in pairs:
        w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else np.full(n, 1.0 / n)
    # r = (1-d)/n + d * M^T r  ->  (I - d M^T) r = (1-d)/n
    r = np.linalg.solve(np.eye(n) - damping * m.T, np.full(n, (1 - damping) / n))
    return {u: r[index[u]] for u in nodes}


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in pairs:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {u: find(u) for u in list(parent)}


def _edges(spark, pairs):
    return weighted_edges(spark.createDataFrame(pairs, "a long, b long"), "a", "b")


def test_pagerank_matches_linear_solve(spark):
    edges = _edges(spark, PAIRS)
    got = {r["node"]: r["score"] for r in pagerank(edge_nodes(edges), edges).collect()}
    want = exact_pagerank(PAIRS)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in want:
        assert abs(got[u] - want[u]) <= 1e-5 * want[u]


def test_components_match_union_find(spark):
    edges = _edges(spark, PAIRS)
    got = {r["node"]: r["component"] for r in connected_components(edge_nodes(edges), edges).collect()}
    assert got == union_find(PAIRS)


def test_zone_graph_on_trips(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pairs = [
        (r["pu_location_id"], r["do_location_id"])
        for r in jobs._valid(spark, root).select("pu_location_id", "do_location_id").collect()
    ]
    ranks = {r["location_id"]: r["score"] for r in jobs.zone_flow_rank(spark, root).collect()}
    want = exact_pagerank(pairs)
    assert ranks.keys() == want.keys()
    assert max(abs(ranks[u] - want[u]) / want[u] for u in want) < 1e-5
    components = {r["location_id"]: r["component_id"] for r in jobs.zone_components(spark, root).collect()}
    assert components == union_find(pairs)


def test_edges_are_counted_once(spark, capsys):
    """What follows reads the kept edges, not the trips."""
    trips = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (None, 1)], "pu_location_id int, do_location_id int")
    edges = zone_edges(trips)
    edges.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(map(tuple, edges.collect())) == [(1, 2, 2), (2, 1, 1)]
