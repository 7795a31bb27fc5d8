"""Tests for graph algorithms on edge-case topologies, using multiple tasks and no broadcasts."""

import random
from itertools import pairwise

import pytest

from pagetide.operators.graphs import (
    connected_components,
    compute_pagerank,
    resolve_link_chains,
)
from pagetide.sources.inputs import literal_rows
from tests import brute_force


def test_connected_components_on_long_path_star_and_random_edges(spark, large_cluster):
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(400), 400)))
    star_edges = [(-(2**63), leaf) for leaf in range(1000, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges = path_edges + star_edges + random_edges + path_edges[:20]
    labels = connected_components(
        literal_rows(spark, "a bigint, b bigint", edges)
    ).collect()
    components = brute_force.group_by_key(labels, lambda row: row["component"]).values()
    expected = sorted(map(sorted, brute_force.components(edges)))
    assert (
        sorted(sorted(row["node"] for row in rows) for rows in components) == expected
    )


def test_resolves_chains_of_any_depth_and_detects_cycles(spark, large_cluster):
    chain = {("a", node): ("a", node + 1) for node in range(19)}
    cyclic_graph = {
        ("b", node): ("b", target) for node, target in enumerate([1, 2, 0, 3, 0, 4, 99])
    }
    targets = chain | cyclic_graph
    rows = [(site, node, target) for (site, node), (_, target) in targets.items()]
    links_df = literal_rows(spark, "site string, node bigint, target bigint", rows)
    resolved_rows = resolve_link_chains(links_df, ["site"]).collect()
    assert len(resolved_rows) == len(targets)
    for row in resolved_rows:
        end, hops = brute_force.resolve_chain(targets, (row.site, row.node))
        assert (row.end, row.hops) == (end and end[1], hops)


def test_pagerank_redistributes_dangling_node_scores_uniformly(spark, large_cluster):
    edge_weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1}
    sites = ["a", "b", "c", "alone"]
    nodes_df = literal_rows(spark, "node string", [(site,) for site in sites])
    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges_df = literal_rows(spark, "source string, target string, weight bigint", rows)
    scores = dict(compute_pagerank(nodes_df, edges_df, steps=3, damping=0.85).collect())
    assert scores == pytest.approx(
        brute_force.pagerank_scores(sites, edge_weights, steps=3)
    )
