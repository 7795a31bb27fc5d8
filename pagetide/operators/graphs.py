"""Graph algorithms built on joins and aggregations, with no limit on graph size or depth."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.plans.lineage import materialize, stage

# Number of Arrow batches a task holds in memory at once: two million edges by default.
_BATCHES_PER_CHUNK = 200
_ITERATIONS_PER_STAGE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges ``(a, b)`` between integer IDs.

    Each iteration contracts the graph. Edges are partitioned evenly, so a high-degree node is
    spread across tasks. Every node is merged into the node with the lowest random priority that
    it can reach within any task. On average, an iteration removes at least a quarter of the
    nodes regardless of topology, and far more when each task sees much of the graph. The label
    is the ID of an arbitrary node in the component.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not (contractions and edges.isEmpty()):
        representatives = LookupTable(
            stage(_assign_representatives(edges, seed=len(contractions)))
        )
        contractions.append(representatives.rows)
        for endpoint in ("a", "b"):
            joined = representatives.join_to(
                edges.withColumnRenamed(endpoint, "node"), ["node"]
            )
            edges = joined.drop("node").withColumnRenamed("component", endpoint)
        edges = _deduplicate_edges(edges)

    labels = contractions.pop()
    for mapping in reversed(contractions):
        joined = LookupTable(labels.toDF("component", "final")).join_to(
            mapping, ["component"], "left"
        )
        labels = stage(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(normalized.where("a != b").distinct())


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            a, b, *hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Index nodes by ascending priority, so a component's lowest index is its representative.
            priorities, first_indices, node_indices = np.unique(
                np.concatenate(hashes), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            local_edges = node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while local_edges.size:
                np.minimum.at(root, local_edges.max(axis=0), local_edges.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                local_edges = root[local_edges]
                local_edges = local_edges[:, local_edges[0] != local_edges[1]]
            columns = {
                "node": nodes,
                "leader": nodes[root],
                "priority": priorities[root],
            }
            yield pa.record_batch(columns)

    symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange("a", "b")
    # For a given seed the hash is one-to-one on 64-bit IDs, so no two nodes share a priority.
    hashed = symmetric_edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), col) for col in "ab")
    )
    return (
        hashed.mapInArrow(
            find_local_components, "node bigint, leader bigint, priority bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "priority").alias("component"))
    )


def resolve_link_chains(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow each ``node``'s single ``target`` within its ``scope`` to a terminal node.

    Adds the terminal node as ``end`` and the path length as ``hops``; both are null if the path
    enters a cycle. Uses pointer jumping: each iteration doubles the length of unresolved paths.
    It is safe to stop when an iteration resolves none, because any longer terminating path
    would contain a shorter one that resolves in that iteration.
    """
    join_keys = [*scope, "end"]
    initial = {
        "end": F.col("target"),
        "hops": F.lit(1).cast("bigint"),
        "finished": F.lit(False),
    }
    paths = stage(links.withColumns(initial))
    unresolved_count = paths.count()
    while unresolved_count:
        successors = paths.select(
            *scope,
            F.col("node").alias("end"),
            *(F.col(name).alias(f"next_{name}") for name in initial),
        )
        extended = LookupTable(successors).join_to(
            paths.where(~F.col("finished")), join_keys, "left"
        )
        extended = extended.withColumns(
            {
                "end": F.coalesce("next_end", "end"),
                "hops": F.col("hops") + F.zeroifnull("next_hops"),
                "finished": F.coalesce("next_finished", F.lit(True)),
            }
        )
        paths = stage(paths.where("finished").union(extended.select(paths.columns)))
        previous_count = unresolved_count
        unresolved_count = paths.where(~F.col("finished")).count()
        if unresolved_count == previous_count:
            break
    result_cols = {
        name: F.when(F.col("finished"), F.col(name)) for name in ("end", "hops")
    }
    return paths.withColumns(result_cols).drop("finished")


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` after ``steps`` iterations.

    ``edges`` has the columns ``(source, target, weight)``.
    """
    transitions = stage(_build_transitions(nodes, edges, damping))
    # Initialize the scores from the virtual teleport node's uniform distribution.
    scores = transitions.where("source.node IS NULL").select("target", "share")
    for step in range(1, steps + 1):
        contributions = transitions.join(scores.toDF("source", "score"), "source")
        scores = contributions.groupBy("target").agg(
            F.expr("sum(score * share) AS score")
        )
        if step % _ITERATIONS_PER_STAGE == 0:
            scores = stage(scores)
    return (
        scores.toDF("name", "score").select("name.node", "score").dropna(subset="node")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return the ``share`` of its score each ``source`` sends to each ``target`` per iteration.

    Uniformly distributed mass (teleportation and the scores of dangling nodes) is routed
    through a virtual teleport node with a null ID. Each iteration is then a single join and sum,
    with no global total to collect. Endpoints are wrapped in structs to make the join null-safe.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    edge_transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "source", "target", (damping * F.col("weight") / F.col("out")).alias("share")
    )
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    from_teleport = nodes.select(
        F.col("node").alias("target"), uniform_share.alias("share")
    )
    to_nodes = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)
    teleport_share = F.when(F.col("out").isNull(), 1.0).otherwise(1 - damping)
    to_teleport = (
        to_nodes.join(nodes, F.col("target") == F.col("node"))
        .groupBy("source")
        .agg(F.sum(F.col("share") * teleport_share).alias("share"))
    )
    endpoints = (
        F.struct(F.col(name).alias("node")).alias(name) for name in ("source", "target")
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True).select(
        *endpoints, "share"
    )
