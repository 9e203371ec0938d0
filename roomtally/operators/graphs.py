"""Compute node depths and strongly connected components for many directed graphs.

A graph that fits in one task is processed locally. A larger one is contracted until it fits, in a
logarithmic number of passes regardless of depth. Only a core that is both too large and too dense
to contract stays distributed, where minimum values are propagated along its short paths.
"""

import heapq
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.operators.contraction import NODE_KEYS, ContractionLayer, contract_graph
from roomtally.operators.groups import (
    GroupTransform,
    dispatch_by_group_size,
    join_totals,
)
from roomtally.sources.scratch import LoopState, materialize

MAX_LOCAL_EDGES = 500_000

# Adjacency map: node -> {neighbour: edge weight}.
Neighbours = Mapping[str | None, dict[str, int]]


def describe_nodes(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Describe each ``node`` of each ``graph``, given distinct ``source`` to ``target`` edges.

    An edge with a null source marks an entry node, and every node must be reachable from one.
    ``depth`` is the minimum number of edges from an entry node. ``component`` is the smallest
    node ID in the node's strongly connected component, and ``size`` is that component's node
    count. ``on_cycle`` is true if a path leads from the node back to itself.
    """
    weight = F.col("source").isNotNull().cast("int").alias("weight")
    links = materialize(edges.select("graph", "source", "target", weight))
    nodes = _describe_by_size(
        links, max_local_edges, partial(_describe_by_contraction, limit=max_local_edges)
    )
    nodes = materialize(nodes)
    components = nodes.groupBy("graph", "member").agg(
        F.min("node").alias("component"), F.count("*").cast("int").alias("size")
    )
    self_loops = links.where(F.col("source") == F.col("target")).withColumnRenamed(
        "target", "node"
    )
    on_cycle = (F.col("size") > 1) | F.col("source").isNotNull()
    return join_totals(
        nodes.join(self_loops, NODE_KEYS, "left"), components, ["graph", "member"]
    ).select(*NODE_KEYS, "depth", "component", "size", on_cycle.alias("on_cycle"))


def _describe_by_size(
    links: DataFrame, limit: int, large_transform: GroupTransform
) -> DataFrame:
    """Return each node's ``depth`` and its component's representative as ``member``."""

    def describe_in_task(df: DataFrame) -> DataFrame:
        schema = "graph string, node string, depth int, member string"
        return df.groupBy("graph").applyInPandas(_describe_locally, schema)

    return dispatch_by_group_size(
        links, ["graph"], F.count("*"), limit, describe_in_task, large_transform
    )


def _describe_locally(links: pd.DataFrame) -> pd.DataFrame:
    """Compute depths with Dijkstra's algorithm and components with Kosaraju's algorithm."""
    successors = defaultdict(dict)
    predecessors = defaultdict(dict)
    for source, target, weight in zip(
        links["source"], links["target"], links["weight"]
    ):
        if pd.isna(source):
            successors[None][target] = weight
        else:
            successors[source][target] = predecessors[target][source] = weight

    graph = links["graph"][0]
    depths = _shortest_distances(successors[None], successors)
    root_by_node: dict[str, str] = {}
    for root in reversed(_dfs_postorder(successors[None], successors)):
        root_by_node |= dict.fromkeys(
            _shortest_distances({root: 0}, predecessors, avoid=root_by_node), root
        )
    return pd.DataFrame(
        (graph, node, depths[node], member) for node, member in root_by_node.items()
    )


def _shortest_distances(
    initial_distances: dict[str, int],
    neighbours: Neighbours,
    avoid: Container[str] = (),
) -> dict[str, int]:
    distances: dict[str, int] = {}
    queue = sorted((distance, node) for node, distance in initial_distances.items())
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances and node not in avoid:
            distances[node] = distance
            for neighbour, weight in neighbours[node].items():
                heapq.heappush(queue, (distance + weight, neighbour))
    return distances


def _dfs_postorder(start_nodes: Iterable[str], neighbours: Neighbours) -> list[str]:
    """Return the reachable nodes in depth-first postorder."""
    postorder, visited = [], set()
    stack = [(node, False) for node in start_nodes]
    while stack:
        node, finished = stack.pop()
        if finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in neighbours[node])
    return postorder


def _describe_by_contraction(links: DataFrame, limit: int) -> DataFrame:
    core, layers = contract_graph(links, F.col("first") + F.col("weight"), F.min, limit)
    loop = LoopState()
    nodes = loop.advance(_describe_by_size(core, limit, _describe_by_joins))
    for layer in layers:
        nodes = loop.advance(nodes.union(_restore_layer(layer, nodes)))
    return nodes


def _restore_layer(layer: ContractionLayer, nodes: DataFrame) -> DataFrame:
    """Compute the depth and component of each node removed in ``layer``.

    A node joins the component it has edges both from and to, or else forms a singleton component.
    """
    sources, targets = (
        nodes.withColumnRenamed("node", endpoint) for endpoint in ("source", "target")
    )
    predecessors = layer.incoming.join(sources, ["graph", "source"], "left")
    successors = layer.outgoing.join(targets, ["graph", "target"])
    shared_components = predecessors.select(*NODE_KEYS, "member").intersect(
        successors.select(*NODE_KEYS, "member")
    )
    depths = predecessors.groupBy(NODE_KEYS).agg(
        F.min(F.zeroifnull("depth") + F.col("weight")).alias("depth")
    )
    return depths.join(shared_components, NODE_KEYS, "left").select(
        *NODE_KEYS, "depth", F.coalesce("member", "node")
    )


def _describe_by_joins(links: DataFrame) -> DataFrame:
    internal_edges = materialize(links.where(F.col("source").isNotNull()))
    entry_nodes = links.where(F.col("source").isNull()).select(
        "graph", "target", "weight"
    )
    depths = _propagate_min(
        entry_nodes.toDF(*NODE_KEYS, "value"),
        internal_edges,
        F.col("value") + F.col("weight"),
    )
    return depths.toDF(*NODE_KEYS, "depth").join(
        _strongly_connected_components(depths.select(NODE_KEYS), internal_edges),
        NODE_KEYS,
    )


def _strongly_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label strongly connected components by iteratively pruning the edges between them.

    Nodes in a component share the same minimum ancestor and minimum descendant, so an edge whose
    endpoints differ in either can be dropped. Once the two are equal, they identify the component.
    """
    initial_labels = nodes.withColumn("value", F.col("node"))
    loop = LoopState()
    while True:
        reversed_edges = links.select("graph", "target", "source").toDF(
            "graph", "source", "target"
        )
        ancestors = _propagate_min(initial_labels, links, F.col("value")).toDF(
            "graph", "node", "up"
        )
        descendants = _propagate_min(
            initial_labels, reversed_edges, F.col("value")
        ).toDF("graph", "node", "down")
        labels = ancestors.join(descendants, ["graph", "node"])
        if labels.where(F.col("up") != F.col("down")).isEmpty():
            return ancestors.withColumnRenamed("up", "member")
        links = loop.advance(
            links.join(labels.withColumnRenamed("node", "source"), ["graph", "source"])
            .join(
                labels.withColumnRenamed("node", "target"),
                ["graph", "target", "up", "down"],
            )
            .select("graph", "source", "target")
        )


def _propagate_min(
    initial_values: DataFrame, links: DataFrame, message_expr: Column
) -> DataFrame:
    """Return the minimum ``value`` reaching each node. Only newly decreased values are propagated."""
    loop = LoopState()
    state = initial_values.withColumn("fell", F.lit(True))
    while not state.where("fell").isEmpty():
        messages = (
            state.where("fell")
            .withColumnRenamed("node", "source")
            .join(links, ["graph", "source"])
            .select(
                "graph",
                F.col("target").alias("node"),
                message_expr.alias("value"),
                "fell",
            )
        )
        state = loop.advance(
            state.withColumn("fell", F.lit(False))
            .unionByName(messages)
            .groupBy("graph", "node")
            .agg(F.min(F.struct("value", "fell")).alias("lowest"))
            .select("graph", "node", "lowest.*")
        )
    return state.drop("fell")
