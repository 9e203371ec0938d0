"""Contract large directed graphs by removing low-degree nodes.

A node is replaced by shortcut edges from its predecessors to its successors. Each pass removes an
independent set of nodes, so no two are adjacent. A chain loses a third of its length per pass,
and the number of passes grows with the logarithm of the graph's size rather than with its depth.

Edges are rows with ``graph``, ``source``, ``target`` and ``weight`` columns. A null endpoint
represents a virtual node outside the graph.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.measures import count_where
from roomtally.sources.scratch import LoopState, materialize, staged_lookup

NODE_KEYS = ["graph", "node"]
_ENDPOINTS = ("source", "target")

# A pass that retains more than this fraction of the edges has reached the graph's dense core.
_MAX_REMAINING_RATIO = 0.95


@dataclass(frozen=True)
class ContractionLayer:
    """The edges incident to the nodes removed in one pass, each tagged with that ``node``."""

    links: DataFrame

    @property
    def incoming(self) -> DataFrame:
        return self.links.filter(~_is_node("source")).select(
            *NODE_KEYS, "source", "weight"
        )

    @property
    def outgoing(self) -> DataFrame:
        """Outgoing edges, with the weight of the node's self-loop, if any, as ``loop``."""
        self_loops = self.links.filter(F.col("source") == F.col("target"))
        out_edges = self.links.filter(~_is_node("target")).select(
            *NODE_KEYS, "target", "weight"
        )
        return out_edges.join(
            self_loops.select(*NODE_KEYS, F.col("weight").alias("loop")),
            NODE_KEYS,
            "left",
        )


def contract_graph(
    edges: DataFrame,
    shortcut_weight: Column,
    weight_agg: Callable[[str], Column],
    limit: int,
) -> tuple[DataFrame, list[ContractionLayer]]:
    """Return the remaining core edges and the contraction layers in reverse order of removal.

    ``shortcut_weight`` computes the weight of a path through a node from ``first`` (incoming),
    ``loop`` (self-loop) and ``weight`` (outgoing). ``weight_agg`` merges parallel edges. Contraction
    stops when every graph has at most ``limit`` edges, or the oversized graphs barely shrink.
    """
    loop, layers = LoopState(), []

    def merge_parallel_edges(df: DataFrame) -> tuple[DataFrame, int]:
        df = df.groupBy("graph", "source", "target").agg(
            weight_agg("weight").alias("weight")
        )
        materialized = loop.advance(df)
        oversized = materialized.groupBy("graph").count().filter(F.col("count") > limit)
        return materialized, oversized.agg(F.sum("count")).first()[0] or 0

    (edges, edge_count), previous_count = merge_parallel_edges(edges), float("inf")
    while 0 < edge_count < _MAX_REMAINING_RATIO * previous_count:
        with (
            staged_lookup(_find_contractible_nodes(edges)) as candidates,
            staged_lookup(
                _select_independent_set(candidates, edges, len(layers))
            ) as selected,
        ):
            joined = _join_endpoints(
                edges, selected.withColumn("taken", F.col("node")), "taken"
            )
            node = F.coalesce("source_taken", "target_taken").alias("node")
            tagged_edges = loop.advance(joined.select(*edges.columns, node))
        layers.insert(
            0,
            ContractionLayer(
                materialize(tagged_edges.filter(F.col("node").isNotNull()))
            ),
        )
        in_edges = layers[0].incoming.withColumnRenamed("weight", "first")
        shortcuts = in_edges.join(layers[0].outgoing, NODE_KEYS)
        remaining = tagged_edges.filter(F.col("node").isNull()).drop("node")
        previous_count = edge_count
        edges, edge_count = merge_parallel_edges(
            remaining.union(
                shortcuts.select("graph", "source", "target", shortcut_weight)
            )
        )
    return edges, layers


def _find_contractible_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes whose contraction adds no more edges than it removes, ignoring external edges."""
    is_internal = (F.col("source") != F.col("target")).alias("inner")
    endpoints = edges.select(
        "graph", is_internal, F.posexplode(F.array(*_ENDPOINTS)).alias("end", "node")
    )
    out_degree, in_degree = (
        count_where(F.col("inner") & (F.col("end") == index)) for index in (0, 1)
    )
    is_contractible = (out_degree * in_degree <= out_degree + in_degree).alias("cheap")
    return (
        endpoints.dropna(subset="node")
        .groupBy(NODE_KEYS)
        .agg(is_contractible)
        .filter("cheap")
    )


def _select_independent_set(
    candidates: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Return the candidates whose seeded hash is lower than that of every adjacent candidate."""
    neighbours = _join_endpoints(
        edges.filter(F.col("source") != F.col("target")), candidates, "cheap"
    )
    conflicts = neighbours.filter("source_cheap AND target_cheap")
    priorities = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in _ENDPOINTS
    ]
    deferred = conflicts.select("graph", F.greatest(*priorities)["node"].alias("node"))
    return candidates.join(deferred, NODE_KEYS, "left_anti").select(NODE_KEYS)


def _join_endpoints(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Left-join ``column`` from ``nodes`` onto the source and the target of each edge."""
    for endpoint in _ENDPOINTS:
        lookup = nodes.select(
            "graph",
            F.col("node").alias(endpoint),
            F.col(column).alias(f"{endpoint}_{column}"),
        )
        edges = edges.join(lookup, ["graph", endpoint], "left")
    return edges


def _is_node(endpoint: str) -> Column:
    return F.col(endpoint).eqNullSafe(F.col("node"))
