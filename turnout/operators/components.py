"""Connected components by iterative graph contraction, suitable for graphs of any diameter."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from turnout.operators.skew import skew_safe_join
from turnout.schemas import struct_of
from turnout.sources.scratch import materialize

# Approximate number of edges a task holds in memory, regardless of graph size or node degrees.
EDGES_PER_TASK = 250_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node``'s ``component`` (its smallest reachable node) and component ``size``.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. Each iteration partitions the edges
    evenly and merges every node into the minimum-rank node reachable within any one partition.
    Ranks are hashes salted per iteration, so even a path of ascending ids shrinks by a constant
    fraction. The number of iterations is therefore logarithmic, and each runs on a smaller graph.
    """
    merge_maps = []
    for iteration in count():
        edges = materialize(_normalize_edges(edges), "edges")
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if not num_partitions:
            break
        partitioned = (
            edges.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        merge_maps.append(
            materialize(_find_merge_targets(partitioned, iteration), "merges")
        )
        edges = _relabel(_relabel(edges, "a", merge_maps[-1]), "b", merge_maps[-1])

    roots = nodes.select("node", col("node").alias("target"))
    if merge_maps:
        root_map = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            root_map = materialize(_relabel(merge_map, "target", root_map), "merges")
        roots = _relabel(roots, "target", root_map)
    roots = materialize(roots, "roots")
    component_stats = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(roots, component_stats, ["target"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.where(col("a") != col("b"))
    return without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the minimum-rank ``target`` reachable within one edge partition."""

    def hash_rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration))

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        edges_pdf = pd.concat(batches)
        endpoints = np.concatenate([edges_pdf["a"], edges_pdf["b"]])
        ranks = np.concatenate([edges_pdf["rank_a"], edges_pdf["rank_b"]])
        nodes_by_rank = pd.Index(endpoints[ranks.argsort()]).unique()
        a, b = nodes_by_rank.get_indexer(endpoints).reshape(2, -1)
        parent = np.arange(len(nodes_by_rank))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        yield pd.DataFrame({"node": nodes_by_rank, "target": nodes_by_rank[parent]})

    node_type = edges.schema["a"].dataType
    ranked = edges.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
    local_roots = ranked.mapInPandas(
        find_local_components, struct_of(node=node_type, target=node_type)
    )
    return local_roots.groupBy("node").agg(
        min_by("target", hash_rank("target")).alias("target")
    )


def _relabel(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets. Unmapped nodes are unchanged."""
    targets = merge_map.select(
        col("node").alias(column), col("target").alias("_merged")
    )
    joined = skew_safe_join(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
