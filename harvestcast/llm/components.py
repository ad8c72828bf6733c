"""In-memory union-find, and distributed connected components for graphs too large for a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.sources.files import Scratch

MAX_EDGES_PER_TASK = 500_000


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to num_nodes - 1 to the smallest node in its component, given the edges (left, right)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(
    links: DataFrame, scratch: Scratch, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each endpoint of the (node, other) edges with the `root` of its connected component.

    While the edge count exceeds `max_edges_per_task`, each node is contracted into its minimum-hash neighbour.
    Each round removes a constant fraction of the nodes in any graph, including chains and stars. Union-find
    then resolves the remaining graph in a single task.
    """
    mapping_dfs = []
    links = scratch.table(links)
    while links.count() > max_edges_per_task:
        bidirectional_df = links.union(links.select("other", "node"))
        node_key, neighbour_key = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(mapping_dfs))).alias("order"),
                F.col(endpoint).alias("root"),
            )
            for endpoint in ("node", "other")
        )
        mapping_df = scratch.table(
            bidirectional_df.groupBy("node").agg(
                F.min(F.least(node_key, neighbour_key))["root"].alias("root")
            )
        )
        mapping_dfs.append(mapping_df)
        for _ in range(2):
            links = links.join(mapping_df, "node").select(
                F.col("other").alias("node"), F.col("root").alias("other")
            )
        canonical_edges_df = links.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        links = scratch.table(
            canonical_edges_df.filter(F.col("node") != F.col("other")).distinct()
        )

    node_type = links.schema["node"].dataType.simpleString()
    roots_df = (
        links.coalesce(1)
        .groupBy()
        .applyInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    )
    for mapping_df in reversed(mapping_dfs):
        roots_df = scratch.table(update_roots(mapping_df, roots_df))
    return roots_df


def update_roots(labelled_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each `root` with its new root from `roots_df`, leaving unmatched roots unchanged."""
    updates_df = roots_df.select(
        F.col("node").alias("root"), F.col("root").alias("later")
    )
    return (
        labelled_df.join(updates_df, "root", "left")
        .withColumn("root", F.coalesce("later", "root"))
        .select(labelled_df.columns)
    )


def _find_local_roots(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*links["node"].chunks, *links["other"].chunks]
    ).dictionary_encode()
    nodes, (left, right) = endpoints.dictionary, endpoints.indices.to_numpy().reshape(
        2, -1
    )
    return pa.table(
        {"node": nodes, "root": nodes.take(union_find(len(nodes), left, right))}
    )
