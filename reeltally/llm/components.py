"""Distributed connected components for graphs that need not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from reeltally.sources.scratch import Workspace

LINKED_NODES = "node long, root long, n_links long"

# Number of edges a task contracts at a time (roughly 100 MB of memory).
CONTRACTED_EDGES = 1_000_000


def summarize_links(
    adjacency: np.ndarray,
    nodes: tuple[np.ndarray, np.ndarray],
    copies: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Reduce a 0/1 adjacency matrix to one `LINKED_NODES` row per linked node.

    ``nodes`` holds the node ids of the matrix's rows and columns, and ``copies`` the number of
    identical items each node represents. An output row has the smallest reachable node id and the
    number of directly linked items, so a dense cluster yields one row per node, not per pair.
    """
    node_ids, inverse = np.unique(np.concatenate(nodes), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    left = inverse[rows]
    right = inverse[len(adjacency) + columns]
    n_links = np.bincount(left, copies[1][columns], len(node_ids))
    n_links += np.bincount(right, copies[0][rows], len(node_ids))
    roots = _find_component_roots(left, right, len(node_ids))
    linked = n_links > 0
    return pa.record_batch(
        {
            "node": node_ids[linked],
            "root": node_ids[roots[linked]],
            "n_links": n_links[linked].astype(np.int64),
        }
    )


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``links`` has rows of (node, root) with root <= node, and should already be materialized.
    Each task first contracts its partition of the links into stars. Then the large-star and
    small-star steps of Kiveris et al. (2014) alternate. They never add edges, and converge in a
    number of steps that is polylogarithmic in the component size.
    """
    n_tasks = math.ceil((links.count() + 1) / CONTRACTED_EDGES)
    edges = links.filter("root < node").select("node", "root").coalesce(n_tasks)
    edges = workspace.store(edges.mapInArrow(_contract_edges, edges.schema))
    min_root = F.min("root").alias("lowest")
    while not _is_star_forest(edges):
        parents = aggregate_for_skew_join(edges, "node", min_root).withColumnRenamed(
            "node", "root"
        )
        edges = edges.join(parents, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        new_node = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        edges = edges.join(
            aggregate_for_skew_join(edges, "node", min_root), "node"
        ).select(new_node.alias("node"), col("lowest").alias("root"))
        edges = workspace.store(edges.distinct())
    return edges


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to ``rows`` despite key skew.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by a
    struct-wrapped key forces it to reshuffle the small side instead of reusing its partitioning.
    """
    aggregated = rows.groupBy(struct(key).alias("wrapped")).agg(*aggregates)
    return aggregated.withColumn(key, col("wrapped")[key]).drop("wrapped")


def with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_link_count(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` to (node, copies) rows: links per item, including its exact duplicates."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return nodes.join(link_counts, "node", "left").withColumn("n_links", n_links)


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
        endpoints = np.stack([column.to_numpy() for column in edges.columns])
        node_ids, inverse = np.unique(endpoints, return_inverse=True)
        roots = node_ids[_find_component_roots(*inverse, len(node_ids))]
        return pa.record_batch(
            {"node": node_ids[roots < node_ids], "root": roots[roots < node_ids]}
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CONTRACTED_EDGES:
            yield contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield contract_to_stars(pa.Table.from_batches(buffer))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("n_edges")
    )
    return degrees.filter("side = 0 AND n_edges > 1").count() == 0
