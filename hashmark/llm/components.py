"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import materialize

EDGE_SCHEMA = "id long, root long"
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Given undirected (`id`, `root`) edges, return each `id` with the minimum id in its component as `root`.

    The roots themselves get no row. Each step is an aggregation and a join, so adjacency lists are never
    collected, and even a chain converges in a logarithmic number of steps. Between steps, the edges are
    materialized and coalesced to about `local_links` per task, and each task contracts its edges in memory.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk := _take_batches(batches, local_links):
            yield _to_star_edges(pa.Table.from_batches(chunk))

    while True:
        edges = materialize(edges.select("id", "root"), "links")
        n_tasks = max(math.ceil(edges.count() / local_links), 1)
        edges = materialize(
            edges.coalesce(n_tasks).mapInArrow(contract_edges, EDGE_SCHEMA),
            "merged-links",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given in-memory edges between nodes indexed from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, node_indices = np.unique(
        np.concatenate((edges["id"], edges["root"])), return_inverse=True
    )
    roots = ids[local_connected_components(len(ids), *node_indices.reshape(2, -1))]
    return pa.record_batch({"id": ids[roots != ids], "root": roots[roots != ids]})


def _take_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> list[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows - len(batch)) <= 0:
            break
    return buffer


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, is_below)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_below").alias("is_below"), F.count("*").alias("n_links")
    )
    return degrees.filter("is_below = 1 AND n_links > 1").count() == 0


def _with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
    min_roots = edges.groupBy(F.col("id").alias(join_key)).agg(
        F.min(edges["root"]).alias("lowest")
    )
    return null_safe_join(edges, min_roots, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_root(edges, "root")
        .select("id", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    child_id = F.when(F.col("root") == F.col("lowest"), F.col("id")).otherwise(
        F.col("root")
    )
    return _with_min_root(edges, "id").select(
        child_id.alias("id"), F.col("lowest").alias("root")
    )
