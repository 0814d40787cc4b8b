"""Find connected components by repeated graph contraction.

Tasks process bounded chunks of edges and label each local component with one of its vertices.
Vertices that appear in several chunks link those labels, forming a much smaller graph that is
solved recursively. Labels are chosen by a different hash at each level, so the expected number of
levels is logarithmic regardless of the vertex ids.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from strandwork.plans.batches import map_chunks
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import materialize, store

EDGES_PER_SHARE = 250_000
SHARES_PER_TASK = 32


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), level: int = 0
) -> DataFrame:
    """Return the ``vertex`` and its ``component`` for every edge endpoint in ``a`` and ``b``.

    Ids are 64-bit integers, and each component is labelled with one of its vertices. ``near`` is a
    locality hint: edges with equal values in those columns tend to land in the same partition,
    which reduces the number of levels without changing the components.
    """
    edge_table = store(edges)
    chunk_count = math.ceil(edge_table.row_count / EDGES_PER_SHARE)
    if chunk_count <= 1:
        return materialize(_find_local_components(edge_table.rows.coalesce(1), level))

    # Sort so that a retried task produces the same chunks and component labels.
    sort_keys = [*near, "a", "b"]
    symmetric_edges = edge_table.rows.selectExpr(
        *near, "stack(2, a, b, b, a) AS (a, b)"
    )
    partition_count = max(
        min(chunk_count, full_width(edges)), chunk_count // SHARES_PER_TASK
    )
    sorted_edges = symmetric_edges.repartitionByRange(
        partition_count, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    local_components = _find_local_components(sorted_edges, level)
    # A vertex has at most one row per chunk here, regardless of its degree.
    vertex_window = Window.partitionBy("vertex").orderBy(
        xxhash64("component", lit(level))
    )
    label_columns = {
        "chosen": first("component").over(vertex_window),
        "place": row_number().over(vertex_window),
    }
    labelled = materialize(local_components.withColumns(label_columns))
    contracted_edges = (
        labelled.filter("component != chosen")
        .selectExpr("component AS a", "chosen AS b")
        .distinct()
    )
    merged_labels = connected_components(contracted_edges, level=level + 1).toDF(
        "chosen", "merged"
    )
    return (
        labelled.filter("place = 1")
        .join(materialize_lookup(merged_labels), "chosen", "left")
        .select("vertex", coalesce("merged", "chosen").alias("component"))
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges using union-find with pointer jumping; return each vertex's lowest connected id."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_components(edges: DataFrame, level: int) -> DataFrame:
    ranks = (
        xxhash64(endpoint, lit(level)).alias(f"rank_{endpoint}") for endpoint in "ab"
    )
    ranked_edges = edges.select("a", "b", *ranks)
    schema = "vertex bigint, component bigint"
    return map_chunks(
        ranked_edges, _label_components, schema, chunk_rows=2 * EDGES_PER_SHARE
    )


def _label_components(edges: pa.Table) -> pa.Table:
    """Label each component with its lowest-ranked vertex."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    vertices, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    vertices = vertices[rank_order]
    a, b = np.argsort(rank_order)[inverse_idx].reshape(2, -1)
    roots = union_roots(np.arange(len(vertices)), a, b)
    return pa.table({"vertex": vertices, "component": vertices[roots]})
