"""Distributed connected components using graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from freightlens.runtime import register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, staging: StagingArea, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each node.

    ``edges`` has two id columns; self-loops are ignored. Each iteration selects half of the nodes
    as roots by hash and merges their non-root neighbours into them. This shrinks the graph by a
    constant factor regardless of topology, until the remaining edges fit in a single task.
    """
    edges = staging.scratch(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while edges.count() > task_links:
        mapping = staging.scratch(_assign_roots(edges, seed=len(mappings)))
        contracted = _relabel_endpoint(
            _relabel_endpoint(edges, "a", mapping), "b", mapping
        )
        edges = staging.scratch(_deduplicate_edges(contracted))
        mappings.append(mapping)

    roots = edges.coalesce(1).mapInArrow(_find_local_components, "node long, root long")
    if not mappings:
        return staging.scratch(roots.toDF("doc_id", "component_id"))
    for mapping in reversed(mappings):
        roots = staging.scratch(roots)
        roots = roots.union(_relabel_endpoint(mapping.toDF("a", "b"), "b", roots))
    roots = staging.scratch(roots.union(roots.select("root", "root")).distinct())
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    components = roots.join(staging.scratch(component_ids), "root")
    return staging.scratch(
        components.select(col("node").alias("doc_id"), "component_id")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a < b").distinct()


def _assign_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Select roots by hash and map each other ``node`` to its smallest adjacent ``root``, if any."""
    is_selected = {name: xxhash64(name, lit(seed)) >= 0 for name in ("node", "root")}
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "root")
    candidates = symmetric_edges.filter(is_selected["root"] & ~is_selected["node"])
    return candidates.groupBy("node").agg(F.min("root").alias("root"))


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, roots: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its root, if it has one."""
    joined = edges.join(roots.toDF(endpoint_col, "root"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, coalesce("root", endpoint_col)).select(
        "a", "b"
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
