"""Connected components using distributed union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shelfcast.llm.arrays import mix64
from shelfcast.operators.joins import join_summary
from shelfcast.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id in its connected component.

    ``edges`` has non-null node id columns ``left`` and ``right``. Each task runs union-find on a
    bounded partition of the edges. When tasks assign different roots to the same node, those roots
    are connected in a smaller graph that is solved recursively. No task has to hold an entire
    component, regardless of its size.
    """
    roots = find_roots(edges, edges_per_task)
    component_ids = roots.groupBy("root").agg(F.min("id").alias("component"))
    return join_summary(roots, component_ids, ["root"], "inner").select(
        "id", "component"
    )


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``n_nodes - 1``, return the smallest node in its component."""
    parent = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def find_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Like ``connected_components``, but label each component with an arbitrary ``root`` node."""
    edges = materialize(edges.select("left", "right"))
    n_tasks = math.ceil(edges.count() / edges_per_task)
    if n_tasks <= 1:
        return materialize(_union_find_per_partition(edges.coalesce(1), level))

    # Range partitioning colocates a node's edges but still splits high-degree nodes across tasks.
    partitioned_edges = edges.repartitionByRange(n_tasks, "left", "right")
    local_roots = materialize(_union_find_per_partition(partitioned_edges, level))
    min_roots = materialize(
        local_roots.groupBy("id").agg(F.min("root").alias("chosen"))
    )
    conflicts = local_roots.join(min_roots, "id").filter(
        F.col("root") != F.col("chosen")
    )
    root_edges = conflicts.select("chosen", "root").toDF("left", "right").distinct()
    resolved_roots = find_roots(root_edges, edges_per_task, level + 1).toDF(
        "chosen", "root"
    )
    return min_roots.join(resolved_roots, "chosen", "left").select(
        "id", coalesce("root", "chosen").alias("root")
    )


def _union_find_per_partition(edges: DataFrame, level: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        ]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays, axis=1).ravel()
        # Choose roots by hash, or a chain of increasing ids would shrink by only one node per level.
        priorities = mix64(endpoints.view(np.uint64) + np.uint64(level))
        _, first_indices, nodes = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        ids = endpoints[first_indices]
        yield pa.record_batch(
            {"id": ids, "root": ids[union_find(len(ids), *nodes.reshape(2, -1))]}
        )

    return edges.mapInArrow(find_local_roots, "id bigint, root bigint")
