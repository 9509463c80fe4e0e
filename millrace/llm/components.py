"""Connected components over an edge list of 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.frames import materialise
from millrace.operators.graphs import connected_components

EDGE_SCHEMA = "high long, low long"

_EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(
    edges_df: DataFrame, edges_per_task: int = _EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the component's minimum id.

    Each task first contracts a bounded subset of the edges locally, which shortens the paths that
    the distributed iterations have to traverse.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            np.array([batch["high"].to_numpy(), batch["low"].to_numpy()])
            for batch in batches
        )
        return map(link_batch, contract_edges(edge_batches))

    edges_df = materialise(edges_df.select("high", "low"))
    num_partitions = edges_df.count() // edges_per_task + 1
    return connected_components(
        edges_df.coalesce(num_partitions).mapInArrow(contract_batches, EDGE_SCHEMA)
    )


def link_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert an edge array of shape ``(2, n)`` to a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch({"high": edges.max(axis=0), "low": edges.min(axis=0)})


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Contract edges into star graphs with the same connectivity, using a bounded buffer."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(np.hstack(buffer))


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(num_nodes)
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        left, right = labels[left], labels[right]
    return labels


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    ids, node_indices = np.unique(edges, return_inverse=True)
    roots = ids[label_components(len(ids), *node_indices.reshape(2, -1))]
    return np.array([ids, roots])[:, ids != roots]
