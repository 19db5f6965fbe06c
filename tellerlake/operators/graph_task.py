"""Label the connected components of a graph that fits in one task.

The module imports nothing from this package, so that it can be serialized with the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a ``(2, n)`` edge array and the smallest node reachable from each."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges ``(a, b)`` to ``(node, component)``, using a member node as the component ID."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, roots = components(np.concatenate(edges, axis=1))
        yield pa.record_batch({"node": nodes, "component": roots})
