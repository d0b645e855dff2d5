"""Connected components of the subgraph within a single block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def connected_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the minimum node ID in their component, given edges ``(a[i], b[i])``."""
    root = np.arange(num_nodes)
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def label_block(edges: pa.Table) -> pa.Table:
    """Label each node in a block's edge list with the minimum node ID reachable within the block."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    root = connected_components(nodes.size, *np.split(endpoints, 2))
    return pa.table(
        {
            "block": edges["block"].take(np.zeros_like(root)),
            "node": nodes,
            "root": nodes[root],
        }
    )
