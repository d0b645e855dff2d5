"""Assemble boundary chains into rings using list ranking by pointer jumping (Wyllie 1979)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landloom.kernels.components import connected_components

NONE = -1


def join_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive ``(shape, id, next, path)`` chains within each batch.

    Closed chains are emitted as simple rings with an ``area``. The rest are emitted as merged chains with a null area.
    """
    for chains in filter(len, batches):
        ids = chains["id"].to_numpy()
        next_ids = chains["next"].to_numpy()
        id_order = np.argsort(ids)
        match = id_order[np.searchsorted(ids, next_ids, sorter=id_order) % ids.size]
        order, offsets = _traverse_paths(np.where(ids[match] == next_ids, match, NONE))

        paths = chains["path"].take(order)
        first = order[offsets[:-1]]
        last = order[offsets[1:] - 1]
        merged_paths = pa.ListArray.from_arrays(
            paths.offsets.take(offsets), paths.values
        )
        shape = chains["shape"].take(first)
        is_closed = ids[first] == next_ids[last]
        columns = {
            "shape": shape,
            "id": ids[first],
            "next": next_ids[last],
            "area": pa.nulls(first.size, pa.float64()),
        }
        yield pa.record_batch({**columns, "path": merged_paths}).filter(~is_closed)
        if is_closed.any():
            path_idx, area, rings = _split_simple_rings(merged_paths.filter(is_closed))
            null_ids = pa.nulls(path_idx.size, pa.int64())
            ring_shape = shape.filter(is_closed).take(path_idx)
            yield pa.record_batch(
                {
                    "shape": ring_shape,
                    "id": null_ids,
                    "next": null_ids,
                    "area": area,
                    "path": rings,
                }
            )


def close_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`join_chains` to rows that each contain all the ``chains`` of one closed path."""
    return join_chains(
        pa.RecordBatch.from_struct_array(batch["chains"].flatten()) for batch in batches
    )


def _traverse_paths(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the traversal order and offsets of disjoint paths and cycles. Each cycle starts at its minimum node."""
    nodes = np.arange(successor.size)
    linked = nodes[successor != NONE]
    component = connected_components(nodes.size, linked, successor[linked])
    predecessor = nodes.copy()
    predecessor[successor[linked]] = linked
    cycle_heads = np.setdiff1d(component, component[successor == NONE])
    predecessor[cycle_heads] = cycle_heads
    rank = (predecessor != nodes).astype(np.int64)
    while rank[predecessor].any():
        rank = rank + rank[predecessor]
        predecessor = predecessor[predecessor]
    order = np.lexsort((rank, component))
    return order, np.append(np.flatnonzero(rank[order] == 0), nodes.size)


def _split_simple_rings(
    paths: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split closed paths at repeated vertices and return each ring's path index, signed area and vertices.

    Each ring starts and ends at its minimum vertex. Collinear vertices on horizontal or vertical segments are dropped.
    """
    vertices = paths.flatten()
    path_idx = paths.value_parent_indices().to_numpy()
    x, y = (vertices.field(axis).to_numpy() for axis in "xy")
    visits = np.lexsort((y, x, path_idx))
    is_new_vertex = (
        (np.diff(path_idx[visits]) != 0)
        | (np.diff(x[visits]) != 0)
        | (np.diff(y[visits]) != 0)
    )
    previous_visit = _cyclic_shift_indices(
        np.flatnonzero(np.concatenate([[True], is_new_vertex, [True]])), -1
    )
    # At each vertex, the ring follows the outgoing edge from the path's previous visit to that vertex.
    successor = np.argsort(visits)[
        _cyclic_shift_indices(paths.offsets.to_numpy(), 1)[visits]
    ]
    order, offsets = _traverse_paths(previous_visit[successor])

    ring = visits[order]
    pred = ring[_cyclic_shift_indices(offsets, -1)]
    succ = ring[_cyclic_shift_indices(offsets, 1)]
    origin = np.repeat(ring[offsets[:-1]], np.diff(offsets))
    cross_products = (x[ring] - x[origin]) * (y[succ] - y[origin]) - (
        x[succ] - x[origin]
    ) * (y[ring] - y[origin])
    is_corner = ~(
        (x[pred] == x[ring]) & (x[ring] == x[succ])
        | (y[pred] == y[ring]) & (y[ring] == y[succ])
    )
    ends = np.cumsum(is_corner)[offsets[1:] - 1]
    ring_vertices = vertices.take(np.insert(ring[is_corner], ends, ring[offsets[:-1]]))
    rings = pa.ListArray.from_arrays(
        np.append(0, ends) + np.arange(offsets.size), ring_vertices
    )
    return (
        path_idx[ring[offsets[:-1]]],
        np.add.reduceat(cross_products, offsets[:-1]) / 2,
        rings,
    )


def _cyclic_shift_indices(offsets: np.ndarray, shift: int) -> np.ndarray:
    """Return each element's index advanced by ``shift``, wrapping around within its contiguous group."""
    sizes = np.diff(offsets)
    start = np.repeat(offsets[:-1], sizes)
    size = np.repeat(sizes, sizes)
    return start + (np.arange(start.size) - start + shift) % size
