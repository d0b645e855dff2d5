"""Breadth-first label propagation within a square block of cells."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

NO_CANDIDATE = np.iinfo(np.int64).max
UNREACHED = -1

# Selects one label per cell from the candidate labels of its 4-connected neighbours.
LabelSelector = Callable[[np.ndarray], np.ndarray]


def lowest(offers: np.ndarray) -> np.ndarray:
    """Select the lowest candidate label for each cell."""
    return offers.min(axis=1)


def most_common(offers: np.ndarray) -> np.ndarray:
    """Select the most frequent candidate label for each cell, breaking ties by the lowest label."""
    offers = np.sort(offers, axis=1)
    counts = (offers[:, :, None] == offers[:, None, :]).sum(axis=2) * (
        offers != NO_CANDIDATE
    )
    return offers[np.arange(len(offers)), counts.argmax(axis=1)]


def propagate_labels_in_block(
    key: tuple[pa.Scalar, pa.Scalar],
    cells: pa.Table,
    halo: pa.Table,
    size: int,
    select_label: LabelSelector,
) -> pa.Table:
    """Compute each cell's ``steps`` and ``label`` by BFS from the block's labelled cells and the reached halo cells."""
    width = size + 4
    neighbour_offsets = np.array([-1, 1, -width, width])
    left, top = (index.as_py() * size - 2 for index in key)
    cell_idx, halo_idx = (
        (t["py"].to_numpy() - top) * width + (t["px"].to_numpy() - left)
        for t in (cells, halo)
    )
    is_seed = cells["label"].is_valid().to_numpy()

    steps = np.full(width**2, UNREACHED, np.int32)
    label = np.full(width**2, NO_CANDIDATE)
    steps[cell_idx[is_seed]], label[cell_idx[is_seed]] = (
        0,
        cells["label"].drop_null().to_numpy(),
    )
    steps[halo_idx], label[halo_idx] = (
        halo["steps"].to_numpy(),
        halo["label"].to_numpy(),
    )
    unvisited = np.zeros(width**2, bool)
    unvisited[cell_idx[~is_seed]] = True

    # A halo cell enters the frontier when the search depth reaches its step count.
    frontier, step = cell_idx[is_seed], 0
    while frontier.size or halo_idx.size:
        if not frontier.size:
            step = steps[halo_idx].min()
        enters_frontier = steps[halo_idx] == step
        neighbours = (
            np.concatenate([frontier, halo_idx[enters_frontier]])[:, None]
            + neighbour_offsets
        ).ravel()
        frontier = np.unique(neighbours[unvisited[neighbours]])
        halo_idx = halo_idx[~enters_frontier]
        sources = frontier[:, None] + neighbour_offsets
        label[frontier] = select_label(
            np.where(steps[sources] == step, label[sources], NO_CANDIDATE)
        )
        step += 1
        steps[frontier], unvisited[frontier] = step, False

    unreached = steps[cell_idx] == UNREACHED
    labelled = cells.drop_columns("label").append_column(
        "label", pa.array(label[cell_idx], mask=unreached)
    )
    return labelled.append_column("steps", pa.array(steps[cell_idx], mask=unreached))
