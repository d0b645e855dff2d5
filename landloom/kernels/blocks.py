"""Neighbourhood operations on a square block of a class map with a one-cell halo.

The input is run-length encoded: each run covers ``length`` cells of one ``class_id``, east from ``px`` on row ``py``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from landloom.kernels.components import connected_components

UNMAPPED = 0


class Block:
    """A block's mapped cells in row-major order, with neighbour lookups."""

    def __init__(self, key: tuple[pa.Scalar, pa.Scalar], runs: pa.Table, size: int):
        left, top = (index.as_py() * size for index in key)
        px, py, length, classes = (
            runs[name].to_numpy() for name in ("px", "py", "length", "class_id")
        )
        deltas = np.zeros((size + 2, size + 3), np.int64)
        deltas[py - top + 1, np.maximum(px - left + 1, 0)] += classes
        deltas[py - top + 1, np.minimum(px - left + 1 + length, size + 2)] -= classes
        self.grid = deltas.cumsum(axis=1)[:, :-1]
        self.y, self.x = np.nonzero(self.grid[1:-1, 1:-1] != UNMAPPED)
        self.px, self.py = (self.x + left).astype(np.int32), (self.y + top).astype(
            np.int32
        )
        self.class_id = self.beside(0, 0)

    def beside(self, dx: int, dy: int) -> np.ndarray:
        return self.grid[self.y + 1 + dy, self.x + 1 + dx]

    def alike(self, dx: int, dy: int) -> np.ndarray:
        return self.beside(dx, dy) == self.class_id

    def packed(self, cells: np.ndarray, dx: int = 0, dy: int = 0) -> np.ndarray:
        """Return packed BIGINT keys for ``cells`` shifted by ``(dx, dy)``, matching the Spark-side encoding."""
        return ((self.py[cells].astype(np.int64) + dy) << 32) | (
            self.px[cells].astype(np.int64) + dx + 2**31
        )


def majority_filter(block: Block) -> pa.Table:
    """Find the most common class in each cell's 3x3 window. Ties prefer the cell's own class, then the lowest ID."""
    window = np.stack([block.beside(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    classes = np.setdiff1d(block.grid, [UNMAPPED])
    scores = np.stack(
        [
            2 * (window == class_id).sum(axis=0) + (block.class_id == class_id)
            for class_id in classes
        ]
    )
    return pa.table(
        {
            "px": block.px,
            "py": block.py,
            "class_id": block.class_id,
            "neighbor_count": (window != UNMAPPED).sum(axis=0, dtype=np.int32),
            "smoothed_class_id": classes[scores.argmax(axis=0)],
        }
    )


def patch_fragments(block: Block, with_borders: bool) -> pa.Table:
    """Return one row per 4-connected component of same-class cells in the block, keyed by its first cell.

    Where a patch crosses a block boundary, both fragments list the eastern or southern cell in ``seams``.
    """
    last = block.grid.shape[0] - 3
    east, west, south, north = (
        block.alike(*offset) for offset in ((1, 0), (-1, 0), (0, 1), (0, -1))
    )
    cell_index = np.zeros_like(block.grid)
    cell_index[block.y, block.x] = np.arange(block.x.size)
    left = np.flatnonzero(east & (block.x < last))
    upper = np.flatnonzero(south & (block.y < last))
    lower = cell_index[block.y[upper] + 1, block.x[upper]]
    roots = connected_components(
        block.x.size, np.concatenate([left, upper]), np.concatenate([left + 1, lower])
    )
    first_cells, fragment = np.unique(roots, return_inverse=True)

    def reduce_by_fragment(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = values[first_cells]
        reducer.at(result, fragment, values)
        return result

    def collect_by_fragment(cells: list[np.ndarray], values: pa.Array) -> pa.Array:
        fragment_idx = fragment[np.concatenate(cells)]
        offsets = np.concatenate(
            [[0], np.bincount(fragment_idx, minlength=first_cells.size).cumsum()]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.take(np.argsort(fragment_idx))
        )

    crossings = [
        (np.flatnonzero(east & (block.x == last)), 1, 0),
        (np.flatnonzero(south & (block.y == last)), 0, 1),
        (np.flatnonzero(west & (block.x == 0) | north & (block.y == 0)), 0, 0),
    ]
    seams = pa.array(
        np.concatenate([block.packed(*crossing) for crossing in crossings])
    )
    columns = {
        "fragment": block.packed(first_cells),
        "class_id": block.class_id[first_cells],
        "cell_count": np.bincount(fragment),
        "border_sides": np.bincount(
            fragment, 4 - np.sum([east, west, south, north], axis=0)
        ).astype(np.int64),
        "min_px": reduce_by_fragment(np.minimum, block.px),
        "max_px": reduce_by_fragment(np.maximum, block.px),
        "max_py": reduce_by_fragment(np.maximum, block.py),
        "seams": collect_by_fragment([cells for cells, _, _ in crossings], seams),
    }
    if with_borders:
        columns["borders"] = collect_by_fragment(*_boundary_segments(block))
    return pa.table(columns)


def _boundary_segments(block: Block) -> tuple[list[np.ndarray], pa.Array]:
    """Extract the block's straight boundary segments, oriented anticlockwise, with a representative cell for each."""
    segment_cells, segments = [], []
    for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
        cells = np.flatnonzero(~block.alike(dx, dy))
        fixed, varying = (
            (block.px[cells], block.py[cells])
            if dx
            else (block.py[cells], block.px[cells])
        )
        order = np.lexsort((varying, fixed))
        cells = cells[order]
        fixed = fixed[order]
        varying = varying[order]
        breaks = np.ones(cells.size + 1, bool)
        breaks[1:-1] = (
            (np.diff(fixed) != 0)
            | (np.diff(varying) != 1)
            | (np.diff(block.class_id[cells]) != 0)
        )
        line = fixed[breaks[:-1]] + (dx + dy > 0)
        start, end = (varying[breaks[:-1]], varying[breaks[1:]] + 1)[:: dy - dx]
        fields = [line, start, line, end] if dx else [start, line, end, line]
        segment_cells.append(cells[breaks[:-1]])
        segments.append(
            pa.StructArray.from_arrays(fields, ["px1", "py1", "px2", "py2"])
        )
    return segment_cells, pa.concat_arrays(segments)
