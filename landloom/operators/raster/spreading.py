"""Label propagation between adjacent map cells, with no distance limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.grid import pack_cell, unpack_cell
from landloom.kernels.spreading import (
    LabelSelector,
    lowest,
    most_common,
    propagate_labels_in_block,
)
from landloom.operators.raster.patches import BLOCK_CELLS
from landloom.operators.relational import apply_join_hint, summarize
from landloom.sources.namespace import create_literal_df
from landloom.sources.scratch import materialize_measured, release

BLOCK_KEYS = ["block_x", "block_y"]
# Storage is partitioned by sheet, a group of 4x4 blocks.
SHEET_SHIFT = 2


def compute_distance_to_class(
    land_use: DataFrame, class_id: int, block_size: int = BLOCK_CELLS
) -> DataFrame:
    """Compute each mapped cell's shortest-path distance to a class, and the nearest target ``goal_px, goal_py``.

    Paths cross mapped cells only. Ties go to the northernmost target, then the westernmost. The distance and both
    coordinates are null if no target is reachable.
    """
    seed_label = F.when(F.col("class_id") == class_id, pack_cell("px", "py"))
    propagated = propagate_labels(
        land_use.select("px", "py", "class_id", seed_label.alias("label")),
        lowest,
        block_size,
    )
    return propagated.select(
        "px", "py", "class_id", "steps", *unpack_cell("label", "goal_px", "goal_py")
    )


def fill_gaps(
    land_use: DataFrame, cells: DataFrame, block_size: int = BLOCK_CELLS
) -> DataFrame:
    """Fill unmapped ``cells`` by majority vote of their neighbours, expanding the map one cell outward per step."""
    all_cells = land_use.select("px", "py", "class_id").unionByName(
        cells.select("px", "py"), allowMissingColumns=True
    )
    filled = propagate_labels(
        summarize(all_cells, ["px", "py"], label="max(class_id)"),
        most_common,
        block_size,
    )
    return filled.selectExpr("px", "py", "label AS class_id", "steps")


def propagate_labels(
    cells: DataFrame, choose: LabelSelector, block_size: int = BLOCK_CELLS
) -> DataFrame:
    """Fill each null ``label`` from the cell's 4-connected neighbours that are one step closer to a seed.

    Seeds are the initially labelled cells. Adds ``steps``, the distance to the nearest seed; both it and the label stay
    null if no seed is reachable. Each block propagates labels locally, given the boundary cells of adjacent blocks. An
    iteration therefore moves a label across a whole block and activates only the blocks next to a change. Cells and
    boundary cells are partitioned by sheet, so an iteration reads and writes only the sheets on its frontier.
    """
    cells, metrics = materialize_measured(
        _assign_blocks(cells, block_size, "px", "py"),
        filed_by="sheet",
        one_block="min(block_x) <=> max(block_x) AND min(block_y) <=> max(block_y)",
    )
    boundary_store = _BoundaryCellStore(cells)
    active_cells = None if metrics["one_block"] else cells
    halo = boundary_store.of([])
    while active_cells is not None:
        propagated = _settle(active_cells, halo, choose, block_size).select(
            "px", "py", "label", "steps"
        )
        on_boundary = f"steps IS NOT NULL AND (pmod(px + 1, {block_size}) <= 1 OR pmod(py + 1, {block_size}) <= 1)"
        sheets, change_count = boundary_store.update(
            _route_to_adjacent_blocks(propagated.filter(on_boundary), block_size)
        )
        halo = boundary_store.of(sheets)
        active_blocks = apply_join_hint(
            halo.filter("changed").select(*BLOCK_KEYS), change_count
        )
        halo = halo.join(active_blocks, BLOCK_KEYS, "semi")
        active_cells = (
            cells.filter(F.col("sheet").isin(sheets)).join(
                active_blocks, BLOCK_KEYS, "semi"
            )
            if change_count
            else None
        )
    return _settle(cells, boundary_store.of(boundary_store.sheets), choose, block_size)


class _BoundaryCellStore:
    """Tracks the labelled boundary cells adjacent to each block.

    A sheet's rows are stored in the scratch table of the last iteration that updated it.
    """

    def __init__(self, cells: DataFrame):
        schema = "px int, py int, block_x long, block_y long, label long, steps int, changed boolean, sheet long"
        self._none = create_literal_df(cells.sparkSession, [], schema)
        self._tables: dict[DataFrame, set[int]] = {}

    @property
    def sheets(self) -> list[int]:
        return [
            sheet for table_sheets in self._tables.values() for sheet in table_sheets
        ]

    def of(self, sheets: Sequence[int]) -> DataFrame:
        parts = [
            table.filter(F.col("sheet").isin(matching_sheets))
            for table, table_sheets in self._tables.items()
            if (matching_sheets := table_sheets.intersection(sheets))
        ]
        return reduce(DataFrame.unionByName, parts, self._none)

    def update(self, updates: DataFrame) -> tuple[list[int], int]:
        """Upsert boundary cells. Return the sheets that have ``changed`` rows and the number of those rows."""
        updates, update_metrics = materialize_measured(
            updates, sheets="collect_set(sheet)"
        )
        combined = self.of(update_metrics["sheets"]).unionByName(
            updates, allowMissingColumns=True
        )
        merged = summarize(
            combined,
            ["px", "py", *BLOCK_KEYS, "sheet"],
            old="max(struct(label, steps)) FILTER (WHERE changed IS NOT NULL)",
            new="max_by(struct(label, steps), changed IS NULL)",
        )
        new_table, merge_metrics = materialize_measured(
            merged.selectExpr(
                "px", "py", *BLOCK_KEYS, "new.*", "NOT new <=> old AS changed", "sheet"
            ),
            filed_by="sheet",
            sheets="collect_set(IF(changed, sheet, NULL))",
            changes="count_if(changed)",
        )
        remaining = {
            table: sheets.difference(update_metrics["sheets"])
            for table, sheets in self._tables.items()
        }
        release(updates, *(table for table, sheets in remaining.items() if not sheets))
        self._tables = {
            table: sheets for table, sheets in remaining.items() if sheets
        } | {new_table: set(update_metrics["sheets"])}
        return list(merge_metrics["sheets"]), merge_metrics["changes"]


def _assign_blocks(cells: DataFrame, size: int, px: str, py: str) -> DataFrame:
    blocks = cells.selectExpr(
        "*", f"floor(({px}) / {size}) AS block_x", f"floor(({py}) / {size}) AS block_y"
    )
    return blocks.withColumn(
        "sheet", pack_cell(*(f"({axis} >> {SHEET_SHIFT})" for axis in BLOCK_KEYS))
    )


def _route_to_adjacent_blocks(edges: DataFrame, size: int) -> DataFrame:
    """Emit each boundary cell once per adjacent block that it shares a side with, keyed by that block."""
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)"
        for dx, dy in ((-1, 0), (1, 0), (0, -1), (0, 1))
    )
    return (
        _assign_blocks(
            edges.selectExpr("*", f"inline(array({offsets}))"),
            size,
            "px + dx",
            "py + dy",
        )
        .filter(f"block_x != floor(px / {size}) OR block_y != floor(py / {size})")
        .drop("dx", "dy")
    )


def _settle(
    cells: DataFrame, outside: DataFrame, choose: LabelSelector, size: int
) -> DataFrame:
    schema = cells.selectExpr("*", "int(NULL) AS steps").schema
    return (
        cells.groupBy(*BLOCK_KEYS)
        .cogroup(outside.groupBy(*BLOCK_KEYS))
        .applyInArrow(
            lambda key, block, halo: propagate_labels_in_block(
                key, block, halo, size, choose
            ),
            schema,
        )
        .drop(*BLOCK_KEYS, "sheet")
    )
