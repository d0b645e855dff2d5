"""Smooth a class map, and label and polygonize its connected patches.

The map is partitioned into square blocks of bounded size, each with a halo of neighbouring cells. Blocks are processed
independently, and only results that cross block boundaries are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from landloom.functions.grid import corners_to_polygon, unpack_cell
from landloom.functions.wkt import polygon_to_wkt
from landloom.kernels.blocks import Block, majority_filter, patch_fragments
from landloom.operators.components import BLOCK_GROWTH, connected_components
from landloom.operators.relational import repartition_evenly, summarize
from landloom.operators.rings import trace_rings
from landloom.settings import Grid
from landloom.sources.scratch import materialize_measured

BLOCK_CELLS = 256

_FRAGMENT_SCHEMA = (
    "fragment bigint, class_id bigint, cell_count bigint, border_sides bigint, min_px int, max_px int, max_py int,"
    " seams array<bigint>"
)
_BORDERS_SCHEMA = "borders array<struct<px1:int,py1:int,px2:int,py2:int>>"


def cells_to_runs(land_use: DataFrame) -> DataFrame:
    """Convert each cell to a run of length one, as ``(px, py, length, class_id)``."""
    return land_use.selectExpr("px", "py", "1 AS length", "class_id")


def apply_majority_filter(runs: DataFrame, block_size: int = BLOCK_CELLS) -> DataFrame:
    """Apply one pass of a 3x3 majority filter to the mapped cells.

    In a tie, a cell keeps its class if it is among the tied classes; otherwise the lowest class ID is chosen.
    """
    schema = (
        "px int, py int, class_id bigint, neighbor_count int, smoothed_class_id bigint"
    )
    return _apply_per_block(runs, block_size, majority_filter, schema)


def measure_patches(runs: DataFrame, block_size: int = BLOCK_CELLS) -> DataFrame:
    """Return the anchor cell, size, perimeter and extent of each patch (a 4-connected component of one class)."""
    return _aggregate_by_patch(
        _label_fragments(runs, block_size, with_borders=False),
        border_sides="sum(border_sides)",
        min_px="min(min_px)",
        max_px="max(max_px)",
        max_py="max(max_py)",
    ).drop("patch")


def outline_patches(
    runs: DataFrame, grid: Grid, block_size: int = BLOCK_CELLS
) -> DataFrame:
    """Convert each patch to a ``wkt`` polygon, including its holes.

    Rings are traced independently. Only completed rings are aggregated, which the patch's row must hold anyway.
    """
    fragments = _label_fragments(runs, block_size, with_borders=True)
    # py increases southward, so it must be the first axis for the coordinate system to be right-handed.
    borders = fragments.selectExpr("patch", "inline(borders)").toDF(
        "shape", "y1", "x1", "y2", "x2"
    )
    outlines = summarize(
        trace_rings(borders, block_size).withColumnRenamed("shape", "patch"),
        ["patch"],
        corner_count="sum(size(path) - 1)",
        rings="transform(sort_array(collect_list(path)), it -> transform(it, v -> struct(v.y AS x, v.x AS y)))",
    )
    return (
        _aggregate_by_patch(fragments)
        .join(outlines, "patch")
        .withColumn("polygon", corners_to_polygon("rings", grid))
        .withColumn("wkt", polygon_to_wkt("polygon"))
        .drop("patch", "rings", "polygon")
    )


def _apply_per_block(
    runs: DataFrame, block_size: int, kernel: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    replicated = runs.selectExpr(
        "px",
        "py",
        "length",
        "class_id",
        f"explode(sequence(floor((px - 1) / {block_size}), floor((px + length) / {block_size}))) AS block_x",
    ).selectExpr(
        "*",
        f"explode(sequence(floor((py - 1) / {block_size}), floor((py + 1) / {block_size}))) AS block_y",
    )
    blocks = repartition_evenly(replicated, "block_x", "block_y").groupBy(
        "block_x", "block_y"
    )
    return blocks.applyInArrow(
        lambda key, table: kernel(Block(key, table, block_size)), schema
    )


def _label_fragments(runs: DataFrame, block_size: int, with_borders: bool) -> DataFrame:
    """Find the patch fragments in each block and assign the same ``patch`` ID to connected fragments."""
    schema = (
        f"{_FRAGMENT_SCHEMA}, {_BORDERS_SCHEMA}" if with_borders else _FRAGMENT_SCHEMA
    )
    fragments, metrics = materialize_measured(
        _apply_per_block(
            runs,
            block_size,
            partial(patch_fragments, with_borders=with_borders),
            schema,
        ),
        seams="sum(size(seams))",
    )
    if not metrics["seams"]:
        return fragments.selectExpr("*", "fragment AS patch")

    parent_block_size = block_size * BLOCK_GROWTH
    edges = fragments.select("fragment", "seams", *unpack_cell("fragment")).selectExpr(
        "fragment AS a",
        "explode(seams) AS b",
        f"array(px div {parent_block_size}, py div {parent_block_size}) AS block",
    )
    joined = fragments.join(
        connected_components(edges).withColumnRenamed("node", "fragment"),
        "fragment",
        "left",
    )
    return joined.selectExpr("*", "coalesce(component, fragment) AS patch")


def _aggregate_by_patch(fragments: DataFrame, **extra_aggregates: str) -> DataFrame:
    aggregates = {
        "class_id": "min(class_id)",
        "cell_count": "sum(cell_count)",
        **extra_aggregates,
    }
    patches = summarize(fragments, ["patch"], anchor="min(fragment)", **aggregates)
    return patches.select(
        "patch", *unpack_cell("anchor", "anchor_px", "anchor_py"), *aggregates
    )
