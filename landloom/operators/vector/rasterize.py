"""Rasterize polygons to the grid cells whose centres they cover.

A scanline algorithm fills each row as 64-cell bitmasks, so the cost scales with a polygon's boundary plus 1/64 of its
area, and no per-cell point-in-polygon test is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions import geometry, grid
from landloom.functions.grid import WORD_CELLS, WORD_SHIFT
from landloom.operators.relational import (
    repartition_evenly,
    summarize,
    with_columns_evaluated_once,
)
from landloom.operators.vector.polygons import (
    deduplicate_geometries,
    filter_by_extent_overlap,
)
from landloom.settings import LandUseSettings

# Large polygons are distributed across tasks in stripes of this many grid rows.
STRIPE_ROWS = 32


def rasterize_to_masks(
    shapes: DataFrame, keys: Sequence[str], settings: LandUseSettings
) -> DataFrame:
    """Rasterize each well-formed ``geometry`` within the area of interest to bitmasks ``(*keys, py, word, mask)``."""
    scanlines = _split_into_stripes(shapes, keys, settings).selectExpr(
        "*", "explode(sequence(top_py, bottom_py)) AS py"
    )
    first_px = "greatest(array_min(flatten(crossings)), min_px)"
    last_px = "least(array_max(flatten(crossings)) - 1, max_px)"
    words = (
        with_columns_evaluated_once(
            scanlines, crossings=grid.row_crossings("edges", "py", settings.grid)
        )
        .filter(f"size(flatten(crossings)) > 0 AND {first_px} <= {last_px}")
        .selectExpr(
            "*",
            f"explode(sequence({first_px} >> {WORD_SHIFT}, {last_px} >> {WORD_SHIFT})) AS word",
        )
    )
    mask = grid.even_odd_mask("word", "crossings").bitwiseAND(
        grid.span_mask("word", "min_px", "max_px")
    )
    return (
        with_columns_evaluated_once(words, mask=mask)
        .filter("mask != 0")
        .select(*keys, "py", "word", "mask")
    )


def rasterize_to_runs(polygons: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Run-length encode the covered cells as ``(px, py, length)``, with constant per-class polygon counts in each run.

    ``class_id`` is the lowest class covering the run, ``feature_count`` is the number of polygons, and ``contested`` is
    true if their classes differ. Only span starts and ends are shuffled; running sums reconstruct the counts.
    """
    shapes = deduplicate_geometries(
        filter_by_extent_overlap(polygons, settings.aoi), ["class_id"]
    )
    transitions = (
        rasterize_to_masks(shapes, ["class_id", "copies"], settings)
        .selectExpr("*", f"explode(sequence(0, {WORD_CELLS - 1})) AS bit")
        .filter("getbit(mask ^ shiftleft(mask, 1), bit) = 1")
    )
    class_ids = dict(enumerate(settings.scheme.ids))
    delta = "copies * (2 * getbit(mask, bit) - 1)"
    class_deltas = {
        f"change_{i}": f"sum(IF(class_id = {class_ids[i]}, {delta}, 0))"
        for i in class_ids
    }
    word_window = "OVER (PARTITION BY py, word ORDER BY bit)"
    runs = repartition_evenly(
        summarize(transitions, ["py", "word", "bit"], **class_deltas), "py", "word"
    ).selectExpr(
        f"word * {WORD_CELLS} + bit AS px",
        "py",
        f"lead(bit, 1, {WORD_CELLS}) {word_window} - bit AS length",
        *(f"sum(change_{i}) {word_window} AS depth_{i}" for i in class_ids),
    )
    return runs.selectExpr(
        "px",
        "py",
        "length",
        f"CASE {' '.join(f'WHEN depth_{i} > 0 THEN {class_ids[i]}L' for i in class_ids)} END AS class_id",
        f"{' + '.join(f'depth_{i}' for i in class_ids)} AS feature_count",
        f"{' + '.join(f'int(depth_{i} > 0)' for i in class_ids)} > 1 AS contested",
    ).filter("feature_count > 0")


def rasterize_to_cells(polygons: DataFrame, settings: LandUseSettings) -> DataFrame:
    """Explode the output of :func:`rasterize_to_runs` to one row per cell."""
    return rasterize_to_runs(polygons, settings).selectExpr(
        "explode(sequence(px, px + length - 1)) AS px",
        "py",
        "class_id",
        "feature_count",
        "contested",
    )


def _split_into_stripes(
    shapes: DataFrame, keys: Sequence[str], settings: LandUseSettings
) -> DataFrame:
    """Split shapes into stripes within the area of interest, each with its cell range and the edges in those rows."""
    stripes = (
        with_columns_evaluated_once(shapes, extent=geometry.bounds("geometry"))
        .withColumns(grid.box_to_cell_range("extent", settings.grid, settings.cells))
        .filter("min_px <= max_px AND min_py <= max_py")
        .withColumn("edges", geometry.polygon_edges("geometry"))
        .selectExpr("*", f"explode(sequence(min_py, max_py, {STRIPE_ROWS})) AS top_py")
        .selectExpr("*", f"least(max_py, top_py + {STRIPE_ROWS - 1}) AS bottom_py")
        .withColumns(
            {
                bound: grid.row_latitude(f"{bound}_py", settings.grid)
                for bound in ("top", "bottom")
            }
        )
    )
    in_stripe = "greatest(e.y1, e.y2) >= bottom AND least(e.y1, e.y2) <= top"
    stripe_edges = (
        f"transform(edges, sides -> filter(sides, e -> {in_stripe})) AS edges"
    )
    return repartition_evenly(
        stripes.selectExpr(
            *keys, "min_px", "max_px", "top_py", "bottom_py", stripe_edges
        )
    )
