"""Web map tile pyramids. Cells are aggregated once at the maximum zoom, then rolled up to all lower zoom levels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.functions.grid import cell_centre
from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.mercator import MAX_ZOOM, TILE_SHIFT, mercator_tile
from landloom.functions.numeric import all_not_null
from landloom.operators.relational import summarize
from landloom.settings import Grid

PIXEL_KEYS = ["zoom", "tile_x", "tile_y", "pixel_x", "pixel_y"]
CHANNELS = ("red", "green", "blue")


def build_color_pyramid(
    colors: DataFrame, grid: Grid, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Compute each tile pixel's mean colour over the cells that have all three channels, rounding half up."""
    sums = {channel: f"sum({channel})" for channel in CHANNELS}
    means = [
        f"int((2 * {channel} + cell_count) div (2 * cell_count)) AS {channel}"
        for channel in CHANNELS
    ]
    return _build_pyramid(
        colors.filter(all_not_null(*CHANNELS)), grid, max_zoom, sums
    ).selectExpr(*PIXEL_KEYS, "cell_count", *means)


def build_class_pyramid(
    land_use: DataFrame,
    grid: Grid,
    scheme: ClassScheme = DEFAULT_SCHEME,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Compute each tile pixel's most common class and its colour, breaking ties by lowest class ID."""
    counts = {
        f"cells_{index}": f"count_if(class_id = {c})"
        for index, c in enumerate(scheme.ids)
    }
    return (
        _build_pyramid(land_use, grid, max_zoom, counts)
        .withColumn("class_id", scheme.leading(f"array({', '.join(counts)})"))
        .withColumn("color", scheme.color("class_id"))
        .drop(*counts)
    )


def _build_pyramid(
    cells: DataFrame, grid: Grid, max_zoom: int, aggregates: dict[str, str]
) -> DataFrame:
    aggregates = {"cell_count": "count(*)", **aggregates}
    projected = cells.withColumns(cell_centre("px", "py", grid)).withColumns(
        mercator_tile("lon", "lat", max_zoom + TILE_SHIFT)
    )
    zoom_levels = (
        summarize(projected, ["x", "y"], **aggregates)
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .selectExpr(
            "zoom",
            *(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}" for axis in "xy"),
            *aggregates,
        )
    )
    return summarize(
        zoom_levels, ["zoom", "x", "y"], **{name: f"sum({name})" for name in aggregates}
    ).selectExpr(
        "zoom",
        *(f"int(shiftright({axis}, {TILE_SHIFT})) AS tile_{axis}" for axis in "xy"),
        *(f"int({axis} & {2**TILE_SHIFT - 1}) AS pixel_{axis}" for axis in "xy"),
        *aggregates,
    )
