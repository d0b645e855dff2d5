"""The Web Mercator tiling used by web maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tile is 256 pixels wide, so pixel coordinates at zoom z equal tile coordinates at zoom z + 8.
TILE_SHIFT = 8
# Above this zoom level, pixels are smaller than the 10 m cells and a layer would show gaps.
MAX_ZOOM = 13


def in_mercator_bounds(lon: str, lat: str) -> Column:
    """Return true if a point is within the Web Mercator bounds."""
    return F.expr(f"{lat} BETWEEN -85 AND 85 AND {lon} >= -180 AND {lon} < 180")


def mercator_tile(lon: str, lat: str, zoom: int) -> dict[str, Column]:
    """Return ``x`` and ``y`` of the tile containing a point. Shifting both right by one bit gives the parent tile."""
    tiles_per_axis = 2**zoom
    return {
        "x": F.expr(
            f"least(floor({tiles_per_axis}D * ({lon} + 180) / 360), {tiles_per_axis - 1})"
        ),
        "y": F.expr(
            f"floor({tiles_per_axis}D * (1 - asinh(tan(radians({lat}))) / pi()) / 2)"
        ),
    }
