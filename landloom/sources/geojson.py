"""Export layers as newline-delimited GeoJSON, which desktop GIS and web map tools can open directly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.functions.grid import cell_centre
from landloom.functions.wkt import geometry_from_wkt
from landloom.settings import Grid

_COORDINATE_COLUMN_PAIRS = (("lon", "lat"), ("longitude", "latitude"))


def write_geojson(df: DataFrame, path: str, grid: Grid) -> None:
    """Write one GeoJSON feature per row to a new directory.

    The geometry comes from the ``wkt`` column if present, otherwise from the coordinate columns or the grid cell
    centre. All columns except ``wkt`` become properties.
    """
    properties = ", ".join(name for name in df.columns if name != "wkt")
    geometry_df = _with_geometry(df, grid)
    feature = f"named_struct('type', 'Feature', 'geometry', _geometry, 'properties', struct({properties}))"
    geometry_df.selectExpr(
        f"to_json({feature}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    ).write.text(path)


def _with_geometry(df: DataFrame, grid: Grid) -> DataFrame:
    def add_geometry(
        source_df: DataFrame, geometry_type: str, coordinates: str, valid_condition: str
    ) -> DataFrame:
        geometry = (
            f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates})"
        )
        return source_df.selectExpr(
            "*", f"CASE WHEN {valid_condition} THEN {geometry} END AS _geometry"
        )

    if "wkt" in df.columns:
        coords = "transform(_shape, polygon -> transform(polygon, ring -> transform(ring, v -> array(v.lon, v.lat))))"
        return add_geometry(
            df.withColumn("_shape", geometry_from_wkt("wkt")),
            "MultiPolygon",
            coords,
            "size(_shape) > 0",
        )
    for lon, lat in _COORDINATE_COLUMN_PAIRS:
        if {lon, lat} <= set(df.columns):
            return add_geometry(
                df,
                "Point",
                f"array({lon}, {lat})",
                f"abs({lon}) <= 180 AND abs({lat}) <= 90",
            )
    if {"px", "py"} <= set(df.columns):
        return _with_geometry(df.withColumns(cell_centre("px", "py", grid)), grid)
    raise ValueError(
        "GeoJSON needs an outline, a position or a cell, and these rows have none"
    )
