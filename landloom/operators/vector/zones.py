"""Parse and describe zone boundaries supplied as WKT."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import geometry
from landloom.functions.wkt import geometry_from_wkt
from landloom.operators.relational import with_columns_evaluated_once


def parse_outlines(zones: DataFrame) -> DataFrame:
    """Replace ``wkt`` with a parsed ``geometry`` in the map feature schema, or null if it is malformed."""
    parsed = with_columns_evaluated_once(zones, geometry=geometry_from_wkt("wkt")).drop(
        "wkt"
    )
    return parsed.withColumn(
        "geometry", F.when(geometry.well_formed("geometry"), F.col("geometry"))
    )


def describe_outlines(zones: DataFrame) -> DataFrame:
    """Return each parsed zone's validity flag and, if valid, its polygon, ring and vertex counts and its bounds."""
    return zones.withColumns(
        {
            "vertex_count": geometry.vertex_count("geometry"),
            "extent": geometry.bounds("geometry"),
        }
    ).selectExpr(
        "zone_id",
        "geometry IS NOT NULL AS is_valid",
        "bigint(array_size(geometry)) AS polygon_count",
        "bigint(array_size(flatten(geometry))) AS ring_count",
        "vertex_count",
        "extent.*",
    )
