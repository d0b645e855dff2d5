"""Convert polygons to and from well-known text (WKT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import text

# All quantifiers are possessive, so matching takes linear time and constant stack space for any geometry size.
_WHITESPACE = r"[ \t\r\n]*+"
_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:e[+-]?+\d++)?+"
_VERTEX = rf"{_NUMBER}[ \t\r\n]++{_NUMBER}"


def _list_pattern(item: str) -> str:
    return (
        rf"\({_WHITESPACE}{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+\)"
    )


_POLYGON = _list_pattern(_list_pattern(_VERTEX))
_POLYGONAL_WKT = rf"(?i)\A{_WHITESPACE}(?:POLYGON{_WHITESPACE}{_POLYGON}|MULTIPOLYGON{_WHITESPACE}{_list_pattern(_POLYGON)}){_WHITESPACE}\z"


def geometry_from_wkt(wkt: str) -> Column:
    """Parse a 2D POLYGON or MULTIPOLYGON into a geometry, returning null for any other input.

    This only validates syntax. See :func:`landloom.functions.geometry.well_formed` for geometry validation.
    """
    polygon_separator = text(r"\)\s*+\)\s*+,")
    ring_separator = text(r"\)\s*+,")
    coordinates_sql = f"CAST(regexp_extract_all(ring, {text('[-+.0-9][-+.0-9eE]*+')}, 0) AS array<double>)"
    return F.expr(f"""
        CASE WHEN {wkt} RLIKE {text(_POLYGONAL_WKT)} THEN
            transform(split({wkt}, {polygon_separator}), polygon ->
                transform(transform(split(polygon, {ring_separator}), ring -> {coordinates_sql}), xy ->
                    transform(sequence(0, size(xy) - 2, 2), i -> struct(xy[i] AS lon, xy[i + 1] AS lat))))
        END""")


def polygon_to_wkt(polygon: str) -> Column:
    """Serialize a polygon to WKT with coordinates that round-trip exactly."""
    ring_sql = "'(' || array_join(transform(ring, v -> string(v.lon) || ' ' || string(v.lat)), ', ') || ')'"
    return F.expr(
        f"'POLYGON(' || array_join(transform({polygon}, ring -> {ring_sql}), ', ') || ')'"
    )
