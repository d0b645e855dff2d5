"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import double

EARTH_RADIUS_KM = 6371.0088


def is_valid_coordinate(lon: str, lat: str) -> Column:
    """Return true if longitude is within ±180 and latitude is within ±90."""
    return F.expr(f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90")


def make_position(lon: str, lat: str) -> Column:
    """Build a ``(lon, lat, x, y, z)`` struct. The unit vector is continuous across the poles and the antimeridian."""
    return F.expr(f"""
        struct({lon} AS lon, {lat} AS lat,
               cos(radians({lat})) * cos(radians({lon})) AS x,
               cos(radians({lat})) * sin(radians({lon})) AS y,
               sin(radians({lat})) AS z)""")


def distance_km(first: str, second: str) -> Column:
    """Compute the great-circle (haversine) distance between two structs with ``lon`` and ``lat`` fields."""
    haversine = f"""
        pow(sin(radians({first}.lat - {second}.lat) / 2), 2)
        + cos(radians({first}.lat)) * cos(radians({second}.lat))
          * pow(sin(radians({first}.lon - {second}.lon) / 2), 2)"""
    return F.expr(f"{double(2 * EARTH_RADIUS_KM)} * asin(sqrt(least({haversine}, 1D)))")


def chord_length(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord_length(first: str, second: str) -> Column:
    """Compute the squared chord length between :func:`make_position` structs; monotonic in great-circle distance."""
    return F.expr(
        " + ".join(
            f"({first}.{a} - {second}.{a}) * ({first}.{a} - {second}.{a})"
            for a in "xyz"
        )
    )


def within_km(first: str, second: str, km: float) -> Column:
    """Return true if two :func:`make_position` structs are at most ``km`` apart. Uses haversine only near the limit."""
    chord_sq = squared_chord_length(first, second)
    limit_sq = chord_length(km) ** 2
    return (chord_sq <= limit_sq * 1.001) & (
        (chord_sq <= limit_sq * 0.999) | (distance_km(first, second) <= km)
    )
