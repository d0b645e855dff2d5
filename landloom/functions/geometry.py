"""Planar geometry on nested arrays.

A geometry is an array of polygons, a polygon an array of rings (the shell, then its holes) and a ring an array of
``(lon, lat)`` structs. A geometry covers its boundary and each polygon's interior under the even-odd rule, so
winding order does not matter. A box is a ``(west, south, east, north)`` struct with inclusive bounds.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import double
from landloom.settings import METRES_PER_DEGREE, Box

VALIDATION_ERRORS = ("incomplete", "out_of_range", "short_ring", "open_ring")
EDGES = ("west", "south", "east", "north")

# Areas at or below this threshold, in square degrees, are treated as zero.
AREA_EPSILON = 1e-16


def make_box(west: str, south: str, east: str, north: str) -> Column:
    """Build a box struct from its four bounds."""
    return F.expr(
        f"named_struct('west', {west}, 'south', {south}, 'east', {east}, 'north', {north})"
    )


def box_literal(box: Box) -> Column:
    """Convert a :class:`Box` to a literal struct column."""
    return make_box(*map(double, astuple(box)))


def box_to_polygon(box: str) -> Column:
    """Convert a box to a polygon with one closed ring, anticlockwise from the south-west corner."""
    corners = [
        ("west", "south"),
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
        ("west", "south"),
    ]
    ring = ", ".join(
        f"named_struct('lon', {box}.{lon}, 'lat', {box}.{lat})" for lon, lat in corners
    )
    return F.expr(f"array(array({ring}))")


def boxes_overlap(first: str, second: str) -> Column:
    """Return true if two boxes overlap or touch."""
    return F.expr(f"""
        {first}.west <= {second}.east AND {first}.east >= {second}.west
        AND {first}.south <= {second}.north AND {first}.north >= {second}.south""")


def box_within(inner: str, outer: str) -> Column:
    """Return true if ``inner`` is fully contained in ``outer``."""
    return F.expr(f"""
        {inner}.west >= {outer}.west AND {inner}.east <= {outer}.east
        AND {inner}.south >= {outer}.south AND {inner}.north <= {outer}.north""")


def well_formed(geometry: str) -> Column:
    """Return true if nothing is null or empty, rings are closed with 4+ vertices, and coordinates are in range."""
    return F.expr(
        f"""
        (size({geometry}) > 0 AND forall({geometry}, polygon ->
            size(polygon) > 0 AND forall(polygon, ring ->
                size(ring) >= 4 AND get(ring, 0) = try_element_at(ring, -1)
                AND forall(ring, v -> abs(v.lon) <= 180 AND abs(v.lat) <= 90)))) IS TRUE"""
    )


def validation_error(geometry: str) -> Column:
    """Return the first of :data:`VALIDATION_ERRORS` that applies to a geometry, or null if it is well-formed."""
    rings = f"flatten({geometry})"
    checks = [
        f"size({geometry}) > 0 AND forall({geometry}, polygon -> size(polygon) > 0) AND forall({rings}, ring ->"
        " size(ring) > 0 AND forall(ring, v -> v.lon IS NOT NULL AND v.lat IS NOT NULL))",
        f"forall(flatten({rings}), v -> abs(v.lon) <= 180 AND abs(v.lat) <= 90)",
        f"forall({rings}, ring -> size(ring) >= 4)",
        f"forall({rings}, ring -> get(ring, 0) = try_element_at(ring, -1))",
    ]
    branches = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{error}'"
        for error, check in zip(VALIDATION_ERRORS, checks)
    )
    return F.expr(f"CASE {branches} END")


def vertex_count(geometry: str) -> Column:
    """Count the stored vertices, including each ring's closing vertex."""
    return F.expr(f"bigint(array_size(flatten(flatten({geometry}))))")


def bounds(geometry: str) -> Column:
    """Return the bounding box of a geometry."""
    lons, lats = (f"flatten(flatten({geometry})).{axis}" for axis in ("lon", "lat"))
    return make_box(
        f"array_min({lons})",
        f"array_min({lats})",
        f"array_max({lons})",
        f"array_max({lats})",
    )


def centroid(geometry: str) -> Column:
    """Compute the area-weighted centroid and the area of a well-formed geometry, as ``(lon, lat, area_m2)``.

    Holes are subtracted from shells. A zero-area geometry falls back to the mean of its vertices.
    """
    # Apply the shoelace formula to offsets from the ring's first vertex. With raw coordinates, floating-point
    # cancellation would shift the centroid of a small building by tens of metres.
    cross = "(s.x * v.y - v.x * s.y)"
    sign = "IF(place = 0, 1, -1) * signum(s.area)"
    origin = f"{geometry}[0][0][0]"
    ring_moments = f"""
        aggregate(
            transform(ring, v -> struct(v.lon - ring[0].lon AS x, v.lat - ring[0].lat AS y)),
            struct(0D AS x, 0D AS y, 0D AS area, 0D AS mx, 0D AS my),
            (s, v) -> struct(v.x AS x, v.y AS y, s.area + {cross} AS area,
                             s.mx + (s.x + v.x) * {cross} AS mx, s.my + (s.y + v.y) * {cross} AS my),
            s -> struct({sign} * s.area / 2 AS area,
                        {sign} * (s.mx / 6 + s.area / 2 * (ring[0].lon - {origin}.lon)) AS mx,
                        {sign} * (s.my / 6 + s.area / 2 * (ring[0].lat - {origin}.lat)) AS my))"""
    vertex_mean = f"""
        aggregate(
            flatten(transform(flatten({geometry}), ring -> slice(ring, 1, size(ring) - 1))),
            struct(0D AS lon, 0D AS lat, 0 AS n),
            (s, v) -> struct(s.lon + v.lon AS lon, s.lat + v.lat AS lat, s.n + 1 AS n),
            s -> struct(s.lon / s.n AS lon, s.lat / s.n AS lat, 0D AS area_m2))"""
    lon = f"{origin}.lon + total.mx / total.area"
    lat = f"{origin}.lat + total.my / total.area"
    area_m2 = f"total.area * {double(METRES_PER_DEGREE**2)} * cos(radians({lat}))"
    return F.expr(f"""
        aggregate(
            flatten(transform({geometry}, polygon -> transform(polygon, (ring, place) -> {ring_moments}))),
            struct(0D AS area, 0D AS mx, 0D AS my),
            (total, r) -> struct(total.area + r.area AS area, total.mx + r.mx AS mx, total.my + r.my AS my),
            total -> IF(total.area > {double(AREA_EPSILON)},
                        struct({lon} AS lon, {lat} AS lat, {area_m2} AS area_m2),
                        {vertex_mean}))""")


def polygon_edges(geometry: str) -> Column:
    """Return the edges of each polygon, across all its rings, as ``(x1, y1, x2, y2)`` structs."""
    return F.expr(
        f"""
        transform({geometry}, polygon -> flatten(transform(polygon, ring ->
            transform(slice(ring, 2, size(ring)), (v, i) ->
                struct(ring[i].lon AS x1, ring[i].lat AS y1, v.lon AS x2, v.lat AS y2)))))"""
    )


def contains_corner(edges: str, box: str) -> Column:
    """Return true if the box's south-west corner is inside a geometry, given its :func:`polygon_edges`.

    A corner on the boundary is treated as lying just east of it, or just north for a horizontal edge.
    """
    crosses_east_ray = f"""
        (e.y1 > {box}.south) != (e.y2 > {box}.south)
        AND signum((e.x2 - e.x1) * ({box}.south - e.y1) - (e.y2 - e.y1) * ({box}.west - e.x1)) = signum(e.y2 - e.y1)"""
    return F.expr(
        f"exists({edges}, sides -> size(filter(sides, e -> {crosses_east_ray})) % 2 = 1)"
    )


def intersects_box(edges: str, box: str) -> Column:
    """Return true if a geometry, given its :func:`polygon_edges`, intersects the box, which may be a single point.

    If no edge intersects the box, it is entirely inside or outside, so testing one corner is enough. An edge
    intersects the box if their extents overlap and the four corners are not all strictly on one side of its line.
    """
    cross_y_terms = (
        f"(e.x2 - e.x1) * ({box}.south - e.y1), (e.x2 - e.x1) * ({box}.north - e.y1)"
    )
    cross_x_terms = (
        f"(e.y2 - e.y1) * ({box}.west - e.x1), (e.y2 - e.y1) * ({box}.east - e.x1)"
    )
    edge_intersects = f"""
        least(e.y1, e.y2) <= {box}.north AND greatest(e.y1, e.y2) >= {box}.south
        AND least(e.x1, e.x2) <= {box}.east AND greatest(e.x1, e.x2) >= {box}.west
        AND least({cross_y_terms}) <= greatest({cross_x_terms}) AND greatest({cross_y_terms}) >= least({cross_x_terms})"""
    return F.expr(
        f"exists({edges}, sides -> exists(sides, e -> {edge_intersects}))"
    ) | contains_corner(edges, box)


def contains_extent_side(box: str, extent: str) -> Column:
    """Return true if the box contains a whole side of a geometry's extent, and therefore one of its vertices.

    The box and extent must overlap. This fast path resolves most :func:`intersects_box` cases without scanning edges.
    """
    return F.expr(
        f"""
        int({extent}.west >= {box}.west) + int({extent}.east <= {box}.east)
        + int({extent}.south >= {box}.south) + int({extent}.north <= {box}.north) >= 3"""
    )
