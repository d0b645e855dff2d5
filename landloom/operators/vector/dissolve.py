"""Dissolve polygons into a non-overlapping layer, using a vector overlay built from joins and aggregations.

No aggregation collects more than one input or output polygon. The algorithm operates on edges:

1. Node the edges: split them at every intersection so that no two segments cross.
2. Label each segment with the class on either side, and keep it if the two differ.
3. Chain the remaining segments into rings, and assign each hole to its smallest enclosing shell.

Coordinates are snapped to an integer lattice throughout, which makes orientation and equality tests exact.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions import geometry
from landloom.functions.geometry import make_box
from landloom.functions.literals import double
from landloom.functions.wkt import polygon_to_wkt
from landloom.operators.box_join import BoxIndex
from landloom.operators.relational import (
    join_lookup,
    summarize,
    with_columns_evaluated_once,
)
from landloom.operators.rings import trace_rings
from landloom.operators.vector.polygons import filter_by_extent_overlap, with_centroid
from landloom.operators.vector.slabs import join_to_slabs
from landloom.settings import Box
from landloom.sources.scratch import materialize

# One lattice step is about a centimetre, matching the precision of the published map data.
STEPS_PER_DEGREE = 1e7
# Smallest spatial join cell (23 m) and tile size used to sort edges for chaining (1.5 km), in lattice steps.
JOIN_CELL_SIZE = 2**11
RING_TILE_SIZE = 2**17

# Each lattice point represents a unit square (pixel) starting this far west and south of it. Pixels are slightly off
# centre so that no edge or intersection falls exactly on a pixel boundary.
_SQUARE_WEST = 0.50141421356
_SQUARE_SOUTH = 0.50173205081


def dissolve(polygons: DataFrame, box: Box) -> DataFrame:
    """Dissolve polygons by class and clip to ``box``, returning one ``(class_id, geometry)`` row per connected polygon.

    Polygons of the same class merge where they overlap or share a boundary segment. Where classes overlap, the lowest
    id takes precedence, as in the tag rules. Rings are simple; shells run anticlockwise and holes clockwise.
    """
    clip_box = Box(*(round(bound * STEPS_PER_DEGREE) for bound in astuple(box)))
    segments = materialize(_snap_round_edges(_extract_lattice_edges(polygons, box)))
    rings = materialize(_build_rings(_extract_class_borders(segments, clip_box)))
    scale = double(STEPS_PER_DEGREE)
    ring_in_degrees = (
        f"transform(ring, v -> struct(v.lon / {scale} AS lon, v.lat / {scale} AS lat))"
    )
    return _assign_holes_to_shells(rings).selectExpr(
        "class_id", f"array(transform(rings, ring -> {ring_in_degrees})) AS geometry"
    )


def describe_layer(dissolved: DataFrame) -> DataFrame:
    """Return each dissolved polygon's centroid, area, hole count, vertex count and WKT."""
    summary_cols = {
        "vertex_count": geometry.vertex_count("geometry"),
        "wkt": polygon_to_wkt("geometry[0]"),
    }
    return (
        with_centroid(dissolved)
        .selectExpr("*", "bigint(size(geometry[0]) - 1) AS hole_count")
        .withColumns(summary_cols)
        .drop("geometry")
    )


def _extract_lattice_edges(polygons: DataFrame, box: Box) -> DataFrame:
    """Return the lattice edges of distinct polygons near ``box``, with ``part`` and class, plus the box's own edges."""
    parts = filter_by_extent_overlap(polygons, box).selectExpr(
        "class_id", "explode(geometry) AS polygon"
    )
    box_polygon = (
        polygons.sparkSession.range(1, numPartitions=1)
        .withColumn("box", geometry.box_literal(box))
        .select(geometry.box_to_polygon("box").alias("polygon"))
    )
    # Adding zero normalizes -0.0 to 0.0.
    snapped_coords = [
        f"rint({name} * {double(STEPS_PER_DEGREE)}) + 0 AS {name}"
        for name in ("x1", "y1", "x2", "y2")
    ]
    return (
        parts.distinct()
        .unionByName(box_polygon, allowMissingColumns=True)
        .withColumn("edges", geometry.polygon_edges("array(polygon)"))
        # A hash collision merges parts of the same class, which is harmless unless they also overlap.
        .selectExpr("xxhash64(polygon) AS part", "class_id", "inline(edges[0])")
        .selectExpr("part", "class_id", *snapped_coords)
        .filter("x1 != x2 OR y1 != y2")
    )


def _snap_round_edges(edges: DataFrame) -> DataFrame:
    """Apply snap rounding (Hobby 1999): route each edge through every vertex and intersection whose pixel it crosses.

    The resulting segments touch only at their endpoints, and shared boundaries produce identical segments. Each segment
    (``piece``) points north, or west if horizontal.
    """
    extent = make_box(
        "least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"
    )
    edge_index = BoxIndex.build(
        edges.withColumn("extent", extent), "extent", JOIN_CELL_SIZE
    )
    hot_pixels = (
        edge_index.rows.selectExpr("x1 AS x", "y1 AS y")
        .unionByName(_find_edge_intersections(edge_index))
        .distinct()
    )
    pixel_index = BoxIndex.build(
        hot_pixels.withColumn("point", make_box("x", "y", "x", "y")),
        "point",
        JOIN_CELL_SIZE,
    )

    centre_x = f"x - x1 + {double(0.5 - _SQUARE_WEST)}"
    centre_y = f"y - y1 + {double(0.5 - _SQUARE_SOUTH)}"
    crosses_pixel = f"2 * abs((x2 - x1) * ({centre_y}) - (y2 - y1) * ({centre_x})) < abs(x2 - x1) + abs(y2 - y1)"
    edge_keys = ["part", "class_id", "x1", "y1", "x2", "y2"]
    # An edge traversed twice by the same part cancels out under the even-odd rule.
    pixel_hits = summarize(
        edge_index.join(pixel_index).filter(crosses_pixel),
        [*edge_keys, "x", "y"],
        times="count(*)",
    )
    northward_order = "y, IF(signum(x2 - x1) = signum(y2 - y1), x, -x)"
    next_vertex = f"lead(struct(x, y)) OVER (PARTITION BY {', '.join(edge_keys)} ORDER BY {northward_order})"
    forward = "struct(x AS x1, y AS y1, next.x AS x2, next.y AS y2)"
    backward = "struct(next.x AS x1, next.y AS y1, x AS x2, y AS y2)"
    return (
        pixel_hits.filter("times % 2 = 1")
        .selectExpr("*", f"{next_vertex} AS next")
        .filter("next IS NOT NULL")
        .selectExpr(
            "part",
            "class_id",
            f"IF(y = next.y AND x < next.x, {backward}, {forward}) AS piece",
        )
    )


def _find_edge_intersections(edge_index: BoxIndex) -> DataFrame:
    """Return the points where two edges cross, snapped to the lattice."""
    other_dx = "(other_x2 - other_x1)"
    other_dy = "(other_y2 - other_y1)"
    pairs = edge_index.join(edge_index.prefixed("other_")).selectExpr(
        "*",
        f"(x2 - x1) * {other_dy} - (y2 - y1) * {other_dx} AS turn",
        f"(other_x1 - x1) * {other_dy} - (other_y1 - y1) * {other_dx} AS along",
        "(other_x1 - x1) * (y2 - y1) - (other_y1 - y1) * (x2 - x1) AS along_other",
    )
    return pairs.filter(
        "0 < along AND along < turn AND 0 < along_other AND along_other < turn"
    ).selectExpr(
        f"x1 + floor((x2 - x1) * along / turn + {double(_SQUARE_WEST)}) AS x",
        f"y1 + floor((y2 - y1) * along / turn + {double(_SQUARE_SOUTH)}) AS y",
    )


def _extract_class_borders(segments: DataFrame, clip_box: Box) -> DataFrame:
    """Return class boundary segments within ``clip_box``, once per bounded class and with that class on the left."""
    outlines = summarize(
        segments.filter("class_id IS NOT NULL"),
        ["part", "class_id"],
        edges="array(collect_list(piece))",
        extent="""struct(min(least(piece.x1, piece.x2)) AS west, min(piece.y1) AS south,
                         max(greatest(piece.x1, piece.x2)) AS east, max(piece.y2) AS north)""",
    )

    def is_in_clip_box(offset: float) -> str:
        x = f"point.west + {offset} * signum(piece.y2 - piece.y1)"
        y = f"point.south + {offset} * signum(piece.x1 - piece.x2)"
        return f"{x} BETWEEN {clip_box.west} AND {clip_box.east} AND {y} BETWEEN {clip_box.south} AND {clip_box.north}"

    query_points = (
        segments.select("piece")
        .distinct()
        .withColumn("point", _point_on_edge("piece"))
        .selectExpr(
            "*",
            f"{is_in_clip_box(0.25)} AS right_in_frame",
            f"{is_in_clip_box(-0.25)} AS left_in_frame",
        )
        .filter("right_in_frame OR left_in_frame")
    )
    # A point on a boundary is treated as slightly east or north of it, i.e. on the segment's right. Containment on the
    # left differs from the right if and only if the segment is part of the polygon's boundary.
    containment = with_columns_evaluated_once(
        join_to_slabs(query_points, outlines.drop("part"), JOIN_CELL_SIZE),
        on_right=geometry.contains_corner("edges", "point"),
        on_outline=F.expr(
            "(size(edges[0]) - size(array_remove(edges[0], piece))) % 2 = 1"
        ),
    )
    side_classes = summarize(
        containment,
        ["piece.x1", "piece.y1", "piece.x2", "piece.y2"],
        right_class="min(class_id) FILTER (WHERE right_in_frame AND on_right)",
        left_class="min(class_id) FILTER (WHERE left_in_frame AND on_right != on_outline)",
    )
    return (
        side_classes.filter("NOT left_class <=> right_class")
        .selectExpr(
            "stack(2, left_class, x1, y1, x2, y2, right_class, x2, y2, x1, y1) AS (class_id, x1, y1, x2, y2)"
        )
        .filter("class_id IS NOT NULL")
    )


def _build_rings(borders: DataFrame) -> DataFrame:
    """Chain class boundary segments into simple rings, each with its signed ``area``."""
    rings = trace_rings(borders.withColumnRenamed("class_id", "shape"), RING_TILE_SIZE)
    return rings.selectExpr(
        "shape AS class_id",
        "area",
        "CAST(path AS array<struct<lon:double,lat:double>>) AS ring",
    )


def _assign_holes_to_shells(rings: DataFrame) -> DataFrame:
    """Group each shell and its holes into ``rings``. A ring is keyed by its first edge, which is unique per class."""
    keyed_rings = rings.withColumns(
        {
            "edges": geometry.polygon_edges("array(array(ring))"),
            "extent": geometry.bounds("array(array(ring))"),
        }
    ).selectExpr(
        "*",
        "struct(ring[0].lon AS x1, ring[0].lat AS y1, ring[1].lon AS x2, ring[1].lat AS y2) AS name",
    )
    shells = keyed_rings.filter("area > 0").withColumnRenamed("name", "shell")
    holes = keyed_rings.filter("area < 0").selectExpr(
        "class_id", "name AS hole", "ring"
    )
    candidate_shells = join_to_slabs(
        holes.select("class_id", "hole", _point_on_edge("hole").alias("point")),
        shells.drop("ring"),
        JOIN_CELL_SIZE,
        ["class_id"],
    )
    candidate_shells = with_columns_evaluated_once(
        candidate_shells, encloses=geometry.contains_corner("edges", "point")
    ).filter("encloses")
    parent_shells = summarize(
        candidate_shells, ["class_id", "hole"], shell="min_by(shell, area)"
    )
    assigned_rings = join_lookup(
        holes, parent_shells, ["class_id", "hole"]
    ).unionByName(shells.select("class_id", "shell", "ring"), allowMissingColumns=True)
    return summarize(
        assigned_rings,
        ["class_id", "shell"],
        rings="sort_array(collect_list(struct(hole, ring))).ring",
    )


def _point_on_edge(edge: str) -> Column:
    """Return a point on the edge that is never a vertex: its midpoint, or half a step along an axis-aligned edge."""
    dx = f"{edge}.x2 - {edge}.x1"
    dy = f"{edge}.y2 - {edge}.y1"
    x = f"{edge}.x1 + IF({dy} = 0, signum({dx}), {dx}) / 2"
    y = f"{edge}.y1 + IF({dx} = 0, signum({dy}), {dy}) / 2"
    return make_box(x, y, x, y)
