"""Operators for study areas, the user-defined bounding boxes that results are reported for.

Results are computed once per distinct box and then joined back to every area that shares it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import geometry
from landloom.functions.geometry import EDGES
from landloom.functions.numeric import all_finite
from landloom.functions.wkt import polygon_to_wkt
from landloom.operators.box_join import join_overlapping
from landloom.operators.relational import (
    join_lookup,
    summarize,
    top_n_per_large_group,
    with_columns_evaluated_once,
)
from landloom.operators.vector.labels import SAMPLING_ORDER, to_candidate_points
from landloom.operators.vector.polygons import to_outlines, deduplicate_geometries

# About 220 m: the size of a typical study area.
AREA_DEGREES = 2.0**-9


def filter_valid_areas(areas: DataFrame) -> DataFrame:
    """Return the areas whose bounds are finite and correctly ordered, as ``(area_id, box)``."""
    valid_areas = areas.filter(all_finite(*EDGES)).filter(
        "west <= east AND south <= north"
    )
    return valid_areas.select("area_id", geometry.make_box(*EDGES).alias("box"))


def to_map_views(boxes: DataFrame) -> DataFrame:
    """Replace the ``box`` column with its map centre, bounds and WKT polygon."""
    return (
        boxes.selectExpr(
            "*",
            "(box.west + box.east) / 2 AS center_lon",
            "(box.south + box.north) / 2 AS center_lat",
            *(f"box.{bound}" for bound in ("south", "west", "north", "east")),
        )
        .withColumn("outline", geometry.box_to_polygon("box"))
        .withColumn("wkt", polygon_to_wkt("outline"))
        .drop("box", "outline")
    )


def count_polygons(polygons: DataFrame, areas: DataFrame) -> DataFrame:
    """Count, per area and class, the polygons that intersect the area and those fully within it."""
    counts = summarize(
        _join_intersecting_boxes(deduplicate_geometries(polygons, ["class_id"]), areas),
        ["box", "class_id"],
        feature_count="sum(copies)",
        inside_count="sum(IF(wholly_inside, copies, 0))",
    )
    return join_lookup(areas, counts, ["box"]).drop("box")


def sample_points_per_area(
    polygons: DataFrame, areas: DataFrame, quota: int, seed: int
) -> DataFrame:
    """Sample label points for each area as if it were the area of interest, ranked within each class."""
    points = to_candidate_points(polygons.filter("feature_id IS NOT NULL"), seed)
    intersections = _join_intersecting_boxes(points, areas)
    sampled = top_n_per_large_group(
        intersections, ["box_id", "class_id"], SAMPLING_ORDER, quota, "sample_rank"
    )
    return join_lookup(areas, sampled, ["box"]).select(
        "area_id", "class_id", "sample_rank", "point_id", "lon", "lat"
    )


def _join_intersecting_boxes(polygons: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each polygon to the distinct boxes, identified by ``box_id``, that its exact geometry intersects."""
    boxes = summarize(areas, ["box"], box_id="min(area_id)")
    candidate_pairs = join_overlapping(
        to_outlines(polygons), "extent", boxes, "box", AREA_DEGREES
    )
    # Edges are copied out of the join and tested only when the bounding box check is inconclusive.
    prechecked = with_columns_evaluated_once(
        candidate_pairs,
        wholly_inside=geometry.box_within("extent", "box"),
        doubtful_edges=F.when(
            ~geometry.contains_extent_side("box", "extent"), F.col("edges")
        ),
    ).drop("extent", "edges")
    intersects = F.isnull("doubtful_edges") | geometry.intersects_box(
        "doubtful_edges", "box"
    )
    return prechecked.filter(intersects).drop("doubtful_edges")
