"""Convert raw map features to classified, well-formed polygons. Only deduplication requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions import geometry
from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme, tag_value
from landloom.operators.relational import summarize, with_columns_evaluated_once
from landloom.settings import Box


def select_polygon_features(features: DataFrame) -> DataFrame:
    """Select multipolygon features, taking ``feature_id`` from ``osm_id`` and falling back to ``osm_way_id``."""
    return features.filter("feature_type = 'multipolygons'").selectExpr(
        "coalesce(osm_id, osm_way_id) AS feature_id", "all_tags", "geometry"
    )


def classify_by_tags(
    polygons: DataFrame, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Extract the scheme's tags into columns, derive ``class_id`` from them, and drop unclassified polygons."""
    tag_cols = {f"{key}_tag": tag_value("all_tags", key) for key in scheme.tag_keys}
    tagged = polygons.withColumns(
        {**tag_cols, "class_id": scheme.from_tags("all_tags")}
    )
    return tagged.drop("all_tags").filter("class_id IS NOT NULL")


def filter_well_formed(polygons: DataFrame) -> DataFrame:
    """Drop polygons with malformed geometry."""
    return polygons.filter(geometry.well_formed("geometry"))


def classed_polygons(
    features: DataFrame, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return well-formed, classified polygons as ``(feature_id, class_id, geometry)``."""
    classified = classify_by_tags(select_polygon_features(features), scheme)
    return filter_well_formed(classified).select("feature_id", "class_id", "geometry")


def filter_by_extent_overlap(polygons: DataFrame, box: Box) -> DataFrame:
    """Keep polygons whose bounding box overlaps ``box``, adding ``extent`` and ``box`` columns."""
    with_bounds = polygons.withColumns(
        {"box": geometry.box_literal(box), "extent": geometry.bounds("geometry")}
    )
    return with_bounds.filter(geometry.boxes_overlap("extent", "box"))


def filter_intersecting_box(polygons: DataFrame, box: Box) -> DataFrame:
    """Filter well-formed polygons to those intersecting ``box``; ``wholly_inside`` flags those fully within it."""
    derived_cols = {
        "wholly_inside": geometry.box_within("extent", "box"),
        "edges": geometry.polygon_edges("geometry"),
    }
    return (
        filter_by_extent_overlap(polygons, box)
        .withColumns(derived_cols)
        .filter(
            geometry.contains_extent_side("box", "extent")
            | geometry.intersects_box("edges", "box")
        )
        .drop("box", "extent", "edges")
    )


def deduplicate_geometries(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` and ``geometry`` so each shape is processed once, with the row count in ``copies``."""
    return summarize(polygons, [*keys, "geometry"], copies="count(*)")


def to_outlines(polygons: DataFrame) -> DataFrame:
    """Replace a well-formed ``geometry`` with the ``extent`` and ``edges`` columns used by spatial joins."""
    outline_cols = {
        "extent": geometry.bounds("geometry"),
        "edges": geometry.polygon_edges("geometry"),
    }
    return polygons.withColumns(outline_cols).drop("geometry")


def with_centroid(polygons: DataFrame) -> DataFrame:
    """Add the centroid (``lon``, ``lat``) and ``area_m2`` to well-formed polygons."""
    return with_columns_evaluated_once(
        polygons, centre=geometry.centroid("geometry")
    ).selectExpr("* EXCEPT (centre)", "centre.*")
