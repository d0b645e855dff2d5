"""Label points: a reproducible, stratified sample of polygon centroids with the same quota for each class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import geometry
from landloom.functions.hashing import seeded_hash
from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.numeric import all_finite
from landloom.operators.relational import (
    prefilter_top_n_with_ties,
    summarize,
    top_n_per_large_group,
    with_columns_evaluated_once,
)
from landloom.operators.vector.polygons import (
    to_outlines,
    filter_intersecting_box,
    with_centroid,
)
from landloom.operators.vector.slabs import join_to_slabs
from landloom.settings import Box

SAMPLING_ORDER = "draw, lon, lat"

# About 27 m: the size of a building.
BUILDING_DEGREES = 2.0**-12


def select_label_candidates(polygons: DataFrame, aoi: Box) -> DataFrame:
    """Return the classified polygons that have an id and intersect the area of interest."""
    return filter_intersecting_box(polygons.filter("feature_id IS NOT NULL"), aoi)


def to_candidate_points(polygons: DataFrame, seed: int) -> DataFrame:
    """Add a ``point_id``, the unclipped centroid, and the seeded hash ``draw`` used by :data:`SAMPLING_ORDER`."""
    points = (
        with_centroid(polygons)
        .drop("area_m2")
        .withColumnRenamed("feature_id", "point_id")
    )
    return points.withColumn("draw", seeded_hash("point_id", seed))


def sample_label_points(
    candidates: DataFrame, quota: int, seed: int, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Sample up to ``quota`` points per class by a seeded hash of the id, independent of row order and partitioning.

    Centroids only break ties, so they are computed after prefiltering to the lowest hash values.
    """
    hashed = candidates.select(
        "feature_id",
        "class_id",
        "geometry",
        seeded_hash("feature_id", seed).alias("draw"),
    )
    prefiltered = prefilter_top_n_with_ties(hashed, ["class_id"], "draw", quota)
    points = to_candidate_points(prefiltered, seed).select(
        "point_id", "lon", "lat", "class_id", "draw"
    )
    sampled = top_n_per_large_group(
        points, ["class_id"], SAMPLING_ORDER, quota, "place"
    )
    return sampled.drop("draw", "place").withColumn(
        "class_name", scheme.name("class_id")
    )


def audit_quota(
    candidates: DataFrame, quota: int, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return the candidate count, point count and below-quota flag for each class in order, including empty classes."""
    class_counts = ", ".join(
        f"struct({c}L AS class_id, count_if(class_id = {c}) AS candidate_count)"
        for c in scheme.ids
    )
    total_points = " + ".join(
        f"least(count_if(class_id = {c}), {quota:d})" for c in scheme.ids
    )
    return (
        summarize(
            candidates, [], classes=f"array({class_counts})", total_points=total_points
        )
        .selectExpr("inline(classes)", "total_points")
        .withColumn("class_name", scheme.name("class_id"))
        .selectExpr(
            "class_id",
            "class_name",
            "candidate_count",
            f"least(candidate_count, {quota:d}) AS point_count",
            f"candidate_count < {quota:d} AS off_quota",
            "total_points",
        )
    )


def find_outlying_centroids(candidates: DataFrame, aoi: Box) -> DataFrame:
    """Find candidates with positive area whose centroid lies outside their polygon (e.g. a river bend) or ``aoi``."""
    geometry_cols = {
        "point": geometry.make_box("lon", "lat", "lon", "lat"),
        "edges": geometry.polygon_edges("geometry"),
        "aoi": geometry.box_literal(aoi),
    }
    outside_flags = {
        "outside_polygon": ~geometry.intersects_box("edges", "point"),
        "outside_aoi": ~geometry.box_within("point", "aoi"),
    }
    points = with_centroid(candidates).filter("area_m2 > 0").withColumns(geometry_cols)
    outliers = with_columns_evaluated_once(points, **outside_flags).filter(
        " OR ".join(outside_flags)
    )
    return outliers.selectExpr(
        "feature_id AS point_id", "class_id", "lon", "lat", *outside_flags
    )


def build_point_markers(
    points: DataFrame, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Build a map marker for each valid label point, with one numbered layer per non-empty class."""
    valid_points = points.filter(scheme.holds("class_id") & all_finite("lon", "lat"))
    layers = valid_points.selectExpr("sort_array(collect_set(class_id))").scalar()
    styled_points = valid_points.withColumns(
        {
            "layers": layers,
            "name": scheme.name("class_id"),
            "thai_label": scheme.thai_label("class_id"),
            "color": scheme.color("class_id"),
        }
    )
    return styled_points.selectExpr(
        "int(array_position(layers, class_id)) AS layer_rank",
        "'Samples: ' || name AS layer",
        "class_id",
        "point_id",
        "lon",
        "lat",
        "color",
        "concat(thai_label, ' (', name, ') point_id=', nvl(string(point_id), '')) AS tooltip",
    )


def find_conflicting_labels(
    polygons: DataFrame, scheme: ClassScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Find distinct pairs where a polygon's centroid is covered by a polygon of another class. Skips null ids."""
    polygons_with_id = polygons.filter("feature_id IS NOT NULL")
    # Explode the other class ids into a join key, so dense clusters of one class produce no same-class pairs.
    centroids = (
        with_centroid(polygons_with_id)
        .select(
            "feature_id",
            "class_id",
            geometry.make_box("lon", "lat", "lon", "lat").alias("point"),
        )
        .distinct()
        .withColumn(
            "other_class_id",
            F.explode(F.array_remove(scheme.all_ids(), F.col("class_id"))),
        )
    )
    other_outlines = to_outlines(polygons_with_id.distinct()).withColumnsRenamed(
        {"feature_id": "other_feature_id", "class_id": "other_class_id"}
    )
    candidate_pairs = join_to_slabs(
        centroids, other_outlines, BUILDING_DEGREES, on=["other_class_id"]
    )
    conflicts = with_columns_evaluated_once(
        candidate_pairs, covered=geometry.intersects_box("edges", "point")
    ).filter("covered")
    return conflicts.select(
        "feature_id", "class_id", "other_feature_id", "other_class_id"
    ).distinct()
