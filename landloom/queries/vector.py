"""Queries on map polygons, study areas and zone outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import EDGES, vertex_count
from landloom.operators.raster.patches import outline_patches
from landloom.operators.vector import (
    areas,
    dissolve,
    labels,
    polygons,
    rasterize,
    zones,
)
from landloom.plans.ingest import ingest_polygons
from landloom.plans.labels import write_label_points
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.tables import LABEL_POINTS, POLYGON_QUARANTINE, POLYGON_STORE


def build_label_points(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the label table: a reproducible sample of polygon centroids for each land-use class."""
    inputs = Inputs(spark, data_dir)
    target = resolve_output_namespace(spark, output_dir)
    write_label_points(inputs.features(), target, settings)
    return target.read_back(LABEL_POINTS)


def ingest_map_polygons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid polygons with bounding boxes, quarantine invalid ones with a failure reason, and return both."""
    target = resolve_output_namespace(spark, output_dir)
    ingest_polygons(Inputs(spark, data_dir).features(), target)
    combined_df = target.read_back(POLYGON_STORE).unionByName(
        target.read_back(POLYGON_QUARANTINE), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "coalesce(osm_id, osm_way_id) AS feature_id", "fault", *EDGES
    )


def feature_classes(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Return the class and the four land-use tags of each polygon whose tags map to a class."""
    classified_df = polygons.classify_by_tags(
        polygons.select_polygon_features(Inputs(spark, data_dir).features()),
        settings.scheme,
    )
    return classified_df.drop("geometry").withColumn(
        "class_name", settings.scheme.name("class_id")
    )


def features_in_aoi(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Return polygons whose exact geometry intersects the area of interest, regardless of their tags."""
    candidates = polygons.select_polygon_features(
        Inputs(spark, data_dir, settings).features_near_aoi()
    )
    intersecting_df = polygons.filter_intersecting_box(
        polygons.filter_well_formed(candidates), settings.aoi
    )
    return intersecting_df.select(
        "feature_id", vertex_count("geometry").alias("vertex_count"), "wholly_inside"
    )


def polygon_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and area of each well-formed polygon, accounting for holes and multipart geometries."""
    valid_df = polygons.filter_well_formed(
        polygons.select_polygon_features(Inputs(spark, data_dir).features())
    )
    return polygons.with_centroid(valid_df).select(
        "feature_id", "lon", "lat", "area_m2"
    )


def label_quota_audit(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Check whether each class has enough candidate polygons in the area of interest to meet its quota."""
    candidates = labels.select_label_candidates(
        Inputs(spark, data_dir, settings).classed_polygons_near_aoi(), settings.aoi
    )
    return labels.audit_quota(candidates, settings.quota, settings.scheme)


def misplaced_label_points(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Find label candidates whose centroid falls outside their own polygon or the area of interest."""
    candidates = labels.select_label_candidates(
        Inputs(spark, data_dir, settings).classed_polygons_near_aoi(), settings.aoi
    )
    return labels.find_outlying_centroids(candidates, settings.aoi)


def sample_markers(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Build one coloured marker layer per class from the field points, with tooltips in Thai and English."""
    return labels.build_point_markers(
        Inputs(spark, data_dir).field_points(), settings.scheme
    )


def overlapping_class_polygons(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Find conflicting labels: polygons whose centroid falls inside a polygon of another class."""
    return labels.find_conflicting_labels(
        Inputs(spark, data_dir, settings).classed_polygons(), settings.scheme
    )


def rasterize_labels(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Rasterize the classified polygons, assigning a label to every grid cell they cover."""
    return rasterize.rasterize_to_cells(
        Inputs(spark, data_dir, settings).classed_polygons_near_aoi(), settings
    )


def vectorize_label_patches(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Vectorize the label raster into one polygon per patch, on the same grid as the classified map's vector layer."""
    runs = rasterize.rasterize_to_runs(
        Inputs(spark, data_dir, settings).classed_polygons_near_aoi(), settings
    )
    return outline_patches(runs, settings.grid)


def dissolve_class_polygons(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Dissolve adjacent and overlapping polygons by class into one non-overlapping layer, clipped to the AOI."""
    dissolved_df = dissolve.dissolve(
        Inputs(spark, data_dir, settings).classed_polygons_near_aoi(), settings.aoi
    )
    return dissolve.describe_layer(
        dissolved_df.withColumn("class_name", settings.scheme.name("class_id"))
    )


def area_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study area's outline with the centre and bounds of its map view."""
    return areas.to_map_views(Inputs(spark, data_dir).areas())


def features_by_area(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Count intersecting and fully contained polygons per study area and class."""
    inputs = Inputs(spark, data_dir, settings)
    return areas.count_polygons(inputs.classed_polygons(), inputs.areas())


def label_points_by_area(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Sample label points for every study area in a single run."""
    inputs = Inputs(spark, data_dir, settings)
    return areas.sample_points_per_area(
        inputs.classed_polygons(), inputs.areas(), settings.quota, settings.seed
    )


def parse_zone_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each zone's WKT and summarize its geometry. Malformed WKT is flagged instead of raising an error."""
    return zones.describe_outlines(
        zones.parse_outlines(Inputs(spark, data_dir).zones())
    )
