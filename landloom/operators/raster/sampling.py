"""Sample imagery at point locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions.grid import point_to_cell
from landloom.functions.spectral import FEATURES, INDICES
from landloom.operators.raster.composites import build_feature_image
from landloom.operators.raster.scenes import with_features
from landloom.operators.relational import summarize
from landloom.settings import Grid, LandUseSettings

CELL_KEYS = ["px", "py"]

IS_COMPLETE_SAMPLE = " AND ".join(
    ["is_sampled", *(f"{feature} IS NOT NULL" for feature in FEATURES)]
)
# Counts of points loaded, sampled, written and dropped, plus a null count for each feature.
COVERAGE_AGGREGATES = {
    "loaded": "count(*)",
    "sampled": "count_if(is_sampled)",
    "written": f"count_if({IS_COMPLETE_SAMPLE})",
    "dropped": f"count_if(is_sampled AND NOT ({IS_COMPLETE_SAMPLE}))",
    **{
        f"null_{feature}": f"count_if(is_sampled AND {feature} IS NULL)"
        for feature in FEATURES
    },
}


def with_grid_cell(points: DataFrame, grid: Grid) -> DataFrame:
    """Add the grid cell that contains each point's ``lon`` and ``lat``."""
    return points.withColumns(point_to_cell("lon", "lat", grid))


def build_image_at_points(
    points: DataFrame, scenes: DataFrame, pixels: DataFrame, settings: LandUseSettings
) -> DataFrame:
    """Build the feature image only for cells that contain a point, to avoid computing unused medians."""
    matched_pixels = pixels.join(
        with_grid_cell(points, settings.grid).select(*CELL_KEYS).distinct(),
        CELL_KEYS,
        "left_semi",
    )
    return build_feature_image(scenes, matched_pixels, settings)


def sample_image(points: DataFrame, image: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per point with its cell's features. ``is_sampled`` is false for a null ID or unmatched cell."""
    joined = with_grid_cell(points, grid).join(
        image.selectExpr("*", "true AS on_image"), CELL_KEYS, "left"
    )
    return joined.selectExpr(
        "point_id",
        "class_id",
        "class_name",
        *FEATURES,
        "on_image IS TRUE AND point_id IS NOT NULL AS is_sampled",
    )


def select_training_rows(samples: DataFrame) -> DataFrame:
    """Keep sampled points that have all ten features. Each row has its own label, so duplicate IDs are harmless."""
    return samples.filter(IS_COMPLETE_SAMPLE).drop("is_sampled")


def summarize_coverage(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :data:`COVERAGE_AGGREGATES` for each group of sampled points."""
    return summarize(samples, keys, **COVERAGE_AGGREGATES)


def extract_index_time_series(
    points: DataFrame, observations: DataFrame, grid: Grid
) -> DataFrame:
    """Return the spectral indices of every observation in each point's cell, skipping points with a null ID."""
    point_cells = with_grid_cell(points.filter("point_id IS NOT NULL"), grid)
    return with_features(point_cells.join(observations, CELL_KEYS)).select(
        "point_id", "class_id", "scene_id", "acquired", *INDICES
    )
