"""Queries on satellite scenes and their pixels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.spectral import INDICES
from landloom.operators.raster import composites, sampling, scenes, series, tiles, zonal
from landloom.plans.features import write_training_samples
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.tables import TRAINING_SAMPLES
from landloom.sources.tile_store import TRUE_COLOR_TILES, write_tiles

# Formulas for the enhanced vegetation, soil-adjusted vegetation and modified water indices, and their band bindings.
EXTRA_INDICES = {
    "evi": "2.5 * ((NIR - RED) / (NIR + 6 * RED - 7.5 * BLUE + 1))",
    "savi": "1.5 * (NIR - RED) / (NIR + RED + 0.5)",
    "mndwi": "(GREEN - SWIR) / (GREEN + SWIR)",
}
BAND_VARIABLES = {"BLUE": "b2", "GREEN": "b3", "RED": "b4", "NIR": "b8", "SWIR": "b11"}


def scene_screening(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Report whether each scene passes the footprint, date and cloud filters, with masked pixel statistics."""
    inputs = Inputs(spark, data_dir)
    return scenes.screen_scenes(inputs.scenes(), inputs.pixels(), settings)


def scene_indices(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute the four spectral indices for each clear pixel in the usable scenes."""
    observations = Inputs(spark, data_dir, settings).clear_observations()
    return scenes.with_features(observations).select(
        "scene_id", "px", "py", "acquired", *INDICES
    )


def approx_band_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2nd and 98th percentiles per scene and band, for use as contrast stretch limits."""
    return scenes.estimate_stretch_limits(Inputs(spark, data_dir).pixels())


def feature_image(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Build the cloud-masked median composite with four spectral indices, used for training and classification."""
    return Inputs(spark, data_dir, settings).feature_image()


def approx_median_composite(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Build a preview composite from approximate band medians."""
    return composites.build_preview_composite(
        scenes.clip(Inputs(spark, data_dir, settings).clear_observations(), settings)
    )


def quarterly_composites(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Build a cloud-free median composite per calendar quarter over the full archive, with observation counts."""
    inputs = Inputs(spark, data_dir)
    return composites.compute_quarterly_medians(
        scenes.get_archive_observations(inputs.scenes(), inputs.pixels(), settings)
    )


def greenest_pixel_composite(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Build a peak-vegetation composite, taking all bands of each cell from its greenest clear observation."""
    return composites.build_greenest_composite(
        Inputs(spark, data_dir, settings).clear_observations()
    )


def band_formulas(
    spark: SparkSession,
    data_dir: str,
    formulas: Mapping[str, str] = EXTRA_INDICES,
    bindings: Mapping[str, str] = BAND_VARIABLES,
    settings: LandUseSettings = DEFAULTS,
) -> DataFrame:
    """Evaluate band math formulas on the composite, so indices can be added without code changes."""
    return composites.evaluate_formulas(
        feature_image(spark, data_dir, settings), formulas, bindings
    )


def true_color_image(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Stretch the composite's red, green and blue bands into an 8-bit RGB layer."""
    return composites.to_true_color(
        feature_image(spark, data_dir, settings), settings.stretch
    )


def true_color_tiles(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the true-colour layer as a pyramid of web map tiles."""
    pyramid = tiles.build_color_pyramid(
        true_color_image(spark, data_dir, settings), settings.grid
    )
    return write_tiles(
        resolve_output_namespace(spark, output_dir), TRUE_COLOR_TILES, pyramid
    )


def monthly_ndvi_series(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute a gap-filled monthly NDVI time series per cell, interpolating across cloudy months."""
    return series.compute_monthly_ndvi(
        Inputs(spark, data_dir, settings).clear_observations()
    )


def ndvi_season_fit(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Fit an annual cycle to each cell's NDVI to distinguish crops from evergreen cover and estimate the peak date."""
    return series.fit_seasonal_cycle(
        Inputs(spark, data_dir, settings).clear_observations(), settings.start_date
    )


def water_frequency(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute each cell's inundation frequency to distinguish permanent water from seasonal flooding."""
    return series.compute_wet_day_frequency(
        Inputs(spark, data_dir, settings).clear_observations()
    )


def build_training_samples(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the training table: the ten cloud-free features sampled at each field point."""
    inputs = Inputs(spark, data_dir)
    target = resolve_output_namespace(spark, output_dir)
    points = inputs.field_points()
    image = sampling.build_image_at_points(
        points, inputs.scenes(), inputs.pixels(), settings
    )
    write_training_samples(points, image, target, settings)
    return target.read_back(TRAINING_SAMPLES)


def sampling_coverage(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Count the field points excluded from the training table, by class and by missing feature."""
    inputs = Inputs(spark, data_dir)
    points = inputs.field_points()
    image = sampling.build_image_at_points(
        points, inputs.scenes(), inputs.pixels(), settings
    )
    return sampling.summarize_coverage(
        sampling.sample_image(points, image, settings.grid), ["class_id"]
    )


def point_time_series(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Extract a spectral index time series from the clear observations at each field point."""
    inputs = Inputs(spark, data_dir, settings)
    return sampling.extract_index_time_series(
        inputs.field_points(), inputs.clear_observations(), settings.grid
    )


def zonal_index_stats(
    spark: SparkSession, data_dir: str, settings: LandUseSettings = DEFAULTS
) -> DataFrame:
    """Compute zonal statistics of the vegetation, water and built-up indices for each valid zone."""
    inputs = Inputs(spark, data_dir, settings)
    return zonal.index_stats_per_zone(
        inputs.zones(),
        composites.filter_complete_cells(inputs.feature_image()),
        settings,
    )
