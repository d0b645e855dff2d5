"""Streaming queries that process all available input, update an output table, and return that table.

When rerun with the same ``output_dir``, each query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace
from landloom.sources.tables import AIR_READINGS, SCENE_PIXELS
from landloom.streaming.air import (
    BandChanges,
    HourlyPollutants,
    LatestReadings,
    Pm25Alerts,
)
from landloom.streaming.imagery import ClearMosaic, LiveLandUse, SceneLandUse


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading per station and pollutant across all countries."""
    readings = _stream_readings(spark, data_dir)
    return LatestReadings(resolve_output_namespace(spark, output_dir)).catch_up(
        readings
    )


def stream_hourly_pollutants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact hourly statistics per city and pollutant, handling duplicate and late-arriving rows."""
    return HourlyPollutants(resolve_output_namespace(spark, output_dir)).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_pm25_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per station and day with unhealthy PM2.5, escalating it as higher readings arrive."""
    return Pm25Alerts(resolve_output_namespace(spark, output_dir)).catch_up(
        _stream_readings(spark, data_dir)
    )


def stream_pm25_band_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scale: BandScale = DEFAULT_SCALE,
) -> DataFrame:
    """Track each station's PM2.5 band (marker colour) changes, correcting them for late-arriving readings."""
    readings = _stream_readings(spark, data_dir)
    return BandChanges(
        resolve_output_namespace(spark, output_dir), scale=scale
    ).catch_up(readings)


def stream_latest_clear_pixels(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a mosaic of the latest cloud-free pixel per cell as new scenes arrive."""
    inputs = Inputs(spark, data_dir, settings)
    mosaic = ClearMosaic(
        resolve_output_namespace(spark, output_dir), inputs.scenes(), settings
    )
    return mosaic.catch_up(inputs.source.read_stream(SCENE_PIXELS))


def stream_land_use_map(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the composite and the classified map for cells covered by new imagery."""
    inputs = Inputs(spark, data_dir, settings)
    live_map = LiveLandUse(
        resolve_output_namespace(spark, output_dir),
        inputs.scenes(),
        inputs.classifier(),
        settings,
    )
    return live_map.catch_up(inputs.source.read_stream(SCENE_PIXELS))


def stream_scene_land_use(
    spark: SparkSession,
    data_dir: str,
    settings: LandUseSettings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify cloud-free pixels as they arrive and maintain class totals per scene."""
    inputs = Inputs(spark, data_dir, settings)
    totals = SceneLandUse(
        resolve_output_namespace(spark, output_dir),
        inputs.scenes(),
        inputs.classifier(),
        settings,
    )
    return totals.catch_up(inputs.source.read_stream(SCENE_PIXELS))


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Namespace(spark, data_dir).read_stream(AIR_READINGS)
