"""Queries on the air-quality feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.operators.air import (
    audits,
    exposure,
    history,
    latest,
    markers,
    neighbours,
    summaries,
)
from landloom.operators.vector.polygons import with_centroid
from landloom.plans.station_map import write_station_map
from landloom.queries.inputs import Inputs, resolve_output_namespace
from landloom.settings import DEFAULT_COUNTRY, DEFAULTS, LandUseSettings
from landloom.sources.namespace import Namespace, create_literal_df
from landloom.sources.tables import STATION_MARKERS

# A stricter alternative to the default scale: inclusive upper bounds in µg/m³, colours and labels.
REVISED_SCALE = BandScale(
    [
        (15.0, "blue", "Very good"),
        (25.0, "green", "Good"),
        (37.5, "yellow", "Moderate"),
        (75.0, "orange", "Poor"),
        (math.inf, "red", "Very poor"),
    ]
)


def station_map(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    output_dir: str | None = None,
    scale: BandScale = DEFAULT_SCALE,
) -> DataFrame:
    """Write a country's station map, and return its markers coloured by the latest PM2.5 reading."""
    target = resolve_output_namespace(spark, output_dir)
    report = write_station_map(Namespace(spark, data_dir), target, country, scale=scale)
    if not report.latest_count:
        return create_literal_df(spark, [], STATION_MARKERS.schema).drop("popup")
    return target.read_back(STATION_MARKERS).drop("popup")


def latest_readings(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the latest geolocated reading per station and pollutant in a country."""
    return latest.get_latest_for_country(Inputs(spark, data_dir).readings(), country)


def station_popups(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return each marker's HTML popup, containing a table of its latest readings."""
    return markers.build_station_markers(
        latest_readings(spark, data_dir, country)
    ).select(*markers.MARKER_KEYS, "popup")


def marker_clusters(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Cluster nearby markers at each map zoom level."""
    return markers.cluster_markers(
        markers.build_station_markers(latest_readings(spark, data_dir, country))
    )


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest readings, stations and markers per country."""
    return latest.count_by_country(Inputs(spark, data_dir).readings())


def pm25_band_shares(
    spark: SparkSession, data_dir: str, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Compute the share of each country's PM2.5 readings in each legend band."""
    return summaries.compute_band_shares(
        Inputs(spark, data_dir).readings(), scale=scale
    )


def pm25_band_revision(
    spark: SparkSession,
    data_dir: str,
    scale: BandScale = DEFAULT_SCALE,
    new_scale: BandScale = REVISED_SCALE,
) -> DataFrame:
    """Count the readings and stations for each PM2.5 band transition from ``scale`` to ``new_scale``."""
    return summaries.compute_band_transitions(
        Inputs(spark, data_dir).readings(), scale, new_scale
    )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate concentration quantiles per country and pollutant."""
    return summaries.estimate_pollutant_quantiles(Inputs(spark, data_dir).readings())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting stations in each country, per day and over the trailing week."""
    return summaries.estimate_active_stations(Inputs(spark, data_dir).readings())


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that cause incorrect or missing station map data, per reporting network."""
    return audits.count_quality_issues_by_source(Inputs(spark, data_dir).readings())


def station_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site history of station names with multiple sites, due to relocation or name collisions."""
    return audits.get_site_history(Inputs(spark, data_dir).readings())


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a day, including ongoing outages where the latest reading is stale."""
    return audits.find_outages(Inputs(spark, data_dir).readings())


def daily_station_status(
    spark: SparkSession, data_dir: str, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Return end-of-day snapshots of each station's latest PM2.5 reading and band."""
    return history.compute_daily_status(Inputs(spark, data_dir).readings(), scale=scale)


def pm25_rolling_day(
    spark: SparkSession, data_dir: str, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Compute each station's hourly PM2.5 mean, its rolling 24-hour mean, and the band of the rolling mean."""
    return history.compute_rolling_means(
        Inputs(spark, data_dir).readings(), scale=scale
    )


def station_neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly PM2.5 with the median of stations within 25 km to detect faulty sensors."""
    return neighbours.compare_with_neighbours(Inputs(spark, data_dir).readings())


def pm25_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours with unhealthy PM2.5 at each station."""
    return history.find_pollution_episodes(Inputs(spark, data_dir).readings())


def city_pm25_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted cities per country and day."""
    return history.rank_most_polluted_cities(Inputs(spark, data_dir).readings())


def nearest_station_pm25(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    settings: LandUseSettings = DEFAULTS,
) -> DataFrame:
    """Find the nearest reporting station within 25 km of each classified polygon, with its current PM2.5."""
    inputs = Inputs(spark, data_dir, settings)
    return exposure.find_nearest_pm25(
        with_centroid(inputs.classed_polygons()), inputs.pm25_sites(country)
    )


def land_use_near_stations(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    settings: LandUseSettings = DEFAULTS,
) -> DataFrame:
    """Return each station's current PM2.5 with a summary of the mapped land use within 1 km."""
    inputs = Inputs(spark, data_dir, settings)
    polygons = with_centroid(inputs.classed_polygons())
    return exposure.summarize_nearby_land_use(
        inputs.pm25_sites(country), polygons, scheme=settings.scheme
    )


def pm25_surface(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Interpolate the stations' current PM2.5 onto a 0.05-degree grid to produce a continuous map layer."""
    return exposure.interpolate_pm25_surface(
        Inputs(spark, data_dir).pm25_sites(country)
    )


def pollution_hotspots(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Group stations with high current PM2.5 into hotspots: connected components with edges of up to 10 km."""
    return exposure.find_hotspots(Inputs(spark, data_dir).pm25_sites(country))
