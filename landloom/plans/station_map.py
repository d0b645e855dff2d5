"""Build a country's station map from the raw air-quality feed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.functions.sphere import is_valid_coordinate
from landloom.operators.air.latest import get_latest_for_country
from landloom.operators.air.markers import build_station_markers
from landloom.plans.map_frame import build_station_legend, build_map_view
from landloom.settings import DEFAULT_COUNTRY, DEFAULT_COUNTRY_VIEW, Box
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import materialize_measured, release
from landloom.sources.tables import (
    AIR_READINGS,
    STATION_LEGEND,
    STATION_MARKERS,
    STATION_VIEW,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StationMapReport:
    latest_count: int
    station_count: int


def write_station_map(
    source: Namespace,
    target: Namespace,
    country: str = DEFAULT_COUNTRY,
    view: Box | None = None,
    scale: BandScale = DEFAULT_SCALE,
) -> StationMapReport:
    """Overwrite the station marker layer, legend and map view.

    If ``view`` is omitted, the default country uses its preset view and others use their stations' bounding box.
    A country without readings does not raise: no map is written, and any existing map is retired.
    """
    readings = get_latest_for_country(source.read(AIR_READINGS), country)
    row_number_expr = (
        "row_number() OVER (PARTITION BY location ORDER BY pollutant) AS place"
    )
    latest_readings, metrics = materialize_measured(
        readings.selectExpr("*", row_number_expr),
        latest="count(*)",
        stations="count_if(place = 1 AND location IS NOT NULL)",
    )
    report = StationMapReport(metrics["latest"], metrics["stations"])
    log.info(
        "%d latest readings from %d stations in %r",
        report.latest_count,
        report.station_count,
        country,
    )
    if report.latest_count:
        view = view or (
            DEFAULT_COUNTRY_VIEW
            if country == DEFAULT_COUNTRY
            else _compute_bounding_box(latest_readings)
        )
        target.replace_all(
            (STATION_MARKERS, build_station_markers(latest_readings, scale)),
            (STATION_LEGEND, build_station_legend(target.spark, scale)),
            (STATION_VIEW, build_map_view(target.spark, view)),
        )
    else:
        target.retire(STATION_MARKERS, STATION_LEGEND, STATION_VIEW)
        log.warning("No map was written for %r, as it has no located readings", country)
    release(latest_readings)
    return report


def _compute_bounding_box(readings: DataFrame) -> Box:
    """Return the bounding box of readings with valid coordinates, or the global extent if there are none."""
    bounds = (
        "nvl(min(longitude), -180)",
        "nvl(min(latitude), -90)",
        "nvl(max(longitude), 180)",
        "nvl(max(latitude), 90)",
    )
    return Box(
        *readings.filter(is_valid_coordinate("longitude", "latitude"))
        .selectExpr(*bounds)
        .first()
    )
