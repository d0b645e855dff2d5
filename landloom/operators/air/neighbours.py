"""Compare each station's readings with those of nearby stations."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from landloom.functions.sphere import (
    EARTH_RADIUS_KM,
    is_valid_coordinate,
    make_position,
)
from landloom.kernels.neighbours import neighbour_medians
from landloom.operators.air.history import compute_hourly_means
from landloom.operators.air.latest import STATION_KEYS, latest_everywhere
from landloom.operators.proximity import CUBE_KEYS, explode_to_neighbourhoods
from landloom.operators.relational import join_lookup, repartition_evenly, summarize
from landloom.sources.scratch import materialize_all

STATION_HOURS_PER_TASK = 100_000


def compare_with_neighbours(readings: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Compute each station's hourly PM2.5 mean, the exact median of its neighbours within ``radius_km``, and their ratio.

    A station's position comes from its latest PM2.5 reading, and stations with invalid coordinates are excluded.
    Station pairs are never materialized as rows: the stations in and around each spatial cube are processed in one
    task. To limit skew, dense cubes are salted by hour across as many tasks as needed.
    """
    latest = latest_everywhere(readings.filter("pollutant = 'pm25'")).filter(
        is_valid_coordinate("longitude", "latitude")
    )
    stations = latest.select(
        *STATION_KEYS, make_position("longitude", "latitude").alias("site")
    )
    stations, hourly_means = materialize_all(
        stations.selectExpr("*", "monotonically_increasing_id() AS station"),
        compute_hourly_means(readings).selectExpr(
            *STATION_KEYS, "unix_seconds(hour_start) AS hour", "hourly_mean AS value"
        ),
    )
    station_cubes = explode_to_neighbourhoods(
        stations.join(
            summarize(hourly_means, STATION_KEYS, hours="count(*)"), STATION_KEYS
        ),
        "site",
        radius_km,
    )
    cubes = summarize(
        station_cubes,
        CUBE_KEYS,
        lanes=f"ceil(sum(hours) / {STATION_HOURS_PER_TASK})",
        inhabited="bool_or(is_home)",
    )
    salted = hourly_means.join(
        join_lookup(station_cubes, cubes.filter("inhabited"), CUBE_KEYS), STATION_KEYS
    ).selectExpr(
        *CUBE_KEYS,
        "pmod(xxhash64(hour), lanes) AS lane",
        "station",
        "site.lon",
        "site.lat",
        "is_home",
        "hour",
        "value",
    )

    def compute_medians(table: pa.Table) -> pa.Table:
        return neighbour_medians(table, radius_km / EARTH_RADIUS_KM)

    grouped = repartition_evenly(salted, *CUBE_KEYS, "lane").groupBy(*CUBE_KEYS, "lane")
    medians = grouped.applyInArrow(
        compute_medians,
        "station bigint, hour bigint, value double, count bigint, median double",
    )
    return medians.join(stations, "station").selectExpr(
        *STATION_KEYS,
        "timestamp_seconds(hour) AS hour_start",
        "value AS hourly_mean",
        "count AS neighbor_count",
        "median AS neighbor_median",
        "try_divide(value, median) AS ratio",
    )
