"""Current snapshot of the feed: the latest reading per station and pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.sphere import is_valid_coordinate, make_position
from landloom.operators.relational import first_row, prefilter_group_max, summarize
from landloom.sources.tables import AIR_READINGS

STATION_KEYS = ["country", "location"]
SERIES_KEYS = ["location", "pollutant", "country"]

HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"
HAS_VALID_VALUE = "value >= 0 AND value < double('inf')"
IS_MAPPABLE = f"location IS NOT NULL AND city IS NOT NULL AND {HAS_COORDINATES} AND NOT isnan(latitude) AND NOT isnan(longitude)"

# Break timestamp ties on the remaining columns so that the result does not depend on row order.
LATEST_READING_ORDER = ", ".join(
    ["timestamp DESC NULLS LAST"]
    + [
        f"{column} NULLS LAST"
        for column in AIR_READINGS.columns
        if column not in (*SERIES_KEYS, "timestamp")
    ]
)


def latest_everywhere(readings: DataFrame) -> DataFrame:
    """Return the latest reading per station and pollutant, ignoring rows without coordinates even if they are newer."""
    geolocated_df = readings.filter(f"country IS NOT NULL AND {HAS_COORDINATES}")
    return first_row(
        prefilter_group_max(geolocated_df, SERIES_KEYS, "timestamp"),
        SERIES_KEYS,
        LATEST_READING_ORDER,
    )


def get_latest_for_country(readings: DataFrame, country: str) -> DataFrame:
    """Return the latest readings for one country. See :func:`latest_everywhere`."""
    return latest_everywhere(readings.filter(F.col("country") == country))


def pm25_sites(latest: DataFrame) -> DataFrame:
    """Return ``(location, pm25, site)`` for stations whose latest PM2.5 reading has a valid value and coordinates."""
    return (
        latest.filter(
            f"pollutant = 'pm25' AND location IS NOT NULL AND {HAS_VALID_VALUE}"
        )
        .filter(is_valid_coordinate("longitude", "latitude"))
        .withColumn("site", make_position("longitude", "latitude"))
        .selectExpr("location", "value AS pm25", "site")
    )


def count_by_country(readings: DataFrame) -> DataFrame:
    """Count latest readings, stations and map markers per country. Counts are zero if no reading has coordinates."""
    # Rank rows without coordinates last instead of dropping them, so that their country still appears in the output.
    flagged_df = readings.filter("country IS NOT NULL").selectExpr(
        "*", f"{HAS_COORDINATES} AS located"
    )
    candidates_df = prefilter_group_max(
        flagged_df, [*SERIES_KEYS, "located"], "timestamp"
    )
    return summarize(
        first_row(candidates_df, SERIES_KEYS, f"located DESC, {LATEST_READING_ORDER}"),
        ["country"],
        latest_count="count_if(located)",
        station_count="count(DISTINCT location) FILTER (WHERE located)",
        marker_count=f"count(DISTINCT location, city, latitude, longitude) FILTER (WHERE {IS_MAPPABLE})",
        newest="max(timestamp) FILTER (WHERE located)",
    )
