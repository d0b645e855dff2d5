"""PM2.5 time series transformations.

Readings are always reduced to one row per station and hour or day before applying a per-station window. This limits
each window partition to at most one row per hour, regardless of how often the station reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.literals import double
from landloom.functions.pm25 import DEFAULT_SCALE, SENSITIVE, BandScale
from landloom.functions.times import utc_day, utc_hour
from landloom.operators.air.latest import HAS_COORDINATES, HAS_VALID_VALUE, STATION_KEYS
from landloom.operators.relational import first_row, summarize, top_n_per_group

HAS_STATION_AND_TIMESTAMP = (
    "country IS NOT NULL AND location IS NOT NULL AND timestamp IS NOT NULL"
)
IS_VALID_PM25 = (
    f"pollutant = 'pm25' AND {HAS_STATION_AND_TIMESTAMP} AND {HAS_VALID_VALUE}"
)
PARTITION_BY_STATION = "PARTITION BY country, location"

# Means are rounded before comparison so that floating-point summation order cannot change a band or rank.
DECIMALS = 6


def compute_daily_status(
    readings: DataFrame, max_age_days: int = 6, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Return each station's end-of-day PM2.5 reading and band, forward-filled for up to ``max_age_days``."""
    pm25_df = readings.filter(
        f"pollutant = 'pm25' AND {HAS_STATION_AND_TIMESTAMP} AND {HAS_COORDINATES}"
    ).select(
        *STATION_KEYS, "timestamp", "value", utc_day("timestamp").alias("measured_on")
    )
    daily_latest_df = first_row(
        pm25_df,
        ["location", "country", "measured_on"],
        "timestamp DESC, value NULLS LAST",
    )
    gap_days = f"datediff(lead(measured_on) OVER ({PARTITION_BY_STATION} ORDER BY measured_on), measured_on) - 1"
    return (
        daily_latest_df.selectExpr(
            "*", f"least({gap_days}, {max_age_days:d}) AS last_age"
        )
        .selectExpr("*", "explode(sequence(0, last_age)) AS age_days")
        .selectExpr(
            *STATION_KEYS,
            "measured_on + age_days AS day",
            "timestamp AS measured_at",
            "value AS pm25",
            "age_days",
        )
        .withColumn("label", scale.label("pm25"))
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the count and mean of valid, deduplicated PM2.5 readings per station and UTC hour."""
    valid_df = (
        readings.filter(IS_VALID_PM25)
        .distinct()
        .withColumn("hour_start", utc_hour("timestamp"))
    )
    return summarize(
        valid_df,
        [*STATION_KEYS, "hour_start"],
        reading_count="count(*)",
        hourly_mean="avg(value)",
    )


def compute_rolling_means(
    readings: DataFrame, hours: int = 24, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Return hourly means with their rolling mean and its band. Hours are weighted equally; missing ones are skipped."""
    window_spec = f"{PARTITION_BY_STATION} ORDER BY unix_seconds(hour_start) RANGE {(hours - 1) * 3600} PRECEDING"
    return (
        compute_hourly_means(readings)
        .selectExpr(
            "*",
            f"int(count(*) OVER ({window_spec})) AS hours_present",
            f"avg(hourly_mean) OVER ({window_spec}) AS rolling_mean",
        )
        .withColumn("label", scale.label(f"round(rolling_mean, {DECIMALS})"))
    )


def find_pollution_episodes(
    readings: DataFrame, threshold: float = SENSITIVE.upper_bound
) -> DataFrame:
    """Find each station's runs of consecutive clock hours with mean PM2.5 above the threshold."""
    # Gaps and islands: the hour index minus the row number is constant within a run of consecutive hours.
    run_id = f"unix_seconds(hour_start) div 3600 - row_number() OVER ({PARTITION_BY_STATION} ORDER BY hour_start)"
    exceedances_df = compute_hourly_means(readings).filter(
        f"round(hourly_mean, {DECIMALS}) > {double(threshold)}"
    )
    return summarize(
        exceedances_df.selectExpr("*", f"{run_id} AS run"),
        [*STATION_KEYS, "run"],
        episode_start="min(hour_start)",
        episode_end="timestamp_seconds(unix_seconds(max(hour_start)) + 3600)",
        hour_count="count(*)",
        peak_pm25="max(hourly_mean)",
        mean_pm25="avg(hourly_mean)",
    ).drop("run")


def rank_most_polluted_cities(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the most polluted cities per country and day. Stations are weighted equally, however often they report."""
    group_keys = ["country", "day", "city"]
    valid_df = (
        readings.filter(f"{IS_VALID_PM25} AND city IS NOT NULL")
        .distinct()
        .withColumn("day", utc_day("timestamp"))
    )
    stations_df = summarize(
        valid_df, [*group_keys, "location"], station_mean="avg(value)"
    )
    cities_df = summarize(
        stations_df, group_keys, mean_pm25="avg(station_mean)", station_count="count(*)"
    )
    ranked_df = top_n_per_group(
        cities_df,
        ["country", "day"],
        f"round(mean_pm25, {DECIMALS}) DESC, city",
        limit,
        "city_rank",
    )
    return ranked_df.select(*group_keys, "city_rank", "mean_pm25", "station_count")


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts per station and day, keeping the full time range and the earliest occurrence of the highest peak."""
    merged_df = summarize(
        alerts,
        [*STATION_KEYS, "day"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        peak_pm25="max(peak_pm25)",
        peak_at="min_by(peak_at, struct(-peak_pm25, peak_at))",
    )
    return merged_df.withColumn("label", DEFAULT_SCALE.label("peak_pm25"))


def build_daily_alerts(
    readings: DataFrame, threshold: float = SENSITIVE.upper_bound
) -> DataFrame:
    """Build one alert per station and UTC day on which a PM2.5 reading exceeds the threshold."""
    event_ts = F.col("timestamp")
    exceedances_df = readings.filter(
        f"{IS_VALID_PM25} AND value > {double(threshold)}"
    ).withColumnRenamed("value", "peak_pm25")
    return merge_alerts(
        exceedances_df.withColumns(
            {
                "day": utc_day("timestamp"),
                "first_at": event_ts,
                "last_at": event_ts,
                "peak_at": event_ts,
            }
        )
    )
