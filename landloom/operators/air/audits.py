"""Data quality audits for feed issues that cause incorrect or missing data on the station map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.numeric import all_finite, all_not_null
from landloom.functions.times import hours_between, utc_day
from landloom.operators.air.history import (
    PARTITION_BY_STATION,
    HAS_STATION_AND_TIMESTAMP,
)
from landloom.operators.air.latest import HAS_COORDINATES, STATION_KEYS
from landloom.operators.relational import join_lookup, summarize
from landloom.sources.scratch import materialize, materialize_measured

# Predicates that flag row-level quality issues. NaN is treated as out of range.
ROW_QUALITY_CHECKS = {
    "unnamed_count": "location IS NULL OR city IS NULL",
    "untimed_count": "timestamp IS NULL",
    "unlocated_count": f"NOT ({HAS_COORDINATES})",
    "misplaced_count": f"{HAS_COORDINATES} AND (abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 AND longitude = 0)",
    "no_value_count": "finite_value IS NULL",
    "negative_count": "finite_value < 0",
}


def count_quality_issues_by_source(readings: DataFrame) -> DataFrame:
    """Count duplicate rows, failures of each quality check, and reading keys with conflicting values per source."""
    values_df = readings.withColumn(
        "finite_value", F.when(all_finite("value"), F.col("value"))
    )
    issue_aggs = {
        name: f"count_if({predicate})" for name, predicate in ROW_QUALITY_CHECKS.items()
    }
    sources_df = summarize(
        values_df, ["source_name"], row_count="count(*)", **issue_aggs
    )
    return join_lookup(
        sources_df, _count_duplicates_and_conflicts(values_df), ["source_name"], "left"
    ).selectExpr(
        "source_name",
        "row_count",
        "nvl(repeats, 0) AS repeated_count",
        *issue_aggs,
        "nvl(conflicts, 0) AS conflict_count",
    )


def _count_duplicates_and_conflicts(readings: DataFrame) -> DataFrame:
    """Count duplicate rows and reading keys with conflicting values per source.

    Both require multiple rows with the same key. Such rows are rare, so prefilter by key hash and compare only those.
    """
    reading_keys = ["country", "location", "pollutant", "timestamp"]
    hashed_df = readings.withColumn("moment", F.xxhash64("source_name", *reading_keys))
    duplicate_hashes_df = materialize(
        summarize(hashed_df, ["moment"], size="count(*)")
        .filter("size > 1")
        .select("moment")
    )
    distinct_df = summarize(
        hashed_df.join(duplicate_hashes_df, "moment", "semi"),
        readings.columns,
        copies="count(*)",
    )
    key_stats_df = summarize(
        distinct_df,
        ["source_name", *reading_keys],
        repeats="sum(copies - 1)",
        differs="min(finite_value) < max(finite_value)",
    )
    conflict_count = F.count_if(all_not_null(*reading_keys) & F.col("differs"))
    return summarize(
        key_stats_df, ["source_name"], repeats="sum(repeats)", conflicts=conflict_count
    )


def get_site_history(readings: DataFrame) -> DataFrame:
    """Return the sites of each station that has reported from more than one, due to relocation or a shared name."""
    sites_df = summarize(
        readings.filter(HAS_STATION_AND_TIMESTAMP).filter(
            all_finite("latitude", "longitude")
        ),
        [*STATION_KEYS, "city", "latitude", "longitude"],
        first_seen="min(timestamp)",
        last_seen="max(timestamp)",
        reading_count="count(*)",
    )
    sites_df = materialize(sites_df)
    # Aggregate and join back to avoid a skewed window: a mobile station has about as many sites as readings.
    stations_df = summarize(
        sites_df, STATION_KEYS, site_count="count(*)", newest="max(last_seen)"
    ).filter("site_count > 1")
    return join_lookup(sites_df, stations_df, STATION_KEYS).selectExpr(
        "* EXCEPT (newest)", "last_seen = newest AS is_current"
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find reporting gaps longer than 24 hours, including those still open at the feed's latest timestamp."""
    # A gap this long always crosses a day boundary, so only each day's first and last report are needed.
    daily_df = summarize(
        readings.filter(HAS_STATION_AND_TIMESTAMP).withColumn(
            "day", utc_day("timestamp")
        ),
        [*STATION_KEYS, "day"],
        first_report="min(timestamp)",
        last_report="max(timestamp)",
    )
    daily_df, stats = materialize_measured(
        daily_df, now="unix_micros(max(last_report))"
    )
    return (
        daily_df.selectExpr(
            *STATION_KEYS,
            "last_report",
            f"lead(first_report) OVER ({PARTITION_BY_STATION} ORDER BY day) AS next_report",
        )
        .withColumn(
            "silent_until",
            F.coalesce("next_report", F.timestamp_micros(F.lit(stats["now"]))),
        )
        .withColumn("silent_hours", hours_between("last_report", "silent_until"))
        .filter("silent_hours > 24")
        .drop("silent_until")
    )
