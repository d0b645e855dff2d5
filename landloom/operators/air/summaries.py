"""Country-level summaries. Aggregation state has a fixed size per group, so skew towards one country adds no cost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.functions.literals import text
from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.functions.sketches import quantile_sketch, estimate_quantile
from landloom.functions.times import utc_day
from landloom.operators.air.history import HAS_STATION_AND_TIMESTAMP
from landloom.operators.air.latest import HAS_VALID_VALUE, latest_everywhere
from landloom.operators.relational import summarize

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def compute_band_shares(
    readings: DataFrame, scale: BandScale = DEFAULT_SCALE
) -> DataFrame:
    """Compute the count and share of each country's PM2.5 readings in every legend band."""
    band_structs = ", ".join(
        f"struct({rank} AS band_rank, {text(band.color)} AS color, {text(band.label)} AS label,"
        f" count_if(band = {rank}) AS reading_count, count_if(band = {rank}) / count(*) AS share)"
        for rank, band in enumerate(scale.legend, start=1)
    )
    banded = readings.filter("pollutant = 'pm25'").withColumn(
        "band", scale.rank("value")
    )
    return summarize(banded, ["country"], legend=f"array({band_structs})").selectExpr(
        "country", "inline(legend)"
    )


def compute_band_transitions(
    readings: DataFrame, old_scale: BandScale, new_scale: BandScale
) -> DataFrame:
    """Compute the PM2.5 reading count, reading share and station count per country and (old band, new band) pair.

    Stations are counted by their latest reading.
    """
    pm25 = readings.filter("pollutant = 'pm25' AND country IS NOT NULL")
    stations = latest_everywhere(pm25.filter("location IS NOT NULL"))
    combined = pm25.selectExpr("country", "value", "false AS is_station").union(
        stations.selectExpr("country", "value", "true")
    )
    band_columns = {
        "old_label": old_scale.label("value"),
        "new_label": new_scale.label("value"),
        "old_color": old_scale.color("value"),
        "new_color": new_scale.color("value"),
    }
    transitions = summarize(
        combined.withColumns(band_columns),
        ["country", *band_columns],
        reading_count="count_if(NOT is_station)",
        station_count="count_if(is_station)",
    )
    share = "reading_count / sum(reading_count) OVER (PARTITION BY country) AS share"
    return transitions.selectExpr(
        "country", *band_columns, "reading_count", share, "station_count"
    )


def estimate_pollutant_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles per country, pollutant and unit."""
    keys = ["country", "pollutant", "unit"]
    sketches = summarize(
        readings.filter(HAS_VALID_VALUE),
        keys,
        reading_count="count(*)",
        sketch=quantile_sketch("value"),
    )
    return sketches.withColumns(
        {f"p{p}": estimate_quantile("sketch", p / 100) for p in (50, 90, 98)}
    ).drop("sketch")


def estimate_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate the distinct reporting stations in each country per day and over a trailing seven-day window."""
    # Hash the station names first, because the sketch ignores empty strings.
    daily_sketches = summarize(
        readings.filter(HAS_STATION_AND_TIMESTAMP).withColumn(
            "day", utc_day("timestamp")
        ),
        ["country", "day"],
        reading_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(location), {HLL_PRECISION_BITS})",
    )
    week_window = "PARTITION BY country ORDER BY unix_date(day) RANGE 6 PRECEDING"
    return daily_sketches.selectExpr(
        "country",
        "day",
        "reading_count",
        "hll_sketch_estimate(sketch) AS day_stations",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({week_window})) AS week_stations",
    )
