"""Incremental tables for the air-quality stream. Results are unaffected by row order, batching or duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.functions.times import utc_day, utc_hour
from landloom.operators.air.history import (
    PARTITION_BY_STATION,
    IS_VALID_PM25,
    build_daily_alerts,
    merge_alerts,
)
from landloom.operators.air.latest import (
    HAS_VALID_VALUE,
    SERIES_KEYS,
    STATION_KEYS,
    latest_everywhere,
)
from landloom.operators.relational import join_lookup, summarize, with_previous_value
from landloom.sources import files
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import cached
from landloom.sources.tables import AIR_READINGS, Table
from landloom.streaming.sinks import IncrementalTable, ShardedTable

# Default shard count for new tables keyed by station. Tables keyed by time have one shard per day or week.
STATION_SHARDS = 8

STATION_DAY_KEY = [*STATION_KEYS, "day"]
CITY_HOUR_KEY = ["country", "city", "pollutant", "unit", "hour_start"]

_STATION_DAY_COLUMNS = {"country": "string", "location": "string", "day": "date"}
LATEST_READINGS = Table("latest_readings", AIR_READINGS.columns)
HOURLY_POLLUTANTS = Table(
    "hourly_pollutants",
    {
        **dict.fromkeys(("country", "city", "pollutant", "unit"), "string"),
        "hour_start": "timestamp",
        "reading_count": "bigint",
        "mean_value": "double",
        "max_value": "double",
    },
)
PM25_ALERTS = Table(
    "pm25_alerts",
    {
        **_STATION_DAY_COLUMNS,
        "first_at": "timestamp",
        "last_at": "timestamp",
        "peak_pm25": "double",
        "peak_at": "timestamp",
        "label": "string",
    },
)
MEASURED_READINGS = Table(
    "measured_readings", {**AIR_READINGS.columns, "hour_start": "timestamp"}
)
PM25_READINGS = Table(
    "pm25_readings",
    {**_STATION_DAY_COLUMNS, "timestamp": "timestamp", "value": "double"},
)
PM25_DAY_ENDS = Table("pm25_day_ends", {**PM25_READINGS.columns, "carried": "double"})
PM25_LAST_DAYS = Table("pm25_last_days", _STATION_DAY_COLUMNS)
PM25_BAND_CHANGES = Table(
    "pm25_band_changes",
    {
        **_STATION_DAY_COLUMNS,
        "changed_at": "timestamp",
        "pm25": "double",
        "label": "string",
        "previous_label": "string",
    },
)


def _create_station_sharded_table(
    target: Namespace, table: Table, shards: int
) -> ShardedTable:
    """Return a table hash-partitioned by station. An existing table ignores ``shards`` and keeps its original count."""
    settings_path = f"{target.root}/_settings/{table.name}.json"
    if not (table_settings := files.read_json(target.spark, settings_path)):
        files.write_json(
            target.spark, settings_path, table_settings := {"shards": shards}
        )
    return ShardedTable(
        target,
        table,
        F.expr(f"pmod(xxhash64(country, location), {table_settings['shards']:d})"),
    )


def _day_shard(day: Column | str) -> Column:
    return F.unix_date(day).cast("bigint")


def _week_shard(day: Column | str) -> Column:
    return _day_shard(F.trunc(day, "week"))


class LatestReadings(IncrementalTable):
    """The latest geolocated reading per station and pollutant. A late row never overwrites a newer one."""

    def __init__(self, target: Namespace, shards: int = STATION_SHARDS):
        super().__init__(_create_station_sharded_table(target, LATEST_READINGS, shards))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.combine(
            batch_id, latest_everywhere(batch_df), SERIES_KEYS, latest_everywhere
        )


class Pm25Alerts(IncrementalTable):
    """One alert per station and day with unhealthy PM2.5, emitted immediately and updated as more readings arrive."""

    def __init__(self, target: Namespace):
        super().__init__(ShardedTable(target, PM25_ALERTS, _day_shard("day")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.combine(
            batch_id, build_daily_alerts(batch_df), STATION_DAY_KEY, merge_alerts
        )


class HourlyPollutants(IncrementalTable):
    """Hourly statistics per city, pollutant and unit. Duplicate rows count once, however late they arrive.

    Each batch is deduplicated against a journal of processed rows, and only the new rows' statistics are merged in.
    """

    def __init__(self, target: Namespace):
        super().__init__(
            ShardedTable(target, HOURLY_POLLUTANTS, _week_shard(utc_day("hour_start")))
        )
        self.journal = ShardedTable(
            self.state, MEASURED_READINGS, _day_shard(utc_day("hour_start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(
            f"timestamp IS NOT NULL AND {HAS_VALID_VALUE}"
        ).withColumn("hour_start", utc_hour("timestamp"))
        with cached(valid_df.distinct()) as incoming_df:
            existing_df = self.journal.earlier(
                batch_id, incoming_df.select("hour_start").distinct()
            )
            with cached(
                join_lookup(incoming_df, existing_df, incoming_df.columns, "anti")
            ) as new_df:
                row_stats_df = new_df.selectExpr(
                    *CITY_HOUR_KEY,
                    "1L AS reading_count",
                    "value AS mean_value",
                    "value AS max_value",
                )
                self.output.combine(
                    batch_id,
                    _merge_hourly_stats(row_stats_df),
                    CITY_HOUR_KEY,
                    _merge_hourly_stats,
                )
                self.journal.append(batch_id, new_df)


class BandChanges(IncrementalTable):
    """A change log of each station's PM2.5 band. Late readings can insert, update and delete entries.

    The log is recomputed per station and day, from that day's readings and the station's previous end-of-day value
    (``carried``). New readings therefore affect only their own day and the station's next day with readings. To find
    those days, a batch reads end-of-day rows only for its own stations, from each station's earliest day in the batch
    through its latest stored day.
    """

    def __init__(
        self,
        target: Namespace,
        shards: int = STATION_SHARDS,
        scale: BandScale = DEFAULT_SCALE,
    ):
        super().__init__(ShardedTable(target, PM25_BAND_CHANGES, _week_shard("day")))
        self.journal = ShardedTable(self.state, PM25_READINGS, _day_shard("day"))
        self.day_ends = ShardedTable(self.state, PM25_DAY_ENDS, _week_shard("day"))
        self.last_days = _create_station_sharded_table(
            self.state, PM25_LAST_DAYS, shards
        )
        self.scale = scale

    def read(self) -> DataFrame:
        return super().read().drop("day")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(IS_VALID_PM25).select(
            *STATION_KEYS, utc_day("timestamp").alias("day"), "timestamp", "value"
        )
        with cached(valid_df), cached(
            _recompute_affected_day_ends(
                valid_df, self._day_ends_around(batch_id, valid_df)
            )
        ) as affected_df:
            day_keys_df = affected_df.select(*STATION_DAY_KEY)
            readings_df = self.journal.earlier(batch_id, day_keys_df).unionByName(
                valid_df
            )
            readings_df = join_lookup(
                readings_df,
                affected_df.select(*STATION_DAY_KEY, "carried"),
                STATION_DAY_KEY,
            )
            self.output.replace(
                batch_id, day_keys_df, _detect_band_changes(readings_df, self.scale)
            )
            self.day_ends.replace(batch_id, day_keys_df, affected_df)
            self.last_days.combine(
                batch_id,
                _get_latest_station_days(valid_df),
                STATION_KEYS,
                _get_latest_station_days,
            )
            self.journal.append(batch_id, valid_df)

    def _day_ends_around(self, batch_id: int, valid_df: DataFrame) -> DataFrame:
        if batch_id == 0:
            return self.day_ends.read_shards([])
        earliest_days_df = summarize(valid_df, STATION_KEYS, earliest="min(day)")
        known_stations_df = join_lookup(
            earliest_days_df,
            self.last_days.earlier(batch_id, earliest_days_df.select(*STATION_KEYS)),
            STATION_KEYS,
        )
        date_ranges_df = known_stations_df.selectExpr(
            *STATION_KEYS, "least(earliest, day) AS since", "day AS until"
        )
        week_ranges = (
            date_ranges_df.select(_week_shard("since"), _week_shard("until"))
            .distinct()
            .collect()
        )
        shards = [
            shard
            for shard in self.day_ends.shards()
            if any(start <= shard <= end for start, end in week_ranges)
        ]
        return (
            join_lookup(self.day_ends.read_shards(shards), date_ranges_df, STATION_KEYS)
            .filter("day >= since")
            .drop("since", "until")
        )


def _merge_hourly_stats(parts: DataFrame) -> DataFrame:
    return summarize(
        parts,
        CITY_HOUR_KEY,
        reading_count="sum(reading_count)",
        mean_value="sum(mean_value * reading_count) / sum(reading_count)",
        max_value="max(max_value)",
    )


def _get_latest_station_days(days: DataFrame) -> DataFrame:
    return summarize(days, STATION_KEYS, day="max(day)")


def _recompute_affected_day_ends(
    readings_df: DataFrame, day_ends_df: DataFrame
) -> DataFrame:
    """Return updated end-of-day rows for days that have new readings or a changed carried-forward value."""
    daily_df = summarize(
        readings_df.selectExpr("*", "true AS is_new").unionByName(
            day_ends_df, allowMissingColumns=True
        ),
        STATION_DAY_KEY,
        timestamp="max(timestamp)",
        value="max_by(value, struct(timestamp, -value))",
        has_new="count(is_new) > 0",
        stored="max(IF(is_new, NULL, struct(carried)))",
    )
    # The value carried into the earliest stored day predates all of these days, so it seeds the window.
    window_spec = f"{PARTITION_BY_STATION} ORDER BY day"
    first_stored_expr = f"first(stored, true) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    carried_df = daily_df.selectExpr(
        "*",
        f"coalesce(lag(value) OVER ({window_spec}), ({first_stored_expr}).carried) AS carried",
    )
    return carried_df.filter("has_new OR NOT carried <=> stored.carried").select(
        *PM25_DAY_ENDS.columns
    )


def _detect_band_changes(readings_df: DataFrame, scale: BandScale) -> DataFrame:
    deduplicated_df = summarize(
        readings_df,
        [*STATION_DAY_KEY, "timestamp"],
        pm25="min(value)",
        carried="min(carried)",
    )
    return (
        with_previous_value(
            deduplicated_df,
            STATION_DAY_KEY,
            "timestamp",
            stretch="floor(unix_seconds(timestamp) / 60)",
            value="pm25",
        )
        .selectExpr(
            *STATION_DAY_KEY,
            "timestamp AS changed_at",
            "pm25",
            "coalesce(previous, carried) AS before",
        )
        .withColumns(
            {
                "label": scale.label("pm25"),
                "previous_label": F.when(F.isnotnull("before"), scale.label("before")),
            }
        )
        .filter("NOT label <=> previous_label")
        .drop("before")
    )
