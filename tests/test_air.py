import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from landloom import Namespace
from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.functions.popups import two_decimals
from landloom.operators.air import audits, history, latest, markers, summaries
from landloom.queries import air
from landloom.sources.tables import AIR_READINGS
from tests.support import (
    INF,
    NAN,
    assert_quantile,
    assert_same_rows,
    run_reference_sql,
    evaluate_column_function,
    frame,
    get_query_plan,
    collect_dicts,
    collect_sorted_tuples,
)

NOON = datetime(2024, 1, 5, 12, tzinfo=timezone.utc)


def make_reading(hours=0, **overrides):
    defaults = {
        "location": "Pier",
        "city": "Port",
        "country": "TH",
        "pollutant": "pm25",
        "value": 10.0,
        "unit": "µg/m³",
    }
    return (
        defaults
        | {
            "timestamp": NOON + timedelta(hours=hours),
            "latitude": 14.0,
            "longitude": 100.0,
        }
        | overrides
    )


def test_band_upper_bounds_are_inclusive(spark):
    expected = {
        -1.0: ("green", "Good"),
        12.0: ("green", "Good"),
        12.01: ("yellow", "Moderate"),
        35.4: ("yellow", "Moderate"),
        55.4: ("orange", "Unhealthy (sensitive groups)"),
        150.4: ("red", "Unhealthy"),
        250.4: ("purple", "Very Unhealthy"),
        250.41: ("darkred", "Hazardous"),
        INF: ("darkred", "Hazardous"),
        NAN: ("gray", "Unknown"),
        None: ("gray", "Unknown"),
    }
    actual = zip(
        *(
            evaluate_column_function(spark, fn, "double", expected)
            for fn in (DEFAULT_SCALE.color, DEFAULT_SCALE.label)
        )
    )
    assert list(actual) == list(expected.values())


def test_two_decimals_rounds_from_shortest_decimal_representation(spark):
    expected = {
        0.125: "0.13",
        2.675: "2.68",
        -1.005: "-1.01",
        1234567.0: "1234567.00",
        None: "nan",
        -INF: "-inf",
    }
    assert evaluate_column_function(spark, two_decimals, "double", expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_reading_requires_coordinates_and_breaks_ties_deterministically(
    spark, partitions
):
    rows = [make_reading(1, value=value) for value in (NAN, None, 30.0, 20.0)]
    rows += [
        make_reading(2, latitude=None),
        make_reading(0, value=1.0),
        make_reading(timestamp=None, value=0.0),
    ]
    result_df = latest.get_latest_for_country(
        frame(spark, AIR_READINGS, rows).repartition(partitions), "TH"
    )
    assert collect_sorted_tuples(result_df, "value") == [(20.0,)]


def test_country_filter_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "TH' OR '1'='1"
    readings_df = frame(
        spark, AIR_READINGS, [make_reading(), make_reading(country=payload)]
    )
    assert collect_sorted_tuples(
        latest.get_latest_for_country(readings_df, payload), "country"
    ) == [(payload,)]


def test_latest_readings_applies_filter_and_group_limit_before_single_shuffle(
    spark, tiny_dir
):
    plan = get_query_plan(air.latest_readings(spark, tiny_dir))
    assert "EqualTo(country,TH)" in plan
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.fixture
def ranked_counts(monkeypatch):
    """Record the number of rows that each ``first_row`` call has to sort."""
    counts, original_first_row = [], latest.first_row

    def first_row_spy(df, keys, order):
        counts.append(df.count())
        return original_first_row(df, keys, order)

    monkeypatch.setattr(latest, "first_row", first_row_spy)
    return counts


def test_sorts_only_latest_readings_per_series(spark, ranked_counts):
    rows = [
        make_reading(hours, location=location)
        for hours in range(200)
        for location in ("Pier", None)
    ]
    rows += [
        make_reading(199, value=5.0),
        make_reading(timestamp=None),
        make_reading(location="Undated", timestamp=None, value=7.0),
    ]
    actual = (
        latest.latest_everywhere(frame(spark, AIR_READINGS, rows))
        .select("location", "value")
        .collect()
    )
    assert dict(actual) == {"Pier": 5.0, None: 10.0, "Undated": 7.0}
    assert ranked_counts == [4]


def test_country_counts_sort_only_latest_readings_with_and_without_coordinates(
    spark, ranked_counts
):
    rows = [make_reading(hours) for hours in range(200)] + [
        make_reading(300, latitude=None)
    ]
    rows += [make_reading(hours, country="LA", latitude=None) for hours in range(200)]
    result_df = latest.count_by_country(frame(spark, AIR_READINGS, rows))
    assert collect_sorted_tuples(result_df.drop("newest")) == [
        ("LA", 0, 0, 0),
        ("TH", 1, 1, 1),
    ]
    assert ranked_counts == [3]


def test_markers_distinguish_null_value_from_missing_reading(spark):
    rows = [
        make_reading(location="a", value=None),
        make_reading(location="b", pollutant="pm10"),
        make_reading(city=None),
    ]
    result_df = markers.build_station_markers(frame(spark, AIR_READINGS, rows))
    assert collect_sorted_tuples(result_df, "color", "tooltip") == [
        ("gray", "a (Unknown)"),
        ("gray", "b (No PM2.5 data)"),
    ]


def test_popup_is_html_escaped_and_ordered_by_pollutant(spark):
    rows = [
        make_reading(
            location="<R&D>", pollutant=None, unit=None, timestamp=None, value=NAN
        ),
        make_reading(0.5001, location="<R&D>"),
        make_reading(location="<R&D>", pollutant="PM10", unit='"x"'),
    ]
    assert markers.build_station_markers(
        frame(spark, AIR_READINGS, rows)
    ).first().popup == (
        "<b>&lt;R&amp;D&gt;</b><br>Port<br>"
        '<table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
        "<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>"
        '<tr><td>PM10</td><td>10.00 "x"</td><td>2024-01-05 12:00:00+00:00</td></tr>'
        "<tr><td>pm25</td><td>10.00 µg/m³</td><td>2024-01-05 12:30:00+00:00</td></tr>"
        "<tr><td></td><td>nan </td><td></td></tr></table>"
    )


def test_episode_ends_when_hour_is_within_threshold_or_missing(spark):
    values = {0: 60.0, 1: 80.0, 2: 55.4, 3: 70.0, 5: 90.0}
    result_df = history.find_pollution_episodes(
        frame(
            spark,
            AIR_READINGS,
            [make_reading(hour, value=v) for hour, v in values.items()],
        )
    )
    assert collect_sorted_tuples(result_df, "peak_pm25", "hour_count", "mean_pm25") == [
        (70, 1, 70),
        (80, 2, 70),
        (90, 1, 90),
    ]


def test_gap_of_exactly_24_hours_is_not_an_outage(spark):
    rows = [
        make_reading(0),
        make_reading(24),
        make_reading(48.5),
        make_reading(100, location="other"),
    ]
    assert collect_sorted_tuples(
        audits.find_outages(frame(spark, AIR_READINGS, rows)), "silent_hours"
    ) == [(24.5,), (51.5,)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_pollutant_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in collect_dicts(Namespace(spark, data_dir).read(AIR_READINGS)):
        if row["value"] is not None and 0 <= row["value"] < math.inf:
            groups[row["country"], row["pollutant"], row["unit"]].append(row["value"])
    for row in air.approx_pollutant_quantiles(spark, data_dir).collect():
        values = groups.pop(row[:3])
        assert row.reading_count == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p98, 0.98)):
            assert_quantile(estimate, values, quantile, slack=0.005)
    assert not groups


def test_daily_and_weekly_active_station_estimates_are_within_tolerance(spark):
    rng = random.Random(3)
    stations_by_day = {
        day: {f"s{rng.randrange(9000)}" for _ in range(3000)} for day in (0, 1, 2, 7, 8)
    } | {20: {""}}
    rows = [
        make_reading(24 * day, location=name)
        for day, names in stations_by_day.items()
        for name in names
    ]
    actual = summaries.estimate_active_stations(
        frame(spark, AIR_READINGS, rows + rows)
    ).collect()
    assert len(actual) == len(stations_by_day)
    for row in actual:
        day = (row.day - NOON.date()).days
        week_stations = set().union(
            *(
                names
                for other_day, names in stations_by_day.items()
                if day - 6 <= other_day <= day
            )
        )
        assert row.reading_count == 2 * len(stations_by_day[day])
        assert row.day_stations == pytest.approx(len(stations_by_day[day]), rel=0.03)
        assert row.week_stations == pytest.approx(len(week_stations), rel=0.03)


@pytest.mark.parametrize("bounds", [[], [2, 1], [1, 1], [1, NAN], [None]])
def test_band_scale_rejects_non_ascending_bounds(bounds):
    with pytest.raises(ValueError, match="must ascend"):
        BandScale([(bound, "red", f"band {i}") for i, bound in enumerate(bounds)])


def test_swapping_scales_swaps_old_and_new_bands(spark, odd_dir):
    custom_scale = BandScale([(20, "white", "Low"), (60, "black", "It's high")])
    forward_df = air.pm25_band_revision(spark, odd_dir, DEFAULT_SCALE, custom_scale)
    swapped_cols = [
        "country",
        "new_label",
        "old_label",
        "new_color",
        "old_color",
        "reading_count",
        "share",
        "station_count",
    ]
    assert collect_sorted_tuples(forward_df) == collect_sorted_tuples(
        air.pm25_band_revision(spark, odd_dir, custom_scale, DEFAULT_SCALE),
        *swapped_cols,
    )
    assert set(collect_sorted_tuples(forward_df, "new_label")) == {
        ("Low",),
        ("It's high",),
        ("Unknown",),
    }


def test_neighbour_medians_are_independent_of_partitioning(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("landloom.operators.air.neighbours.STATION_HOURS_PER_TASK", 10)
    actual = air.station_neighbor_check(spark, odd_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("station_neighbor_check", odd_dir))
