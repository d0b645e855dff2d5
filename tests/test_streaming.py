"""Maintained tables equal their definitions however the rows are batched, and whenever the job is stopped."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landloom import Namespace
from landloom.queries import live
from landloom.sources import files
from landloom.sources.tables import AIR_READINGS, FOREST_NODES, SCENE_PIXELS, SCENES
from landloom.streaming import sinks
from landloom.streaming.air import BandChanges, HourlyPollutants, LatestReadings
from tests.odd_tables import START
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    store,
    collect_sorted_tuples,
)

STREAMS = {
    live.stream_latest_readings: AIR_READINGS,
    live.stream_hourly_pollutants: AIR_READINGS,
    live.stream_pm25_alerts: AIR_READINGS,
    live.stream_pm25_band_changes: AIR_READINGS,
    live.stream_latest_clear_pixels: SCENE_PIXELS,
    live.stream_land_use_map: SCENE_PIXELS,
    live.stream_scene_land_use: SCENE_PIXELS,
}


def deliver_twice(spark, odd_dir, folder, query, partitioned, before_second):
    """Deliver the awkward rows in two random parts, and compare the table with its definition after each."""
    odd = Namespace(spark, odd_dir)
    source = Namespace(spark, f"{folder}/source")
    table = STREAMS[query]
    flat = Namespace(spark, f"{folder}/flat") if partitioned else source
    for fixed in (SCENES, FOREST_NODES):
        for namespace in {source, flat}:
            shutil.copytree(odd.path(fixed), namespace.path(fixed))
    rows = pq.read_table(odd.path(table))
    order = random.Random(1).sample(range(rows.num_rows), rows.num_rows)

    def catch_up():
        return query(spark, source.root, output_dir=f"{folder}/target")

    for name, part in (
        ("first", rows.take(order[300:])),
        ("second", rows.take(order[:300])),
    ):
        store(flat, table, part, name)
        if partitioned:
            pq.write_to_dataset(
                part,
                source.path(table),
                ["country" if table is AIR_READINGS else "scene_id"],
            )
        if name == "second":
            before_second(catch_up)
        assert_same_rows(
            catch_up().toArrow(), run_reference_sql(query.__name__, flat.root)
        )


def check_all_streams(
    spark, odd_dir, tmp_path, partitioned, before_second=lambda catch_up: None
):
    with ThreadPoolExecutor(4) as pool:
        runs = [
            pool.submit(
                deliver_twice,
                spark,
                odd_dir,
                tmp_path / query.__name__,
                query,
                partitioned,
                before_second,
            )
            for query in STREAMS
        ]
    for run in runs:
        run.result()


def test_late_rows_and_a_crash_leave_every_table_exact(
    spark, odd_dir, tmp_path, monkeypatch
):
    publish = sinks.ShardedTable._publish
    crashed = set()

    # The job dies when its output has changed but Spark has not yet recorded the batch, which it then replays.
    def publish_and_die(table, staging, **staged):
        publish(table, staging, **staged)
        if table.namespace.root.endswith("target") and staging not in crashed:
            crashed.add(staging)
            raise OSError("made-up crash")

    def crash(catch_up):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            catch_up()

    monkeypatch.setattr(sinks.ShardedTable, "_publish", publish_and_die)
    check_all_streams(spark, odd_dir, tmp_path, partitioned=False, before_second=crash)


def test_every_stream_reads_a_partitioned_table(spark, odd_dir, tmp_path):
    check_all_streams(spark, odd_dir, tmp_path, partitioned=True)


def make_pm25_reading(day, value, location="Pier"):
    place = {"country": "TH", "location": location, "latitude": 1.0, "longitude": 2.0}
    return {
        **place,
        "pollutant": "pm25",
        "value": value,
        "timestamp": START + timedelta(day),
    }


def list_shard_files(target):
    return set(Path(target.root).glob("**/*.parquet/shard=*/*.parquet"))


def test_a_late_reading_withdraws_a_change_on_a_much_later_day(spark, source, target):
    def log(part, *rows):
        store(source, AIR_READINGS, rows, part)
        return collect_sorted_tuples(
            live.stream_pm25_band_changes(spark, source.root, target.root),
            "pm25",
            "previous_label",
        )

    assert log("nothing usable", {}) == []
    assert log("first", make_pm25_reading(0, 5.0), make_pm25_reading(30, 60.0)) == [
        (5, None),
        (60, "Good"),
    ]
    assert log("late", make_pm25_reading(10, 70.0)) == [(5, None), (70, "Good")]


def test_a_batch_rewrites_only_the_shards_that_it_touches(spark, source, target):
    def files_after(part, *rows):
        store(source, AIR_READINGS, rows, part)
        live.stream_pm25_alerts(spark, source.root, target.root)
        return set(Path(target.root).glob("pm25_alerts.parquet/*/*.parquet"))

    before = files_after(
        "first", make_pm25_reading(0, 60.0), make_pm25_reading(1, 60.0)
    )
    after = files_after("second", make_pm25_reading(1, 300.0))
    assert len(before) == len(after) == 2 and len(before & after) == 1


def test_the_change_log_survives_a_crash_in_the_middle_of_each_of_its_tables(
    spark, target, monkeypatch
):
    log = BandChanges(target)
    move = files.move
    moves = count()
    log.apply(
        frame(
            spark,
            AIR_READINGS,
            [make_pm25_reading(0, 5.0), make_pm25_reading(30, 60.0)],
        ),
        0,
    )

    def move_and_die(*arguments):
        move(*arguments)
        if next(moves) % 3 == 1:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", move_and_die)
        for attempts in count(1):
            with suppress(OSError):
                log.apply(
                    frame(
                        spark,
                        AIR_READINGS,
                        [make_pm25_reading(10, 70.0), make_pm25_reading(31, 1.0)],
                    ),
                    1,
                )
                break
    log.apply(frame(spark, AIR_READINGS, [make_pm25_reading(10.1, 6.0)]), 2)
    assert attempts > 3
    assert [
        row[1] for row in collect_sorted_tuples(log.read(), "changed_at", "pm25")
    ] == [5, 70, 6, 60, 1]


def test_a_small_batch_neither_reads_nor_rewrites_old_days(spark, target):
    log = BandChanges(target)
    log.apply(
        frame(
            spark,
            AIR_READINGS,
            [make_pm25_reading(day, 5.0 + day % 2 * 50) for day in range(0, 70, 7)],
        ),
        0,
    )
    last_week = max(log.day_ends.shards())
    old = {
        file
        for file in list_shard_files(target)
        if 100 < int(file.parent.name.partition("=")[2]) < last_week
    }
    # The old days' files are corrupted on purpose, so that reading one would fail.
    for file in old:
        file.write_bytes(b"not to be read")
    log.apply(
        frame(
            spark,
            AIR_READINGS,
            [make_pm25_reading(63.01, 300.0), make_pm25_reading(80, 5.0)],
        ),
        1,
    )
    assert len(old) == 3 * 9 and {file.read_bytes() for file in old} == {
        b"not to be read"
    }


def test_a_journal_keeps_few_files_over_many_batches(spark, target, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_APPENDS", 1)
    hours = HourlyPollutants(target)
    for batch_id in range(5):
        hours.apply(
            frame(
                spark,
                AIR_READINGS,
                [make_pm25_reading(0, float(batch_id)), make_pm25_reading(0, 0.0)],
            ),
            batch_id,
        )
        assert len(hours.journal.read().inputFiles()) <= 2
    assert collect_sorted_tuples(
        hours.read(), "reading_count", "mean_value", "max_value"
    ) == [(5, 2, 4)]


def test_only_the_shards_with_a_newer_reading_are_rewritten_and_their_number_is_kept(
    spark, target
):
    stations = [f"station {n}" for n in range(30)]
    LatestReadings(target, shards=3).apply(
        frame(spark, AIR_READINGS, [make_pm25_reading(5, 1.0, it) for it in stations]),
        0,
    )
    before = list_shard_files(target)
    resumed = LatestReadings(target, shards=50)
    resumed.apply(
        frame(
            spark,
            AIR_READINGS,
            [
                make_pm25_reading(6, 2.0, stations[0]),
                *(make_pm25_reading(4, 3.0, it) for it in stations),
            ],
        ),
        1,
    )
    assert (
        len(before),
        len(list_shard_files(target)),
        len(before & list_shard_files(target)),
    ) == (3, 3, 2)
    assert collect_sorted_tuples(resumed.read(), "value") == [(1,)] * 29 + [(2,)]
