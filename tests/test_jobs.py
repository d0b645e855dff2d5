"""End-to-end tests for job outputs, reports and input validation."""

import json
import shutil
from dataclasses import replace
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from landloom import BandScale, Box, LandUseSettings, MissingInputError, Namespace, cli
from landloom.operators.raster.sampling import with_grid_cell
from landloom.operators.raster.tiles import build_class_pyramid
from landloom.plans.features import write_training_samples
from landloom.plans.ingest import ingest_polygons, read_stored_polygons
from landloom.plans.labels import LabelReport, write_label_points
from landloom.plans.land_use_map import write_land_use_map
from landloom.plans.refresh import refresh_tables
from landloom.plans.station_map import StationMapReport, write_station_map
from landloom.plans.workflow import STAGES, Workflow
from landloom.queries import imagery, land_use, live, models, vector
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS
from landloom.sources import files, scratch, tables, tile_store
from landloom.sources.geojson import write_geojson
from tests.odd_tables import make_polygon_feature, make_rectangle
from tests.support import (
    make_arrow_table,
    frame,
    get_query_plan,
    collect_dicts,
    store,
    collect_sorted_tuples,
)

SMALL_FOREST_SETTINGS = replace(DEFAULTS, tree_count=5, max_depth=4)


def test_station_map_rerun_overwrites_output(source, target):
    base_row = {"city": "Port", "latitude": 1.0, "longitude": 2.0}
    keys = [
        ("TH", "a", "pm25"),
        ("TH", "a", "o3"),
        ("TH", "b", "o3"),
        ("LA", "c", "o3"),
    ]
    store(
        source,
        tables.AIR_READINGS,
        [base_row | dict(zip(("country", "location", "pollutant"), k)) for k in keys],
    )
    assert write_station_map(source, target) == StationMapReport(
        latest_count=3, station_count=2
    )
    assert collect_sorted_tuples(
        target.read(tables.STATION_VIEW), "south", "west", "north", "east"
    ) == [(5.6, 97.3, 20.5, 105.7)]
    first, *_, last = collect_sorted_tuples(target.read(tables.STATION_LEGEND))
    assert (first, last) == (
        (1, 12, "green", "Good"),
        (8, None, "gray", "No PM2.5 data"),
    )
    write_station_map(source, target, "LA")
    [marker] = target.read(tables.STATION_MARKERS).collect()
    assert marker.popup.startswith("<b>c</b>")
    assert collect_sorted_tuples(
        target.read(tables.STATION_VIEW), "center_lat", "center_lon"
    ) == [(1, 2)]
    write_station_map(source, target, "nowhere")
    assert not any(
        map(
            target.has,
            (tables.STATION_MARKERS, tables.STATION_LEGEND, tables.STATION_VIEW),
        )
    )


def test_station_map_uses_custom_color_scale(source, target):
    station = {
        "country": "TH",
        "location": "a",
        "city": "Port",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    store(source, tables.AIR_READINGS, [station | {"pollutant": "pm25", "value": 9.0}])
    write_station_map(
        source, target, scale=BandScale([(5, "white", "Clean"), (10, "pink", "Hazy")])
    )
    assert collect_sorted_tuples(
        target.read(tables.STATION_MARKERS), "color", "tooltip"
    ) == [("pink", "a (Hazy)")]
    legend = collect_sorted_tuples(target.read(tables.STATION_LEGEND))
    assert [label for *_, label in legend] == [
        "Clean",
        "Hazy",
        "Unknown",
        "No PM2.5 data",
    ]


@pytest.mark.parametrize(
    "table",
    [tables.LAND_USE_LAYER, tile_store.LAND_USE_TILES],
    ids=lambda table: table.name,
)
def test_failed_overwrite_preserves_existing_rows(spark, target, monkeypatch, table):
    def write(value_expr):
        df = spark.range(4).selectExpr(
            *(f"{value_expr} AS {name}" for name in table.columns)
        )
        (tile_store.write_tiles if "zoom" in table.columns else Namespace.replace)(
            target, table, df
        )

    def failing_move(spark, path, destination, original_move=files.move):
        if path.endswith(f"_spare/{table.name}"):
            raise OSError("made-up failure")
        original_move(spark, path, destination)

    write("1")
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        write("IF(id < 3, 2, raise_error('made-up failure'))")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(files, "move", failing_move)
        write("2")
    assert collect_sorted_tuples(target.read(table), "class_id") == [(1,)] * 4
    write("3")
    assert collect_sorted_tuples(target.read(table), "class_id") == [(3,)] * 4


@pytest.mark.parametrize(
    ("table", "column", "jobs"),
    [
        (
            tables.SCENE_PIXELS,
            "qa60",
            [land_use.land_use_map, imagery.build_training_samples],
        ),
        (tables.AIR_READINGS, "timestamp", [live.stream_latest_readings]),
        (
            tables.SCENES,
            "cloud_pct",
            [
                land_use.land_use_end_to_end,
                imagery.true_color_tiles,
                land_use.land_use_tiles,
            ],
        ),
        (
            tables.MAP_FEATURES,
            "all_tags",
            [vector.build_label_points, vector.ingest_map_polygons],
        ),
        (
            tables.BAND_SAMPLES,
            "b8",
            [models.train_land_use_model, models.fully_grown_forest],
        ),
        (
            tables.FOREST_NODES,
            "threshold",
            [land_use.land_use_map, models.save_model_version],
        ),
        (tables.SURVEY_POINTS, "lon", [imagery.build_training_samples]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_missing_input_column_fails_job_before_writing(
    spark, odd_dir, source, target, table, column, jobs
):
    shutil.copytree(
        odd_dir, source.root, ignore=shutil.ignore_patterns(f"{table.name}.parquet")
    )
    store(
        source,
        table,
        pq.read_table(Namespace(spark, odd_dir).path(table)).drop_columns(column),
    )
    for job in jobs:
        with pytest.raises(MissingInputError, match=f"lacks the columns {column}"):
            job(spark, source.root, output_dir=target.root)
    assert files.children(spark, target.root) == []


def test_refresh_rebuilds_both_tables_only_when_label_points_exist(
    spark, tiny_dir, target
):
    label_report, sampling_report = refresh_tables(Namespace(spark, tiny_dir), target)
    with pytest.raises(MissingInputError, match="label point"):
        refresh_tables(
            Namespace(spark, tiny_dir),
            target,
            LandUseSettings(aoi=Box(-50, -50, -49, -49)),
        )
    assert collect_sorted_tuples(
        target.read(tables.LABEL_POINTS)
    ) == collect_sorted_tuples(vector.build_label_points(spark, tiny_dir))
    assert label_report.total_points == sampling_report.loaded
    assert sampling_report.written == target.read(tables.TRAINING_SAMPLES).count() > 0


def test_polygon_store_preserves_labels_and_pushes_down_bbox_filter(
    spark, odd_dir, target
):
    features_df = Inputs(spark, odd_dir).features()
    for _ in range(2):
        report = ingest_polygons(features_df, target)
    assert report.stored == target.read(tables.POLYGON_STORE).count()
    assert (
        sum(report.quarantined.values())
        == target.read(tables.POLYGON_QUARANTINE).count()
        > 0
    )
    aoi_polygons_df = read_stored_polygons(target, DEFAULTS.aoi)
    write_label_points(aoi_polygons_df, target)
    assert collect_sorted_tuples(
        target.read(tables.LABEL_POINTS)
    ) == collect_sorted_tuples(vector.build_label_points(spark, odd_dir))
    assert "LessThanOrEqual(west,100.65)" in get_query_plan(aoi_polygons_df)


def test_station_map_is_skipped_for_country_without_readings(source, target):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        write_station_map(source, target)
    store(source, tables.AIR_READINGS, [{"country": "TH"}])
    assert write_station_map(source, target) == StationMapReport(0, 0)
    assert not target.has(tables.STATION_MARKERS)


def test_schema_mismatch_is_not_treated_as_empty_input(source, target):
    store(source, tables.AIR_READINGS, make_arrow_table(tables.SCENES, []))
    with pytest.raises(MissingInputError, match="lacks the columns location, city"):
        write_station_map(source, target)


def test_label_job_flags_under_quota_and_empty_classes(spark, target):
    tags = [("building", "yes")] * 3 + [("natural", "wood")]
    square = [[make_rectangle(0, 0, 1, 1)]]
    features_df = frame(
        spark,
        tables.MAP_FEATURES,
        [make_polygon_feature(n, square, tag) for n, tag in enumerate(tags)],
    )
    for _ in range(2):
        report = write_label_points(
            features_df, target, LandUseSettings(aoi=Box(1, 1, 2, 2), quota=2)
        )
    assert report == LabelReport(
        {"water": 0, "urban": 2, "agri": 0, "tree": 1}, 3, ["water", "agri", "tree"]
    )
    assert (
        collect_sorted_tuples(target.read(tables.LABEL_POINTS), "lon", "lat")
        == [(0.5, 0.5)] * 3
    )


def test_sampling_report_accounts_for_every_point(spark, odd_dir, target):
    inputs = Inputs(spark, odd_dir)
    report = write_training_samples(
        inputs.field_points(), inputs.feature_image(), target
    )
    totals = imagery.sampling_coverage(spark, odd_dir).toPandas().sum()
    assert (
        report.loaded
        == totals.loaded
        > report.sampled
        == totals.sampled
        > report.written
        == totals.written
    )
    assert report.nulls_per_feature["b12"] == totals.null_b12 > 0
    assert (
        report.written
        == sum(report.written_per_class.values())
        == target.read(tables.TRAINING_SAMPLES).count()
    )


def test_map_job_writes_all_layers(spark, odd_dir, target):
    inputs = Inputs(spark, odd_dir)
    report = write_land_use_map(
        inputs.feature_image(), inputs.field_points(), inputs.classifier(), target
    )
    markers = collect_sorted_tuples(vector.sample_markers(spark, odd_dir))
    assert (report.cell_count, report.point_count) == (
        target.read(tables.LAND_USE_LAYER).count(),
        len(markers),
    )
    assert collect_sorted_tuples(target.read(tables.SAMPLE_MARKERS)) == markers
    assert collect_sorted_tuples(
        target.read(tables.TRUE_COLOR_LAYER)
    ) == collect_sorted_tuples(imagery.true_color_image(spark, odd_dir))
    legend = target.read(tables.LAND_USE_LEGEND).collect()
    assert [row.class_name for row in legend] == ["water", "urban", "agri", "tree"]
    assert target.read(tables.LAND_USE_VIEW).first()[:2] == pytest.approx(
        (100.55, 14.35)
    )


def test_workflow_classifies_most_label_points_correctly(spark, sample_dir, target):
    classified_df = land_use.land_use_end_to_end(
        spark, sample_dir, output_dir=target.root
    )
    points_df = with_grid_cell(
        target.read(tables.LABEL_POINTS), DEFAULTS.grid
    ).withColumnRenamed("class_id", "label")
    assert classified_df.count() == target.read(tables.FEATURE_IMAGE).dropna().count()
    assert (
        points_df.join(classified_df, ["px", "py"])
        .selectExpr("avg(int(label = class_id))")
        .first()[0]
        >= 0.75
    )


def test_trained_map_is_tiled_analyzed_and_republished_without_retraining(
    spark, tiny_dir, target, tmp_path
):
    published_df = land_use.publish_trained_map(
        spark, tiny_dir, SMALL_FOREST_SETTINGS, target.root
    )
    layer_df = target.read(tables.LAND_USE_LAYER)
    columns = tile_store.LAND_USE_TILES.columns
    assert collect_sorted_tuples(
        published_df.where("layer = 'land_use'"), *columns
    ) == collect_sorted_tuples(
        build_class_pyramid(layer_df, SMALL_FOREST_SETTINGS.grid)
    )
    image_tiles_df = imagery.true_color_tiles(spark, tiny_dir)
    assert collect_sorted_tuples(
        published_df.where("layer = 'true_color'"), *image_tiles_df.columns
    ) == collect_sorted_tuples(image_tiles_df)
    assert collect_sorted_tuples(
        tile_store.read_tile(target, tile_store.LAND_USE_TILES, 0, 0, 0), "cell_count"
    ) == [(layer_df.count(),)]

    saved_model_settings = replace(SMALL_FOREST_SETTINGS, model_dir=target.root)
    saved_map_settings = replace(SMALL_FOREST_SETTINGS, map_dir=target.root)
    for settings in (saved_model_settings, saved_map_settings):
        totals_df = land_use.land_use_totals(spark, tiny_dir, settings).where(
            "cell_count > 0"
        )
        assert collect_sorted_tuples(
            totals_df, "class_id", "cell_count"
        ) == collect_sorted_tuples(layer_df.groupBy("class_id").count())
    republished_df = land_use.publish_trained_map(
        spark, tiny_dir, saved_model_settings, str(tmp_path / "again"), train=False
    )
    assert (
        collect_sorted_tuples(republished_df) == collect_sorted_tuples(published_df)
        and target.read(tables.MODEL_RUNS).count() == 1
    )


def test_workflow_uses_custom_classes_rules_and_stretch(spark, sample_dir, target):
    cells_df = land_use.custom_scheme_map(spark, sample_dir, output_dir=target.root)
    legend = [(10, "wet", "navy"), (20, "vegetated", "olive"), (30, "built", "gray")]
    assert (
        sorted(set(collect_sorted_tuples(cells_df, "class_id", "class_name", "color")))
        == legend
    )
    assert (
        collect_sorted_tuples(
            target.read(tables.LAND_USE_LEGEND), "class_id", "class_name", "color"
        )
        == legend
    )
    confusion = json.loads(target.read(tables.MODEL_RUNS).first().confusion_matrix_json)
    assert (
        confusion["class_order"] == ["wet", "vegetated", "built"]
        and len(confusion["matrix"]) == 3
    )
    assert cells_df.selectExpr("avg(int(label_class_id = class_id))").first()[0] >= 0.75
    for row in collect_dicts(
        cells_df.join(target.read(tables.FEATURE_IMAGE).dropna(), ["px", "py"], "full")
    ):
        levels = (
            255 * (Fraction(round(row[band] * 20_000), 2) - 200) / 4300
            for band in ("b8", "b4", "b3")
        )
        assert [row["red"], row["green"], row["blue"]] == [
            min(max((2 * level + 1) // 2, 0), 255) for level in levels
        ]


def test_resumed_workflow_skips_finished_stages_and_produces_same_map(
    spark, tiny_dir, tmp_path
):
    uninterrupted, resumed = (
        Workflow(
            Namespace(spark, tiny_dir),
            Namespace(spark, str(tmp_path / name)),
            SMALL_FOREST_SETTINGS,
        )
        for name in ("one", "two")
    )
    assert tuple(uninterrupted.run()) == STAGES
    resumed.run_stage("labels")
    resumed.run_stage("features")
    assert list(resumed.run()) == ["train", "map"]
    assert collect_sorted_tuples(
        resumed.target.read(tables.LAND_USE_LAYER)
    ) == collect_sorted_tuples(uninterrupted.target.read(tables.LAND_USE_LAYER))

    resumed.run_stage("labels")
    assert resumed.finished_stages() == ["labels"]
    assert (
        replace(
            resumed, settings=replace(SMALL_FOREST_SETTINGS, seed=1)
        ).finished_stages()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "needed"),
    [("features", "labels"), ("train", "features"), ("map", "train")],
)
def test_missing_input_error_names_prerequisite_stage(source, target, stage, needed):
    store(target, tables.LABEL_POINTS, [])
    with pytest.raises(MissingInputError, match=f"'{needed}' stage first"):
        Workflow(source, target).run_stage(stage)


@pytest.mark.parametrize(
    "changes",
    [{"quota": 0}, {"train_fraction": 1.5}, {"end_date": DEFAULTS.start_date}],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        LandUseSettings(**changes)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    [file_path] = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file_path


def test_release_deletes_only_scratch_tables(spark, target):
    scratch_df = scratch.materialize(spark.range(1))
    output_df = target.replace(tables.SCENES, frame(spark, tables.SCENES, [{}]))
    scratch.release(scratch_df, output_df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (scratch_df, output_df)
    ] == [False, True]


def test_cli_runs_job_and_registers_output_tables(spark, tiny_dir, target):
    io_args = ["--input", tiny_dir, "--output", target.root]
    assert cli.main(["land-use", *io_args, "--stage", "map"]) == 1
    assert (
        cli.main(
            [
                "land-use",
                *io_args,
                "--tree-count",
                "3",
                "--max-depth",
                "3",
                "--database",
                "maps",
            ]
        )
        == 0
    )
    assert (
        spark.sql("SELECT count(DISTINCT tree_index) FROM maps.forest_nodes").first()[0]
        == 3
    )
    assert (
        spark.table("maps.land_use_layer").count()
        == target.read(tables.LAND_USE_LAYER).count()
        > 0
    )


def test_cli_loads_class_scheme_and_applies_first_matching_rule(
    spark, source, tmp_path
):
    feature_tags = [
        [("roof:shape", "dome"), ("sport", "golf")],
        [("sport", "golf")],
        [("sport", "chess")],
    ]
    store(
        source,
        tables.MAP_FEATURES,
        [
            make_polygon_feature(n, [[make_rectangle(0, 0, 1, 1)]], *tags)
            for n, tags in enumerate(feature_tags)
        ],
    )
    classes = [
        {"class_id": 7, "name": "roofed", "color": "red"},
        {"class_id": 5, "name": "green", "color": "lime"},
    ]
    rules = [
        {"class_id": 7, "tags": {"roof:shape": None}},
        {"class_id": 5, "tags": {"sport": ["golf"]}},
    ]
    scheme_path = tmp_path / "scheme.json"
    output_path = str(tmp_path / "result")
    scheme_path.write_text(json.dumps({"classes": classes, "rules": rules}))
    io_args = ["--input", source.root, "--output", output_path]
    assert (
        cli.main(["query", "feature_classes", *io_args, "--scheme", str(scheme_path)])
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "feature_id", "class_name"
    ) == [(0, "roofed"), (1, "green")]


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "latest_readings",
                "--input",
                odd_dir,
                "--country",
                "XA",
                "--output",
                path,
            ]
        )
        == 0
    )
    assert set(collect_sorted_tuples(spark.read.parquet(path), "country")) == {("XA",)}


@pytest.mark.parametrize(
    ("columns", "geometry"),
    [
        (
            ["2.5D AS longitude", "1D AS latitude"],
            {"type": "Point", "coordinates": [2.5, 1]},
        ),
        (["double('nan') AS lon", "1D AS lat"], None),
        (
            ["0 AS px", "0 AS py"],
            {
                "type": "Point",
                "coordinates": pytest.approx([100.450045, 14.449955], abs=1e-6),
            },
        ),
        (
            ["'POLYGON((0 0, 1 0, 1 1, 0 0))' AS wkt"],
            {
                "type": "MultiPolygon",
                "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]],
            },
        ),
    ],
)
def test_layers_are_written_as_geojson(spark, tmp_path, columns, geometry):
    path = str(tmp_path / "layer")
    write_geojson(
        spark.range(1, numPartitions=1).selectExpr("'น้ำ' AS label", *columns),
        path,
        DEFAULTS.grid,
    )
    feature = json.loads(spark.read.text(path).first().value)
    assert (feature["type"], feature["geometry"], feature["properties"]["label"]) == (
        "Feature",
        geometry,
        "น้ำ",
    )
