from collections import defaultdict
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from landloom import Box
from landloom.functions.formulas import compile_formula
from landloom.functions.mercator import mercator_tile
from landloom.functions.spectral import BANDS, INDICES, display_channel, is_clear
from landloom.operators.raster import composites, scenes
from landloom.queries import imagery
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS, CellRange
from landloom.sources.tables import SCENE_PIXELS
from landloom.sources.tile_store import TRUE_COLOR_TILES, read_tile
from tests.support import (
    assert_quantile,
    evaluate_column_function,
    frame,
    get_query_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def test_default_aoi_has_2226_cells_per_side():
    assert DEFAULTS.cells == CellRange(0, 0, 2225, 2225)


def test_masks_only_cloud_cirrus_and_null_qa(spark):
    assert (
        evaluate_column_function(
            spark, is_clear, "int", [0, 512, 1024, 2048, 3072, None]
        )
        == [True] * 2 + [False] * 4
    )


def test_spectral_indices_are_computed_from_reflectance(spark):
    pixel_df = frame(
        spark,
        SCENE_PIXELS,
        [{"b2": 500, "b3": 800, "b4": 1000, "b8": 4000, "b11": 2000}],
    )
    assert scenes.with_features(pixel_df).select(*INDICES).first() == pytest.approx(
        (0.6, 6 / 13, -2 / 3, -1 / 3)
    )


def test_display_stretch_clamps_and_rounds_half_up(spark):
    stretch = partial(display_channel, black=0.0, white=0.3)
    assert evaluate_column_function(
        spark, stretch, "double", [-5, 100, 99.5, 1000, 4000, None]
    ) == [0, 9, 8, 85, 255, None]


def test_mercator_tile_matches_known_location(spark):
    assert spark.range(1).withColumns(mercator_tile("100.55D", "14.35D", 10)).first()[
        1:
    ] == (798, 470)


def test_composite_uses_one_shuffle_with_filter_pushdown_and_column_pruning(
    spark, tiny_dir
):
    plan = get_query_plan(imagery.feature_image(spark, tiny_dir))
    assert plan.count("hashpartitioning") == 1
    assert "LessThanOrEqual(px,2225)" in plan and "In(scene_id" in plan
    assert "b11" not in get_query_plan(imagery.true_color_image(spark, tiny_dir))


def test_scene_join_fallback_matches_in_list_filter(spark, odd_dir, monkeypatch):
    expected = collect_sorted_tuples(imagery.scene_indices(spark, odd_dir))
    monkeypatch.setattr(scenes, "MAX_LISTED_SCENES", 3)
    joined_df = imagery.scene_indices(spark, odd_dir)
    assert "In(scene_id" not in get_query_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == expected


def test_aoi_date_range_and_cloud_limit_are_configurable(spark, odd_dir):
    def collect_cells(**overrides):
        return collect_sorted_tuples(
            imagery.feature_image(spark, odd_dir, replace(DEFAULTS, **overrides)),
            "px",
            "py",
        )

    assert collect_cells(aoi=Box(100.4499, 14.4499, 100.4501, 14.45)) == [
        (-1, 0),
        (0, 0),
    ]
    assert collect_cells(start_date=date(2025, 1, 1), end_date=date(2026, 1, 1)) == []
    assert collect_cells(max_cloud_pct=5.0) == []


def test_formulas_follow_precedence_and_guard_division(spark):
    def evaluate(formula):
        return evaluate_column_function(
            spark,
            lambda band: compile_formula(formula, {"X": band}),
            "double",
            [4.0, None],
        )

    assert evaluate(" -X + 6 /\n2 * (1 - -1e0)") == [2.0, None]
    assert evaluate("1 / (X - 4 + 1e-10)") == [None, None]


@pytest.mark.parametrize(
    "formula", ["X + Y", "X ** 2", "abs(X)", "X.real", "'X'", "True", "X +", ""]
)
def test_formula_rejects_unsupported_syntax_and_unbound_variables(spark, formula):
    with pytest.raises(ValueError, match="[Ff]ormula"):
        compile_formula(formula, {"X": "b2"})


def test_formula_rejects_variable_bound_to_unknown_band(spark):
    with pytest.raises(ValueError, match="b99"):
        composites.evaluate_formulas(
            frame(spark, SCENE_PIXELS, []), {"f": "X"}, {"X": "b99"}
        )


def test_read_tile_uses_partition_pruning(spark, odd_dir, target):
    layer_df = imagery.true_color_tiles(spark, odd_dir, output_dir=target.root)
    x, y = max(collect_sorted_tuples(layer_df.filter("zoom = 13"), "tile_x", "tile_y"))
    tile_df = read_tile(target, TRUE_COLOR_TILES, 13, x, y)
    assert collect_sorted_tuples(tile_df, *layer_df.columns) == collect_sorted_tuples(
        layer_df.filter(f"zoom = 13 AND tile_x = {x} AND tile_y = {y}")
    )
    assert (
        "(sheet" in get_query_plan(tile_df).split("PartitionFilters")[1].splitlines()[0]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_median_composite_is_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations_by_cell = defaultdict(list)
    for row in collect_dicts(
        scenes.clip(Inputs(spark, data_dir).clear_observations(), DEFAULTS)
    ):
        observations_by_cell[row["px"], row["py"]].append(row)
    for row in collect_dicts(imagery.approx_median_composite(spark, data_dir)):
        observations = observations_by_cell.pop((row["px"], row["py"]))
        assert row["clear_count"] == len(observations)
        for band in BANDS:
            values = [
                observation[band] * 0.0001
                for observation in observations
                if observation[band] is not None
            ]
            assert_quantile(row[band], values, 0.5, slack=0.05)
    assert not observations_by_cell


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_stretch_limits_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_scene_band = defaultdict(list)
    for row in collect_dicts(
        Inputs(spark, data_dir).pixels().filter("qa60 & 3072 = 0")
    ):
        for band in BANDS:
            if row[band] is not None:
                values_by_scene_band[row["scene_id"], band].append(row[band])
    for row in imagery.approx_band_stretch(spark, data_dir).collect():
        values = values_by_scene_band.pop((row.scene_id, row.band))
        assert row.value_count == len(values)
        assert_quantile(row.low_dn, values, 0.02, slack=0.005)
        assert_quantile(row.high_dn, values, 0.98, slack=0.005)
    assert not values_by_scene_band
