"""Test fitted models on holdout accuracy and exact export, since they have no fixed expected output."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from landloom import MissingInputError
from landloom.functions.spectral import FEATURES
from landloom.operators.learning import nearest, training, validation
from landloom.operators.learning.clustering import cluster_cells
from landloom.operators.learning.scoring import Classifier
from landloom.operators.raster.composites import filter_complete_cells
from landloom.plans.train import train_model
from landloom.queries import land_use, models, vector
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS
from landloom.sources.tables import (
    BAND_SAMPLES,
    FEATURE_IMAGE,
    FOREST_NODES,
    MODEL_RUNS,
    TRAINING_SAMPLES,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    collect_dicts,
    collect_sorted_tuples,
)

SMALL_FOREST_SETTINGS = replace(DEFAULTS, tree_count=7, max_depth=5)


def test_trained_forest_is_accurate_on_test_set(spark, sample_dir):
    [run] = models.train_land_use_model(spark, sample_dir).collect()
    split_df = models.train_test_split(spark, sample_dir)
    test_counts_by_class = dict(
        split_df.where("split = 'test'").groupBy("class_id").count().collect()
    )
    confusion = json.loads(run.confusion_matrix_json)
    matrix = np.array(confusion["matrix"])
    assert (run.model_version, run.tree_count) == ("rf_v1", 100)
    assert (run.train_count + run.test_count, run.test_count) == (
        split_df.count(),
        matrix.sum(),
    )
    assert confusion["class_order"] == ["water", "urban", "agri", "tree"]
    assert dict(enumerate(matrix.sum(axis=1), start=1)) == test_counts_by_class
    assert run.overall_accuracy == matrix.trace() / matrix.sum() >= 0.85
    assert set(json.loads(run.variable_importance_json)) == set(FEATURES)


def test_retraining_overwrites_trees_and_appends_run(spark, odd_dir, target):
    samples_df = Inputs(spark, odd_dir).source.read(BAND_SAMPLES)
    train_model(samples_df, target, SMALL_FOREST_SETTINGS)
    report = train_model(
        samples_df, target, replace(SMALL_FOREST_SETTINGS, tree_count=3)
    )
    assert collect_sorted_tuples(
        target.read(FOREST_NODES).select("tree_index").distinct()
    ) == [(0,), (1,), (2,)]
    assert target.read(MODEL_RUNS).count() == 2
    assert list(report.importance.values()) == sorted(
        report.importance.values(), reverse=True
    )


def test_training_fails_without_valid_samples(spark, target):
    with pytest.raises(MissingInputError, match="'features' stage"):
        train_model(
            frame(spark, BAND_SAMPLES, [{"point_id": 1, "class_id": 1}]), target
        )


def test_training_is_independent_of_partitioning_and_row_order(spark, odd_dir):
    samples_df = Inputs(spark, odd_dir).split_samples()
    samples_df = samples_df.union(
        samples_df.where("class_id = 4")
        .selectExpr("*", "explode(sequence(1, 50)) AS n")
        .drop("n")
    )
    layouts = (samples_df, samples_df.repartition(5).sortWithinPartitions("b8"))
    first, second = (
        collect_sorted_tuples(
            training.fit_forest(df, SMALL_FOREST_SETTINGS).export(spark, "v")
        )
        for df in layouts
    )
    assert first == second


def test_feature_importances_are_ranked_and_normalized(spark, tiny_dir):
    rows = sorted(
        models.feature_importance(spark, tiny_dir).collect(),
        key=lambda row: row.importance_rank,
    )
    importances = [row.importance for row in rows]
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert importances[0] <= 0.6 and importances[5] > 0.01


def test_reloaded_forest_predictions_match_fitted_forest(spark, sample_dir):
    predictions = models.reloaded_model_predictions(spark, sample_dir).toPandas()
    test_predictions = predictions[predictions.split == "test"]
    assert len(predictions) == models.train_test_split(spark, sample_dir).count()
    assert (predictions.trained_class_id == predictions.reloaded_class_id).all()
    assert (
        test_predictions.reloaded_class_id == test_predictions.class_id
    ).mean() >= 0.85


def test_forest_uses_same_hyperparameters_and_only_seen_classes_for_any_sample_size(
    spark,
):
    params_per_forest = []
    for count in (1, 2, 49, 50, 5000):
        labels = [(2, 4)[n % 2] for n in range(count)]
        samples = [
            {"class_id": label, **dict.fromkeys(FEATURES, label + n / count)}
            for n, label in enumerate(labels)
        ]
        forest = training.fit_forest(frame(spark, TRAINING_SAMPLES, samples), DEFAULTS)
        assert set(
            collect_sorted_tuples(
                forest.export(spark, "v").where("feature IS NULL"), "class_id"
            )
        ) == {(label,) for label in labels}
        params_per_forest.append(
            [
                {
                    param.name: value
                    for param, value in subforest.extractParamMap().items()
                }
                for subforest in forest.groves
            ]
        )
    fully_grown_params = {
        "maxDepth": 30,
        "maxBins": 256,
        "minInstancesPerNode": 1,
        "minWeightFractionPerNode": 0,
    }
    expected = [
        subforest_params
        | fully_grown_params
        | {"bootstrap": True, "subsamplingRate": 0.5}
        for subforest_params in params_per_forest[0]
    ]
    assert all(forest_params == expected for forest_params in params_per_forest)


@pytest.mark.parametrize("count", [1, 19])
def test_subforests_produce_requested_number_of_distinct_trees(spark, tiny_dir, count):
    forest = training.fit_forest(
        Inputs(spark, tiny_dir).split_samples(),
        replace(SMALL_FOREST_SETTINGS, tree_count=count),
    )
    nodes = collect_sorted_tuples(
        forest.export(spark, "v"), "tree_index", "node_id", "feature", "threshold"
    )
    assert [tree for tree, node_id, *_ in nodes if node_id == 0] == list(range(count))
    assert (
        len(
            {
                tuple(node[1:] for node in nodes if node[0] == tree)
                for tree in range(count)
            }
        )
        == count
    )


def test_fully_grown_forest_reports_depth_and_support_per_node(
    spark, sample_dir, target
):
    node_rows = collect_dicts(
        models.fully_grown_forest(spark, sample_dir, output_dir=target.root)
    )
    nodes = {(node["tree_index"], node["node_id"]): node for node in node_rows}
    support = Counter()
    samples_df = Inputs(spark, sample_dir).split_samples()
    train_rows = collect_dicts(samples_df.where("split = 'train'"))
    for row in train_rows:
        for tree in range(100):
            node, depth = nodes[tree, 0], 0
            while node:
                support[tree, node["node_id"], depth] += 1
                child_key = node["feature"] and (
                    "left_id"
                    if row[node["feature"]] <= node["threshold"]
                    else "right_id"
                )
                node, depth = child_key and nodes[tree, node[child_key]], depth + 1
    assert {
        (*key, node["depth"]): node["train_count"] for key, node in nodes.items()
    } == support
    assert (
        sum(node["feature"] is None for node in node_rows) / 100 >= len(train_rows) / 35
    )
    classified_df = Classifier.load(target, DEFAULTS.model_version).classify(samples_df)
    accuracy = dict(
        classified_df.selectExpr("split", "int(class_id = classification)")
        .groupBy("split")
        .avg()
        .collect()
    )
    assert accuracy["train"] >= 0.93 and accuracy["test"] >= 0.8


def test_every_spatial_fold_is_held_out_once(spark, sample_dir):
    folds = models.spatial_cross_validation(spark, sample_dir).collect()
    assert [row.fold for row in folds] == list(range(5))
    for row in folds:
        assert row.train_count == sum(
            other.test_count for other in folds if other != row
        )
        assert row.overall_accuracy == row.correct_count / row.test_count >= 0.8


def test_fold_without_train_or_test_rows_has_null_metrics(spark, odd_dir):
    single_block_df = (
        Inputs(spark, odd_dir)
        .split_samples()
        .drop("lon", "lat")
        .selectExpr("*", "-0.001D lon", "0D lat")
    )
    folds = validation.cross_validate(single_block_df, SMALL_FOREST_SETTINGS).collect()
    assert [row.test_count > 0 for row in folds] == [False, False, False, False, True]
    assert {row[3:] for row in folds} == {(None, None, None)}


def test_tuning_selects_by_validation_accuracy_and_tests_only_best_model(
    spark, sample_dir
):
    rows = models.forest_tuning(spark, sample_dir).collect()
    best = min(
        rows, key=lambda row: (-row.validation_accuracy, row.tree_count, row.max_depth)
    )
    random_values = models.train_test_split(spark, sample_dir).toPandas().random_value
    assert sorted(row[:2] for row in rows) == [
        (tree_count, depth) for tree_count in (25, 100) for depth in (4, 8, 12)
    ]
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_accuracy]
        == [best]
    )
    assert (best.fit_count, best.validation_count) == (
        (random_values < 0.55).sum(),
        random_values.between(0.55, 0.7, "left").sum(),
    )
    assert best.test_accuracy >= 0.85

    samples_df = Inputs(spark, sample_dir).split_samples()
    for row in (row for row in rows if row.tree_count == 25):
        settings = replace(DEFAULTS, tree_count=25, max_depth=row.max_depth)
        reference_forest = training.fit_forest(
            samples_df.where("random_value < 0.55"), settings
        )
        validation_df = samples_df.where("random_value >= 0.55 AND split = 'train'")
        classified_df = Classifier(reference_forest.export(spark, "v")).classify(
            validation_df
        )
        assert (
            row.validation_accuracy
            == classified_df.selectExpr("avg(int(classification = class_id))").first()[
                0
            ]
        )


def test_forest_trains_on_rasterized_polygon_labels(spark, sample_dir):
    cells_df = land_use.train_on_polygon_cells(spark, sample_dir)
    rasterized_df = vector.rasterize_labels(spark, sample_dir).where(
        "NOT contested AND px < 100 AND py < 100"
    )
    expected_df = filter_complete_cells(Inputs(spark, sample_dir).feature_image()).join(
        rasterized_df, ["px", "py"], "left"
    )
    assert collect_sorted_tuples(
        cells_df, "px", "py", "label_class_id"
    ) == collect_sorted_tuples(expected_df, "px", "py", "class_id")
    labeled = cells_df.where("label_class_id IS NOT NULL").toPandas()
    assert (
        (labeled.split == "test")
        == ((labeled.px // 4 + 3 * (labeled.py // 4)) % 10 >= 7)
    ).all()
    accuracy = (
        (labeled.class_id == labeled.label_class_id).groupby(labeled.split).mean()
    )
    assert accuracy["train"] >= 0.75 and accuracy["test"] >= 0.65


def test_cells_are_unclassified_without_polygon_labels(spark, odd_dir):
    cells_df = filter_complete_cells(Inputs(spark, odd_dir).feature_image()).selectExpr(
        "*", "bigint(NULL) AS label_class_id"
    )
    assert set(
        collect_sorted_tuples(
            validation.train_and_classify_cells(cells_df, SMALL_FOREST_SETTINGS),
            "split",
            "class_id",
        )
    ) == {(None, None)}


def test_spectral_clusters_are_compact_and_converged(spark, sample_dir):
    image_df = filter_complete_cells(Inputs(spark, sample_dir).feature_image())
    cells = (
        land_use.spectral_clusters(spark, sample_dir)
        .join(image_df, ["px", "py"], "full")
        .toPandas()
    )
    features = cells[list(FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(cells.cluster_id).mean().to_numpy()
    squared_distances = ((z_scores.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 8
    np.testing.assert_allclose(
        cells.squared_distance,
        squared_distances[cells.index, cells.cluster_id],
        atol=1e-9,
    )
    assert (squared_distances.argmin(axis=1) == cells.cluster_id).mean() >= 0.97
    assert cells.squared_distance.mean() <= 2


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_cells(
            filter_complete_cells(Inputs(spark, sample_dir).feature_image()),
            seed=1,
            max_iterations=1,
        )


def test_nearest_spectrum_matches_reference_across_regions_and_tasks(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(nearest, "SAMPLES_PER_REGION", 40)
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", 70)
    actual = land_use.nearest_training_spectrum(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("nearest_training_spectrum", sample_dir))


@pytest.mark.parametrize("count", [0, 1, 20])
def test_identical_cells_form_one_cluster(spark, count):
    cells_df = frame(
        spark,
        FEATURE_IMAGE,
        [{"px": n, "py": 0, **dict.fromkeys(FEATURES, 0.1)} for n in range(count)],
    )
    assert (
        collect_sorted_tuples(
            cluster_cells(cells_df, seed=1), "cluster_id", "squared_distance"
        )
        == [(0, 0.0)] * count
    )
