"""Test distributed forests: no process holds all nodes, and local and distributed splits give the same trees."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from landloom.functions.spectral import FEATURES
from landloom.kernels import splits
from landloom.kernels.splits import ID_MASK, TreeParams, children, grow_subtrees
from landloom.operators import deep_forest
from landloom.operators.learning import registry, scoring, training, validation
from landloom.queries import land_use, models
from landloom.queries.inputs import Inputs
from landloom.settings import DEFAULTS
from landloom.sources.tables import FOREST_NODES, TRAINING_SAMPLES
from tests.support import frame, collect_dicts, collect_sorted_tuples

SMALL_FOREST_SETTINGS = replace(DEFAULTS, tree_count=3)


@pytest.fixture(autouse=True)
def no_forest_in_one_process(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib gathers every node"),
    )


@pytest.fixture
def packed_trees(monkeypatch):
    """Return a function that, once called, forces every forest onto the packed-tree path used for large forests."""

    def enable_packed_trees():
        monkeypatch.setattr(scoring, "MAX_COLLECTED_NODES", 0)
        monkeypatch.setattr(
            scoring.Classifier,
            "_broadcast",
            lambda *_: pytest.fail("The nodes were collected"),
        )

    return enable_packed_trees


def weighted_gini_impurity(rows):
    weights = np.bincount(rows["label"], rows["weight"])
    return weights.sum() - (weights**2).sum() / max(weights.sum(), 1)


@pytest.mark.parametrize(("depth", "bins"), [(3, 16), (30, 16), (30, 300)])
def test_each_split_maximizes_gain_over_candidate_features(depth, bins):
    params = TreeParams(
        1,
        [0],
        bag_fraction=0.5,
        max_depth=depth,
        features_per_split=2,
        features=5,
        bins=bins,
        classes=3,
    )
    rng = np.random.default_rng(0)
    rows = np.empty(150, params.record)
    rows["bins"], rows["label"] = rng.integers(bins, size=(150, 5)), rng.integers(
        3, size=150
    )
    rows["weight"] = rng.integers(1, 4, size=150)
    levels = grow_subtrees(params, [(0, rows[:40]), (0, rows[40:])])
    nodes = {
        values[0]: dict(zip(level, values))
        for level in levels
        for values in zip(*level.values())
    }
    pending = [(0, rows)]
    while pending:
        key, node_rows = pending.pop()
        node, candidate_features = (
            nodes.pop(key),
            node_rows["bins"].T[params.tried(np.array([key])).ravel()],
        )
        left_masks = [
            column <= threshold
            for column in candidate_features
            for threshold in set(column)
        ]
        best_gain = max(
            weighted_gini_impurity(node_rows)
            - weighted_gini_impurity(node_rows[is_left])
            - weighted_gini_impurity(node_rows[~is_left])
            for is_left in left_masks
        )
        assert (
            node["label"]
            == np.bincount(node_rows["label"], node_rows["weight"]).argmax()
        )
        assert (node["feature"] >= 0) == (
            best_gain > 1e-9 and (key & ID_MASK) < 2**depth - 1
        )
        if node["feature"] >= 0:
            is_left = node_rows["bins"][:, node["feature"]] <= node["last_bin"]
            assert (
                node["gain"]
                == pytest.approx(best_gain)
                == weighted_gini_impurity(node_rows)
                - weighted_gini_impurity(node_rows[is_left])
                - weighted_gini_impurity(node_rows[~is_left])
            )
            pending += zip(children(key), (node_rows[is_left], node_rows[~is_left]))
    assert not nodes


@pytest.mark.parametrize("depth", [2, 30])
def test_large_nodes_are_split_individually_with_identical_results(monkeypatch, depth):
    params = TreeParams(
        1,
        [0],
        bag_fraction=0.5,
        max_depth=depth,
        features_per_split=2,
        features=5,
        bins=16,
        classes=3,
    )
    rng = np.random.default_rng(0)
    rows = np.empty(5000, params.record)
    rows["bins"], rows["label"] = rng.integers(16, size=(5000, 5)), rng.integers(
        3, size=5000
    )
    rows["weight"] = rng.integers(1, 4, size=5000)
    original_histogram = splits._histogram
    max_node_sizes = [0]

    def histogram_spy(params, nodes, cells, *args):
        max_node_sizes.append(np.bincount(cells // params.bins).max())
        return original_histogram(params, nodes, cells, *args)

    def grow_tree():
        fields = ("key", "feature", "last_bin", "label", "gain", "size")
        return sorted(
            node
            for level in grow_subtrees(params, [(0, rows)])
            for node in zip(*map(level.get, fields))
        )

    monkeypatch.setattr(splits, "_histogram", histogram_spy)
    nodes = grow_tree()
    assert max(max_node_sizes) < len(rows) / 10
    monkeypatch.setattr(splits, "CROWDED_ROWS_PER_CELL", len(rows))
    assert grow_tree() == nodes


def test_trees_are_independent_of_task_row_limit(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(deep_forest, "BLOCK_ROWS", 700)
    monkeypatch.setattr(training, "GROVES", 1)
    samples_df = Inputs(spark, sample_dir).split_samples()
    single_task_nodes = collect_dicts(
        training.fit_forest(samples_df, SMALL_FOREST_SETTINGS).nodes.orderBy("key")
    )
    monkeypatch.setattr(deep_forest, "SUBTREE_ROWS", 350)
    assert (
        collect_dicts(
            training.fit_forest(
                samples_df.repartition(3), SMALL_FOREST_SETTINGS
            ).nodes.orderBy("key")
        )
        == single_task_nodes
    )


def test_task_grows_multiple_subtree_batches(spark, monkeypatch):
    monkeypatch.setattr(deep_forest, "SUBTREE_ROWS", 50)
    monkeypatch.setattr(training, "GROVES", 1)
    cores = spark.sparkContext.defaultParallelism
    samples = [
        {"class_id": 1 + n // 50, **dict.fromkeys(FEATURES, n / 100)}
        for n in range(100)
    ]
    forest = training.fit_forest(
        frame(spark, TRAINING_SAMPLES, samples),
        replace(SMALL_FOREST_SETTINGS, tree_count=3 * cores),
    )
    assert len(forest.nodes.inputFiles()) <= cores + 1
    assert forest.nodes.count() == 3 * 3 * cores


def test_cross_validation_fits_folds_without_collecting_forest(spark, tiny_dir):
    folds = models.spatial_cross_validation(
        spark, tiny_dir, SMALL_FOREST_SETTINGS
    ).collect()
    assert (
        sum(row.correct_count for row in folds) / sum(row.test_count for row in folds)
        >= 0.7
    )


def test_packed_trees_produce_same_evaluation_metrics(spark, tiny_dir, packed_trees):
    expected = collect_dicts(
        models.train_land_use_model(spark, tiny_dir, SMALL_FOREST_SETTINGS)
    )
    packed_trees()
    assert (
        collect_dicts(
            models.train_land_use_model(spark, tiny_dir, SMALL_FOREST_SETTINGS)
        )
        == expected
    )


def test_packed_trees_produce_same_support_counts(spark, tiny_dir, packed_trees):
    expected = Counter(
        models.fully_grown_forest(spark, tiny_dir, SMALL_FOREST_SETTINGS).collect()
    )
    packed_trees()
    assert (
        Counter(
            models.fully_grown_forest(spark, tiny_dir, SMALL_FOREST_SETTINGS).collect()
        )
        == expected
    )


@pytest.mark.parametrize("packed", [False, True])
def test_visit_counts_are_emitted_per_tree_not_per_node(spark, packed_trees, packed):
    if packed:
        packed_trees()
    split_nodes = [
        {"feature": "b2", "threshold": float(n), "left_id": 301 + n, "right_id": n + 1}
        for n in range(300)
    ]
    skewed_tree = enumerate([*split_nodes, *[{"class_id": 1}] * 301])
    nodes_df = frame(
        spark,
        FOREST_NODES,
        [
            {"model_version": "v", "tree_index": 0, "node_id": n, **node}
            for n, node in skewed_tree
        ],
    )
    samples_df = frame(
        spark,
        TRAINING_SAMPLES,
        [dict.fromkeys(FEATURES, float(n)) for n in range(300)] * 2,
    ).repartition(2)
    assert scoring.Classifier(nodes_df).count_arrivals(samples_df).count() <= max(
        2, spark.sparkContext.defaultParallelism
    )
    expected = [(n, n, 600 - 2 * n) for n in range(301)] + [
        (301 + n, n + 1, 2) for n in range(300)
    ]
    support_df = registry.with_support(nodes_df, samples_df, DEFAULTS.scheme)
    assert (
        sorted(collect_sorted_tuples(support_df, "node_id", "depth", "support"))
        == expected
    )
    assert (
        collect_sorted_tuples(
            registry.with_support(nodes_df, samples_df.limit(0), DEFAULTS.scheme),
            "support",
        )
        == [(0,)] * 601
    )


def test_packed_tree_predictions_match_for_bins_and_stored_thresholds(
    spark, tiny_dir, packed_trees
):
    packed_trees()
    rows = models.reloaded_model_predictions(
        spark, tiny_dir, SMALL_FOREST_SETTINGS
    ).collect()
    expected = (
        Inputs(spark, tiny_dir)
        .split_samples()
        .select("point_id", "class_id", "split")
        .collect()
    )
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, expected))
    assert {row[3:] for row in rows} == {
        (class_id, class_id) for class_id in DEFAULTS.scheme.ids
    }


def test_only_informative_feature_gets_all_importance(spark):
    samples = [
        {"class_id": 1 + n // 50, **dict.fromkeys(FEATURES, 0.5), "ndwi": n / 100}
        for n in range(100)
    ]
    forest = training.fit_forest(
        frame(spark, TRAINING_SAMPLES, samples),
        replace(SMALL_FOREST_SETTINGS, features_per_split=10),
    )
    assert forest.ranked_importance() == dict.fromkeys(FEATURES, 0) | {"ndwi": 1}


def test_trains_on_polygon_cells_without_collecting_forest(spark, sample_dir):
    train_df = land_use.train_on_polygon_cells(
        spark, sample_dir, SMALL_FOREST_SETTINGS
    ).filter("split = 'train'")
    assert (
        train_df.selectExpr("avg(int(class_id <=> label_class_id))").first()[0] >= 0.7
    )


def test_tuning_fits_parameter_grid_without_collecting_forest(spark, sample_dir):
    samples_df = Inputs(spark, sample_dir).split_samples()
    stumps, deep = validation.tune_forest(
        samples_df, DEFAULTS, tree_counts=[3], max_depths=[1, 8]
    ).collect()
    assert deep.is_best and deep.validation_accuracy > stumps.validation_accuracy


def test_tuning_bins_rows_once_and_bootstraps_each_tree_once(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(deep_forest, "SUBTREE_ROWS", 10)
    monkeypatch.setattr(training, "GROVES", 1)
    blocks_spy = Mock(wraps=deep_forest._blocks)
    grow_spy = Mock(wraps=deep_forest._grow_grove)
    bootstrap_count = spark.sparkContext.accumulator(0)
    original_draw = splits.draw

    def draw_spy(params, *args):
        bootstrap_count.add(len(params.trees))
        return original_draw(params, *args)

    for name, spy in {
        "_blocks": blocks_spy,
        "_grow_grove": grow_spy,
        "draw": draw_spy,
    }.items():
        monkeypatch.setattr(deep_forest, name, spy)
    validation.tune_forest(
        Inputs(spark, tiny_dir).split_samples(),
        DEFAULTS,
        tree_counts=[3],
        max_depths=[1, 2],
    )
    assert (blocks_spy.call_count, grow_spy.call_count, bootstrap_count.value) == (
        1,
        2,
        6,
    )


def test_stored_bootstrap_sample_preserves_large_weights():
    params = TreeParams(
        1,
        [0],
        bag_fraction=0.5,
        max_depth=1,
        features_per_split=1,
        features=1,
        bins=2,
        classes=1,
    )
    rows = np.zeros(3, params.record)
    rows["weight"] = 40, 1000, 1_000_000
    [(_, sampled_rows)] = splits.route_sampled_rows(
        params, rows, list(splits.draw(params, 7, rows)), {}, {0}
    )
    assert (
        sampled_rows["weight"].tolist()
        == np.random.default_rng([1, 0, 7]).poisson(rows["weight"] / 2).tolist()
    )
