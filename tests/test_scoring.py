"""Tests for scoring, evaluating and persisting random forest models."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom import Namespace, UnknownModelError
from landloom.functions.land_classes import DEFAULT_SCHEME
from landloom.functions.spectral import FEATURES
from landloom.kernels.trees import NODE_BYTES, PackedTrees, Trees
from landloom.operators.learning.evaluation import with_accuracy_metrics
from landloom.operators.learning.scoring import Classifier
from landloom.plans.train import log_run
from landloom.queries import models
from landloom.queries.inputs import Inputs
from landloom.sources import model_store
from landloom.sources.namespace import create_literal_df
from landloom.sources.tables import FOREST_NODES, MODEL_RUNS, TRAINING_SAMPLES
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    evaluate_column_function,
    frame,
    get_query_plan,
    collect_dicts,
    collect_sorted_tuples,
)

CLASS_IDS = DEFAULT_SCHEME.ids


def count_votes_naive(nodes, row):
    """Count the votes per class for one row by traversing each tree."""
    votes = [0] * len(CLASS_IDS)
    for index in {node["tree_index"] for node in nodes}:
        unvisited = {
            node["node_id"]: node for node in nodes if node["tree_index"] == index
        }
        node = unvisited.pop(min(unvisited))
        while node and "feature" in node:
            goes_left = (
                node["threshold"] is not None
                and row[node["feature"]] <= node["threshold"]
            )
            node = unvisited.pop(node["left_id" if goes_left else "right_id"], None)
        if node and node["class_id"] in CLASS_IDS:
            votes[node["class_id"] - 1] += 1
    return votes


def random_rows(rng, count):
    """Generate random feature rows whose values often equal a split threshold."""
    return [
        {"point_id": n, **{name: rng.randrange(-2, 8) / 20 for name in FEATURES}}
        for n in range(count)
    ]


def count_votes_vectorized(nodes, rows):
    trees = Trees(make_arrow_table(FOREST_NODES, nodes), FEATURES, CLASS_IDS)
    return trees.count_votes(
        np.array([[row[name] for name in FEATURES] for row in rows])
    )[:, 0].tolist()


@settings(deadline=None, max_examples=40, database=None)
@given(
    seed=st.integers(),
    faults=st.sampled_from([0, 0.1, 0.4]),
    tree_count=st.sampled_from([1, 8, 60]),
)
def test_vectorized_votes_match_naive_traversal(spark, seed, faults, tree_count):
    rng = random.Random(seed)
    nodes = odd_tables.random_forest_nodes(rng, "v", tree_count, faults)
    rows = random_rows(rng, 15)
    assert count_votes_vectorized(nodes, rows) == [
        count_votes_naive(nodes, row) for row in rows
    ]


def test_scoring_handles_shared_children_and_long_cycles(spark):
    rng = random.Random(7)

    def make_tree(index, children):
        conditions = (
            {"feature": rng.choice(FEATURES), "threshold": rng.randrange(6) / 20}
            for _ in children
        )
        splits = [
            {**cond, "left_id": left, "right_id": right}
            for cond, (left, right) in zip(conditions, children)
        ]
        nodes = [*splits, {"class_id": 1}, {"class_id": 2}]
        return [
            {"model_version": "v", "tree_index": index, "node_id": n, **node}
            for n, node in enumerate(nodes)
        ]

    dag = make_tree(0, [(n + 1, n + 2) for n in range(198)])
    cycle = make_tree(1, [*((n + 1, n + 1) for n in range(150)), (13, 151)])
    rows = random_rows(rng, 300)
    votes = count_votes_vectorized(dag + cycle, rows)
    assert votes == [count_votes_naive(dag + cycle, row) for row in rows] and set(
        map(sum, votes)
    ) == {1, 2}


@pytest.mark.parametrize("crowd", [0, 20, 1000])
def test_packed_tree_votes_match_naive_traversal_across_batch_thresholds(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("landloom.kernels.trees.CROWDED_ROWS", crowd)
    monkeypatch.setattr("landloom.kernels.trees.WALKS_PER_STEP", 64)
    rng = random.Random(5)

    def make_stump(index, threshold, left_id=1):
        split = {
            "feature": "b2",
            "threshold": threshold,
            "left_id": left_id,
            "right_id": 2,
        }
        indexed_nodes = enumerate([split, {"class_id": 1}, {"class_id": 2}])
        return [
            {"model_version": "v", "tree_index": index, "node_id": n, **node}
            for n, node in indexed_nodes
        ]

    nodes = [
        *odd_tables.random_forest_nodes(rng, "v", 40, 0.1),
        *make_stump(-99, 0.1, left_id=0),
    ]
    # Use enough distinct thresholds that their ranks do not fit in one byte.
    for index, threshold in enumerate(
        [None, np.nan, np.inf, -np.inf, *(n / 1000 for n in range(300))], start=10_000
    ):
        nodes += make_stump(index, threshold)
    rows = random_rows(rng, 100)
    rows += [rows[0] | {"b2": value} for value in (np.inf, -np.inf, -0.0)]
    trees = (
        [node for node in nodes if node["tree_index"] == i]
        for i in {node["tree_index"] for node in nodes}
    )
    packed = PackedTrees(
        [
            Trees(make_arrow_table(FOREST_NODES, tree), FEATURES, CLASS_IDS).pack()
            for tree in trees
        ]
    )
    votes = packed.count_votes(
        np.array([[row[name] for name in FEATURES] for row in rows]),
        ["v"],
        len(CLASS_IDS),
    )
    assert votes[:, 0].tolist() == [count_votes_naive(nodes, row) for row in rows]


def test_packed_tree_uses_under_two_bytes_per_node(spark):
    rng, split_count = random.Random(6), 20_000
    conditions = (
        {"feature": rng.choice(FEATURES), "threshold": rng.randrange(255) / 700}
        for _ in range(split_count)
    )
    splits = [
        {**cond, "left_id": 2 * n + 1, "right_id": 2 * n + 2}
        for n, cond in enumerate(conditions)
    ]
    tree = [
        *splits,
        *({"class_id": rng.choice(CLASS_IDS)} for _ in range(split_count + 1)),
    ]
    nodes = [
        {"model_version": "v", "tree_index": 0, "node_id": n, **node}
        for n, node in enumerate(tree)
    ]
    packed = Trees(make_arrow_table(FOREST_NODES, nodes), FEATURES, CLASS_IDS).pack()
    assert len(packed) < 2 * len(nodes)
    rows = random_rows(rng, 30)
    values = np.array([[row[name] for name in FEATURES] for row in rows])
    votes = PackedTrees([packed]).count_votes(values, ["v"], len(CLASS_IDS))
    assert votes[:, 0].tolist() == [count_votes_naive(nodes, row) for row in rows]


def test_rejects_tree_too_large_to_broadcast(spark):
    nodes_df = frame(
        spark,
        FOREST_NODES,
        [{"model_version": "v", "tree_index": 0, "node_id": n} for n in range(3)],
    )
    with pytest.raises(ValueError, match="more than 2 nodes"):
        Classifier(nodes_df, max_bytes=2 * NODE_BYTES).classify(
            frame(spark, TRAINING_SAMPLES, [])
        )


@pytest.mark.parametrize("max_nodes", [10_000, 60], ids=["broadcast", "sharded"])
def test_broadcast_and_sharded_scoring_match_naive_traversal(spark, max_nodes):
    rng = random.Random(4)
    versions = {
        version: odd_tables.random_forest_nodes(rng, version, 9)
        for version in ("1", "01")
    }
    rows = random_rows(rng, 10) * 2
    nodes_df = frame(spark, FOREST_NODES, versions["1"] + versions["01"])
    classifier = Classifier(nodes_df, max_bytes=max_nodes * NODE_BYTES)
    classified_df = classifier.classify(
        frame(spark, TRAINING_SAMPLES, [*rows, rows[0] | {"point_id": -1, "evi": None}])
    )
    expected = [
        (row["point_id"], name, count_votes_naive(nodes, row))
        for name, nodes in versions.items()
        for row in rows
    ]
    expected += [(-1, name, [0] * 4) for name in versions]
    assert collect_sorted_tuples(
        classified_df, "point_id", "model_version", "tally"
    ) == sorted(expected)


def test_land_use_map_is_scored_once_without_extra_shuffle(spark, tiny_dir):
    plan = get_query_plan(Inputs(spark, tiny_dir).land_use())
    assert (plan.count(") ArrowEvalPython"), plan.count("hashpartitioning")) == (1, 1)


def test_tied_votes_resolve_to_lowest_class_id(spark):
    assert evaluate_column_function(
        spark,
        DEFAULT_SCHEME.leading,
        "array<int>",
        [[0, 0, 1, 2], [0, 1, 1, 1], [0] * 4],
    ) == [4, 2, None]


def test_accuracy_and_kappa_are_null_where_undefined(spark):
    confusion_matrix = [[8, 1, 1, 0], [0, 9, 1, 0], [1, 0, 6, 3], [0, 0, 2, 8]]
    matrices = [
        (confusion_matrix,),
        ([[2**40, 0, 0, 0]] + [[0] * 4] * 3,),
        ([[0] * 4] * 4,),
    ]
    metrics_df = with_accuracy_metrics(
        create_literal_df(spark, matrices, "matrix array<array<long>>"), DEFAULT_SCHEME
    )
    assert collect_sorted_tuples(metrics_df, "overall_accuracy", "kappa") == [
        (None, None),
        (0.775, pytest.approx(0.7)),
        (1, None),
    ]


def make_single_leaf_trees(spark, count):
    return frame(
        spark,
        FOREST_NODES,
        [{"tree_index": n, "node_id": 0, "class_id": 1} for n in range(count)],
    )


def count_trees_by_version(store):
    return dict(store.read(FOREST_NODES).groupBy("model_version").count().collect())


def test_save_overwrites_only_the_given_version(spark, target):
    for version, count in (("01", 3), ("1", 2), ("", 4), ("01", 1)):
        assert (
            model_store.save_version(
                target, make_single_leaf_trees(spark, count), version
            )
            == count
        )
    reopened_store = Namespace(spark.newSession(), target.root)
    assert count_trees_by_version(reopened_store) == {"01": 1, "1": 2, "": 4}
    assert model_store.load_version(reopened_store, "").count() == 4


def test_rejected_save_leaves_store_unchanged(spark, target):
    model_store.save_version(target, make_single_leaf_trees(spark, 2), "v")
    null_key_df = frame(spark, FOREST_NODES, [{"tree_index": 0}])
    for nodes_df, version in (
        (make_single_leaf_trees(spark, 0), "v"),
        (null_key_df, "v"),
        (make_single_leaf_trees(spark, 1), None),
    ):
        with pytest.raises(ValueError):
            model_store.save_version(target, nodes_df, version)
    assert count_trees_by_version(target) == {"v": 2}


def test_save_rejects_table_not_partitioned_by_version(spark, odd_dir):
    with pytest.raises(ValueError, match="not laid out by version"):
        model_store.save_version(
            Namespace(spark, odd_dir), make_single_leaf_trees(spark, 1), "v"
        )


def test_rejected_save_does_not_block_later_saves(spark, odd_dir):
    stored_df = models.save_model_version(
        spark, odd_dir, saves=[("absent", "1"), ("mute", "new")]
    )
    assert {("1",), ("new",)} <= set(collect_sorted_tuples(stored_df, "model_version"))


@pytest.mark.parametrize("load", [model_store.load_version, Classifier.load])
def test_unknown_model_error_includes_version(spark, odd_dir, target, load):
    for store in (Namespace(spark, odd_dir), target):
        with pytest.raises(UnknownModelError, match="'RF_V1'"):
            load(store, "RF_V1")


def test_each_run_appends_one_row_with_current_timestamp(spark, odd_dir, target):
    inputs = Inputs(spark, odd_dir)
    for _ in range(2):
        log_run(inputs.split_samples(), inputs.classifier(), "rf_v1", target)
    first, second = collect_dicts(target.read(MODEL_RUNS))
    assert first["trained_at"] != second["trained_at"]
    assert (
        timedelta()
        < datetime.now(timezone.utc) - first["trained_at"]
        < timedelta(minutes=20)
    )


def test_run_log_rejects_null_timestamp(spark, target):
    with pytest.raises(Exception, match="model_runs.trained_at must not be null"):
        target.append(MODEL_RUNS, frame(spark, MODEL_RUNS, [{"model_version": "v"}]))
