"""Reports on the model store and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.functions.land_classes import ClassScheme
from landloom.functions.literals import text
from landloom.functions.spectral import FEATURES
from landloom.kernels.trees import with_depth_and_support
from landloom.operators.learning.scoring import Classifier, votes_cast
from landloom.operators.relational import first_row, summarize

# Matches a complete, non-empty JSON object of numbers. Spark's parser also accepts quoted numbers and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_JSON_MEMBER = f"{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{_JSON_NUMBER}{_JSON_WHITESPACE}"
NUMERIC_JSON_OBJECT_PATTERN = rf"\A{_JSON_WHITESPACE}\{{{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+\}}{_JSON_WHITESPACE}\z"


def sort_in_tree_order(nodes: DataFrame) -> DataFrame:
    """Add 1-based tree and node ranks within each model version, and sort by them.

    Nodes are ranked within their tree and offset by the sizes of the preceding trees, so no task holds a whole forest.
    """
    tree_keys = ["model_version", "tree_index"]
    tree_window = "OVER (PARTITION BY model_version ORDER BY tree_index)"
    tree_offsets = summarize(nodes, tree_keys, size="count(*)").selectExpr(
        *tree_keys,
        f"bigint(row_number() {tree_window}) AS tree_rank",
        f"sum(size) {tree_window} - size AS nodes_before",
    )
    rank_in_tree = (
        "row_number() OVER (PARTITION BY model_version, tree_index ORDER BY node_id)"
    )
    ranked = nodes.join(tree_offsets, tree_keys).selectExpr(
        *nodes.columns, "tree_rank", f"nodes_before + {rank_in_tree} AS node_rank"
    )
    return ranked.orderBy("model_version", "node_rank")


def with_support(
    nodes: DataFrame, samples: DataFrame, scheme: ClassScheme
) -> DataFrame:
    """Add ``depth`` and ``support`` (the number of samples that reach the node) to the nodes of valid trees."""
    tree_keys = ["tree_index", "model_version"]
    node_visits = Classifier(nodes, scheme).count_arrivals(samples)
    schema = nodes.selectExpr("*", "0 AS depth", "0L AS support").schema
    return (
        nodes.groupBy(*tree_keys)
        .cogroup(node_visits.groupBy(*tree_keys))
        .applyInArrow(with_depth_and_support, schema)
    )


def audit_forests(
    nodes: DataFrame, samples: DataFrame, scheme: ClassScheme
) -> DataFrame:
    """Count the invalid nodes, samples with missing votes, and total lost votes for each model version.

    A cycle shows up only as lost votes, because each of its nodes is valid on its own.
    """
    classified = (
        Classifier(nodes, scheme)
        .classify(samples)
        .withColumn("votes_cast", votes_cast("tally"))
    )
    vote_histogram = summarize(
        classified, ["model_version", "votes_cast"], samples="count(*)"
    )
    invalid_counts = _count_invalid_nodes(nodes, scheme)
    return summarize(
        invalid_counts.join(vote_histogram, "model_version", "left"),
        invalid_counts.columns,
        samples_short_of_votes="sum(IF(votes_cast < tree_count, samples, 0))",
        lost_votes="nvl(sum(samples * (tree_count - votes_cast)), 0)",
    )


def _count_invalid_nodes(nodes: DataFrame, scheme: ClassScheme) -> DataFrame:
    """Count invalid nodes, and the trees that contain them, for each model version.

    A split is invalid if it lacks a child or a usable condition. A leaf is invalid if it has no known class.
    """
    tree_keys = ["model_version", "tree_index"]
    flagged = nodes.withColumn("has_class", scheme.holds("class_id"))
    for side in ("left", "right"):
        children = nodes.selectExpr(
            *tree_keys, f"node_id AS {side}_id", f"true AS has_{side}"
        )
        flagged = flagged.join(children, [*tree_keys, f"{side}_id"], "left")
    checks = {
        "dangling_splits": "feature IS NOT NULL AND (has_left AND has_right) IS NULL",
        "untestable_splits": f"feature IS NOT NULL AND (feature NOT IN {FEATURES} OR nanvl(threshold, NULL) IS NULL)",
        "classless_leaves": "feature IS NULL AND has_class IS NOT TRUE",
    }
    tree_stats = summarize(
        flagged,
        tree_keys,
        node_count="count(*)",
        **{name: f"count_if({condition})" for name, condition in checks.items()},
    )
    return summarize(
        tree_stats,
        ["model_version"],
        tree_count="count(*)",
        **{name: f"sum({name})" for name in ("node_count", *checks)},
        faulty_trees=f"count_if({' + '.join(checks)} > 0)",
    )


def get_latest_feature_importance(runs: DataFrame) -> DataFrame:
    """Rank features by descending importance for the latest run of each model version.

    A run with missing or malformed importances yields a single row with null feature, importance and rank.
    """
    latest_runs = first_row(
        runs,
        ["model_version"],
        "trained_at DESC, overall_accuracy DESC NULLS LAST, variable_importance_json NULLS LAST",
    )
    parsed_entries = f"""
        CASE WHEN variable_importance_json RLIKE {text(NUMERIC_JSON_OBJECT_PATTERN)}
             THEN reverse(map_entries(from_json(variable_importance_json, 'map<string,double>'))) END"""
    # The entries are reversed, so keeping the first occurrence of a duplicate key keeps the last value logged.
    deduplicated_entries = "filter(logged, (entry, place) -> array_position(logged.key, entry.key) = place + 1)"
    sort_key = "struct(0 - e.value AS falling, e.key AS feature, e.value AS score)"
    ranked_entries = f"sort_array(transform({deduplicated_entries}, e -> {sort_key}))"
    return (
        latest_runs.join(
            summarize(runs, ["model_version"], run_count="count(*)"), "model_version"
        )
        .selectExpr("*", f"{parsed_entries} AS logged")
        .selectExpr("*", f"posexplode_outer({ranked_entries}) AS (place, entry)")
        .selectExpr(
            "model_version",
            "entry.feature",
            "entry.score AS importance",
            "place + 1 AS importance_rank",
            "trained_at",
            "overall_accuracy",
            "run_count",
        )
    )
