"""Random forests whose size scales with the training data. Nodes are built on executors and stored in a table.

Rows are binned and bootstrap-sampled once. Large nodes are split using class histograms aggregated over all blocks, with
one pass per tree level. Once a node is small enough, its rows are shuffled to a single task, which grows its entire
subtree. Both strategies choose the same splits, so the trees do not depend on which one is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landloom.concurrency import run_concurrently
from landloom.errors import MissingInputError
from landloom.kernels.splits import (
    ID_BITS,
    ID_MASK,
    TreeParams,
    ancestors,
    children,
    class_histogram,
    find_best_splits_from_weights,
    draw,
    route_sampled_rows,
    grow_subtrees,
    quantile_thresholds,
    record_dtype,
)
from landloom.kernels.trees import feature_matrix
from landloom.operators.relational import summarize
from landloom.sources import scratch
from landloom.sources.namespace import create_literal_df

# Distinct rows are hash-partitioned into blocks of approximately this size.
BLOCK_ROWS = 65_536
# Maximum number of sampled rows at a node for its subtree to be grown in a single task.
SUBTREE_ROWS = 500_000
# Task startup is costly relative to training on that many rows, so each task runs up to this many batches in sequence.
BATCHES_PER_TASK = 8
# As in MLlib, thresholds are quantiles of a sample of about bins^2 rows, with this as the minimum sample size.
MIN_QUANTILE_ROWS = 10_000
MAX_DEPTH = 30

_STORED_SCHEMA = "key long, feature long, last_bin long, label long, gain double"
_NODE_SCHEMA = f"{_STORED_SCHEMA}, size double, left_size double"
_FIXED_SETTINGS = {
    "bootstrap": True,
    "impurity": "gini",
    "minInfoGain": 0,
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0,
}

# Maps the key of each node split so far to (feature index, last bin of the left child).
Splits = Mapping[int, tuple[int, int]]


@dataclass(frozen=True)
class DeepForest:
    """A fitted forest: its nodes, sub-forest estimators (``groves``), and feature, threshold and class index lookups."""

    nodes: DataFrame
    groves: tuple[RandomForestClassifier, ...]
    features: tuple[str, ...]
    cuts: tuple[np.ndarray, ...]
    class_ids: tuple[int, ...]

    def export(self, spark: SparkSession, version: str) -> DataFrame:
        """Export the trees as model table rows, with a class for each leaf and a split for each internal node."""
        # Pass the thresholds as one string, because a list literal costs one JVM call per element.
        thresholds = F.split(
            F.lit(",".join(map(repr, [*np.concatenate(self.cuts).tolist(), 0.0]))), ","
        )
        offsets = F.lit(list(accumulate(map(len, self.cuts), initial=0)))
        threshold_index = F.get(offsets, F.col("feature").cast("int")) + F.col(
            "last_bin"
        ).cast("int")
        return self._model_rows(
            version, F.get(thresholds.cast("array<double>"), threshold_index)
        )

    def binned_trees(self) -> DataFrame:
        """Return the trees as fitted, with splits on bin indexes (see :meth:`bins`) instead of raw feature values."""
        return self._model_rows("", F.col("last_bin").cast("double"))

    def bins(self) -> list[Column]:
        """Return a bin index column for each feature, aliased to the feature's name."""
        return [
            _bin_feature(name, cuts) for name, cuts in zip(self.features, self.cuts)
        ]

    def ranked_importance(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances in descending order, weighting all trees equally."""
        splits = self.nodes.filter("feature >= 0").withColumn(
            "tree", F.shiftright("key", ID_BITS)
        )
        gains = np.zeros(
            (
                sum(estimator.getNumTrees() for estimator in self.groves),
                len(self.features),
            )
        )
        # Sum as decimals so that the result does not depend on row order.
        for row in summarize(
            splits,
            ["tree", "feature"],
            gain="double(sum(CAST(gain AS decimal(28, 12))))",
        ).collect():
            gains[row.tree, row.feature] = row.gain
        totals = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        importances = zip(self.features, (totals / (totals.sum() or 1)).tolist())
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))

    def _model_rows(self, version: str, threshold: Column) -> DataFrame:
        is_split = F.col("feature") >= 0
        node_id = F.col("key").bitwiseAND(ID_MASK)
        class_id = F.get(F.lit(list(self.class_ids)), F.col("label").cast("int")).cast(
            "bigint"
        )
        return self.nodes.select(
            F.lit(version).alias("model_version"),
            F.shiftright("key", ID_BITS).alias("tree_index"),
            node_id.alias("node_id"),
            F.when(
                is_split,
                F.get(F.lit(list(self.features)), F.col("feature").cast("int")),
            ).alias("feature"),
            F.when(is_split, threshold).alias("threshold"),
            F.when(is_split, 2 * node_id + 1).alias("left_id"),
            F.when(is_split, 2 * node_id + 2).alias("right_id"),
            F.when(~is_split, class_id).alias("class_id"),
        )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows in cached blocks, with the row count (including duplicates) and index lookups."""

    blocks: DataFrame
    count: int
    features: tuple[str, ...]
    bins: int
    cuts: tuple[np.ndarray, ...]
    class_ids: tuple[int, ...]


@contextmanager
def binned_rows(
    rows: DataFrame,
    features: Sequence[str],
    bins: int,
    class_sizes: Mapping[int, int] | None = None,
) -> Iterator[BinnedRows]:
    """Bin and cache rows for reuse across fits within a ``with`` block. Pass ``class_sizes`` to skip the class counts."""
    distinct = scratch.materialize(
        summarize(rows, ["class_id", *features], copies="count(*)")
    )
    if class_sizes is None:
        class_sizes = dict(distinct.groupBy("class_id").sum("copies").collect())
    class_ids = sorted(
        (cid for cid, size in class_sizes.items() if size),
        key=lambda cid: (-class_sizes[cid], cid),
    )
    if not class_ids:
        raise MissingInputError("There are no train samples to fit a forest on.")
    distinct_count = distinct.count()
    cuts = _cuts(distinct, distinct_count, features, bins)
    dtype = record_dtype(len(features), bins, len(class_ids))
    with scratch.cached(
        _blocks(distinct, distinct_count, features, cuts, class_ids, dtype)
    ) as blocks:
        blocks.count()
        yield BinnedRows(
            blocks,
            sum(class_sizes.values()),
            tuple(features),
            bins,
            cuts,
            tuple(class_ids),
        )
    scratch.release(distinct)


def fit_deep_forest(
    rows: DataFrame | BinnedRows,
    features: Sequence[str],
    estimator: RandomForestClassifier,
    class_sizes: Mapping[int, int] | None = None,
    groves: int = 1,
) -> DeepForest:
    """Fit a forest on all rows to predict ``class_id`` from finite features. Pass ``class_sizes`` to skip the class counts.

    The estimator supplies the hyperparameters: tree count, depth, bins, subsampling rate, seed, and an integer number
    of features per split.

    Training is deterministic, regardless of input file layout or task retries. Only non-empty classes are indexed,
    largest first, so a tree with an empty bootstrap sample predicts the majority class.

    Trees are independent, so they can be trained as ``groves`` concurrent sub-forests, each on all rows and with a seed
    derived from the estimator's. One sub-forest can then use idle cores while another waits for a pass to finish.
    """
    if not isinstance(rows, BinnedRows):
        with binned_rows(rows, features, estimator.getMaxBins(), class_sizes) as binned:
            return fit_deep_forest(binned, features, estimator, groves=groves)
    if (rows.features, rows.bins) != (tuple(features), estimator.getMaxBins()):
        raise ValueError(
            "The rows were binned for other features or another number of bins"
        )
    spark = rows.blocks.sparkSession
    estimators = _split_estimator(estimator, groves)
    tree_offsets = accumulate(
        (subforest.getNumTrees() for subforest in estimators), initial=0
    )
    rules = [
        _build_training_rule(*pair, len(features), len(rows.class_ids))
        for pair in zip(estimators, tree_offsets)
    ]
    output_dir = scratch.new_scratch_path(spark, "forest")

    def fit_and_write_subforest(blocks: DataFrame, rule: TreeParams) -> str:
        path = f"{output_dir}/{rule.trees[0]}"
        subforest_blocks = blocks.withColumn(
            "draws", F.slice("draws", rule.trees[0] + 1, len(rule.trees))
        )
        _grow_grove(subforest_blocks, rows.count, rule).drop(
            "size", "left_size"
        ).write.parquet(path)
        return path

    with scratch.cached(_with_bootstrap_weights(rows.blocks, rules)) as blocks:
        blocks.count()
        paths = run_concurrently(
            spark, [partial(fit_and_write_subforest, blocks, rule) for rule in rules]
        )
    nodes = spark.read.schema(_STORED_SCHEMA).parquet(*paths)
    return DeepForest(
        nodes, tuple(estimators), rows.features, rows.cuts, rows.class_ids
    )


def _split_estimator(
    estimator: RandomForestClassifier, groves: int
) -> list[RandomForestClassifier]:
    """Divide the trees evenly among copies of the estimator. The first copy keeps the original seed."""
    tree_count = estimator.getNumTrees()
    seed = estimator.getSeed()
    seeds = [seed, *Random(seed).sample(range(2**31), min(groves, tree_count) - 1)]
    return [
        estimator.copy()
        .setNumTrees(len(range(index, tree_count, groves)))
        .setSeed(subforest_seed)
        for index, subforest_seed in enumerate(seeds)
    ]


def _build_training_rule(
    estimator: RandomForestClassifier, tree_offset: int, features: int, classes: int
) -> TreeParams:
    if any(
        estimator.getOrDefault(name) != value for name, value in _FIXED_SETTINGS.items()
    ):
        raise ValueError(f"A deep forest needs the settings {_FIXED_SETTINGS}")
    rule = TreeParams(
        seed=estimator.getSeed() % 2**64,
        trees=range(tree_offset, tree_offset + estimator.getNumTrees()),
        bag_fraction=estimator.getSubsamplingRate(),
        max_depth=estimator.getMaxDepth(),
        features_per_split=int(estimator.getFeatureSubsetStrategy()),
        features=features,
        bins=estimator.getMaxBins(),
        classes=classes,
    )
    if not (0 <= rule.max_depth <= MAX_DEPTH and 0 < rule.bag_fraction <= 1):
        raise ValueError(
            f"A forest needs a depth of 0 to {MAX_DEPTH} and a bag fraction above 0 and up to 1"
        )
    if rule.bins < 2 or rule.features_per_split < 1:
        raise ValueError("A forest needs at least two bins and one feature per split")
    return rule


def _cuts(
    distinct: DataFrame, count: int, features: Sequence[str], bins: int
) -> tuple[np.ndarray, ...]:
    """Compute each feature's candidate split thresholds from a hash-based sample of bounded size."""
    is_sampled = F.pmod(F.xxhash64("class_id", *features), F.lit(count)) < max(
        bins**2, MIN_QUANTILE_ROWS
    )
    sample = distinct.filter(is_sampled).select(*features).toArrow()
    return tuple(
        quantile_thresholds(column.to_numpy(), bins) for column in sample.columns
    )


def _bin_feature(feature: str, cuts: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def assign_bins(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        return pa.array(cuts.searchsorted(values).astype(float), mask=np.isnan(values))

    return assign_bins(feature).alias(feature)


def _blocks(
    distinct: DataFrame,
    count: int,
    features: Sequence[str],
    cuts: Sequence[np.ndarray],
    class_ids: list[int],
    record: np.dtype,
) -> DataFrame:
    """Bin and pack the ``rows`` of each ``block`` into a binary layout that depends only on their values."""

    def pack_block(block: pa.Table) -> pa.Table:
        values = feature_matrix([block[name] for name in features])
        if not np.isfinite(values).all() or block["label"].null_count:
            raise ValueError("Every train row needs a known class and finite features")
        rows = np.empty(len(block), record)
        rows["bins"] = np.stack(
            [
                thresholds.searchsorted(column)
                for thresholds, column in zip(cuts, values.T)
            ],
            axis=1,
        )
        rows["label"], rows["weight"] = (
            block["label"].to_numpy(),
            block["copies"].cast(pa.int32()).to_numpy(),
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "rows": [np.sort(rows.view(f"S{rows.itemsize}")).tobytes()],
            }
        )

    block_count = math.ceil(count / BLOCK_ROWS)
    class_position = F.array_position(
        F.lit(class_ids).cast("array<bigint>"), F.col("class_id")
    )
    block_id = F.pmod(F.xxhash64("class_id", *features), F.lit(block_count)).cast("int")
    assigned = distinct.withColumns(
        {"label": F.nullifzero(class_position) - 1, "block": block_id}
    )
    packed = assigned.groupBy("block").applyInArrow(
        pack_block, "block int, rows binary"
    )
    return packed.repartitionById(
        min(block_count, distinct.sparkSession.sparkContext.defaultParallelism), "block"
    )


def _with_bootstrap_weights(
    blocks: DataFrame, rules: Sequence[TreeParams]
) -> DataFrame:
    """Precompute every tree's bootstrap weights (``draws``) per block, as they cost more than any pass that reads them."""

    def add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in (row for batch in batches for row in zip(*batch.columns)):
            records = np.frombuffer(rows.as_py(), rules[0].record)
            draws = [
                counts
                for rule in rules
                for counts in draw(rule, block_id.as_py(), records)
            ]
            yield pa.record_batch({"rows": [rows.as_py()], "draws": [draws]})

    return blocks.mapInArrow(add_weights, "rows binary, draws array<binary>")


def _grow_grove(blocks: DataFrame, row_count: int, rule: TreeParams) -> DataFrame:
    """Build a sub-forest's nodes. Only nodes with more than ``SUBTREE_ROWS`` sampled rows are collected to the driver."""
    node_sizes = {tree << ID_BITS: row_count * rule.bag_fraction for tree in rule.trees}
    top_nodes, splits = [], {}
    while large_keys := {
        key for key, size in node_sizes.items() if size > SUBTREE_ROWS
    }:
        for node in _split_large_nodes(blocks, rule, splits, large_keys):
            top_nodes.append(tuple(node))
            del node_sizes[node.key]
            if node.feature >= 0:
                splits[node.key] = node.feature, node.last_bin
                node_sizes.update(
                    zip(
                        children(node.key), (node.left_size, node.size - node.left_size)
                    )
                )
    nodes = create_literal_df(blocks.sparkSession, top_nodes, _NODE_SCHEMA)
    return (
        _grow_subtrees(blocks, rule, splits, node_sizes).union(nodes)
        if node_sizes
        else nodes
    )


def _split_large_nodes(
    blocks: DataFrame, rule: TreeParams, splits: Splits, keys: set[int]
) -> list[Row]:
    """Find the best splits for the given nodes in one pass, merging per-partition class histograms by node."""
    splits = {ancestor: splits[ancestor] for key in keys for ancestor in ancestors(key)}

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}
        candidate_features = dict(zip(keys, rule.tried(np.array(list(keys))).T))
        for rows, draws in (row for batch in batches for row in zip(*batch.columns)):
            for key, sampled in route_sampled_rows(
                rule,
                np.frombuffer(rows.as_py(), rule.record),
                draws.as_py(),
                splits,
                keys,
            ):
                histograms[key] = histograms.get(key, 0) + class_histogram(
                    rule, candidate_features[key], sampled
                )
        for key, weights in histograms.items():
            yield pa.record_batch({"key": [key], "weights": [weights.tobytes()]})

    def find_best_split(counts: pa.Table) -> pa.Table:
        weights = sum(np.frombuffer(buf.as_py()) for buf in counts["weights"]).reshape(
            -1, rule.classes, rule.bins
        )
        return pa.table(
            find_best_splits_from_weights(rule, counts["key"][:1].to_numpy(), [weights])
        )

    partial_histograms = blocks.mapInArrow(
        compute_histograms, "key long, weights binary"
    )
    return (
        partial_histograms.groupBy("key")
        .applyInArrow(find_best_split, _NODE_SCHEMA)
        .collect()
    )


def _grow_subtrees(
    blocks: DataFrame, rule: TreeParams, splits: Splits, node_sizes: Mapping[int, float]
) -> DataFrame:
    """Grow the subtree of each small node, packing the nodes into batches (``load``) of up to ``SUBTREE_ROWS`` rows."""
    batch_ids, batch_count, batch_size = {}, 1, 0.0
    for key, size in sorted(node_sizes.items()):
        if batch_size + size > SUBTREE_ROWS:
            batch_count, batch_size = batch_count + 1, 0.0
        batch_ids[key], batch_size = batch_count - 1, batch_size + size
    task_count = max(
        math.ceil(batch_count / BATCHES_PER_TASK),
        min(batch_count, blocks.sparkSession.sparkContext.defaultParallelism),
    )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, draws in (row for batch in batches for row in zip(*batch.columns)):
            node_rows = route_sampled_rows(
                rule,
                np.frombuffer(rows.as_py(), rule.record),
                draws.as_py(),
                splits,
                batch_ids,
            )
            if chunks := [
                {"load": batch_ids[key], "key": key, "rows": sampled.tobytes()}
                for key, sampled in node_rows
            ]:
                yield pa.RecordBatch.from_pylist(chunks)

    def fit_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_batch = {}
        for batch_id, key, rows in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            chunks_by_batch.setdefault(batch_id, []).append(
                (key, np.frombuffer(rows, rule.record))
            )
        for batch_id in sorted(chunks_by_batch):
            yield from map(
                pa.record_batch, grow_subtrees(rule, chunks_by_batch.pop(batch_id))
            )

    routed = blocks.mapInArrow(route_rows, "load long, key long, rows binary")
    return routed.repartitionById(task_count, F.col("load").cast("int")).mapInArrow(
        fit_subtrees, _NODE_SCHEMA
    )
