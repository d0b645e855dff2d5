"""Train MLlib random forests on samples of bounded size and export them as model table rows.

MLlib holds the whole forest in one process. For a forest that grows with the input table, see ``deep_forest``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.errors import MissingInputError
from landloom.sources import scratch

MAX_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class FittedForest:
    """A fitted MLlib model with its index-to-feature and index-to-class mappings."""

    model: RandomForestClassificationModel
    features: tuple[str, ...]
    class_ids: tuple[int, ...]

    def export(self, spark: SparkSession, version: str) -> DataFrame:
        """Export the trees as model table rows, with a class for each leaf and a split for each internal node."""
        path = scratch.new_scratch_path(spark, "forest")
        self.model.write().save(f"{path}/model")
        node = F.col("nodeData")
        is_split = node.leftChild >= 0
        return spark.read.parquet(f"{path}/model/data").select(
            F.lit(version).alias("model_version"),
            F.col("treeID").cast("bigint").alias("tree_index"),
            node.id.cast("bigint").alias("node_id"),
            F.when(
                is_split, F.get(F.lit(list(self.features)), node.split.featureIndex)
            ).alias("feature"),
            F.when(is_split, F.get(node.split.leftCategoriesOrThreshold, 0)).alias(
                "threshold"
            ),
            F.when(is_split, node.leftChild).cast("bigint").alias("left_id"),
            F.when(is_split, node.rightChild).cast("bigint").alias("right_id"),
            F.when(~is_split, self.class_at(node.prediction)).alias("class_id"),
        )

    def class_at(self, index: Column) -> Column:
        """Map an MLlib label index to its class ID."""
        return F.get(F.lit(list(self.class_ids)), index.cast("int")).cast("bigint")


def fit_random_forest(
    train_df: DataFrame,
    features: Sequence[str],
    estimator: RandomForestClassifier,
    class_counts: Mapping[int, int] | None = None,
) -> FittedForest:
    """Fit the estimator on all rows, using ``class_id`` as the label. Pass ``class_counts`` to skip counting them.

    MLlib seeds its sampling per partition, so rows are first repartitioned and sorted by value. The same rows then
    produce the same trees regardless of input file layout or task retries. Only non-empty classes are indexed, most
    frequent first, so a tree with an empty bootstrap sample predicts the majority class.
    """
    if class_counts is None:
        class_counts = dict(train_df.groupBy("class_id").count().collect())
    class_ids = sorted(
        (c for c, count in class_counts.items() if count),
        key=lambda c: (-class_counts[c], c),
    )
    if not class_ids:
        raise MissingInputError("There are no train samples to fit a forest on.")
    index = (
        F.array_position(F.lit(class_ids).cast("array<bigint>"), F.col("class_id")) - 1
    ).cast("double")
    label = index.alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(2, len(class_ids))}},
    )
    partitioned = _repartition_deterministically(
        train_df.select("class_id", *features),
        _partition_count(sum(class_counts.values())),
    )
    with scratch.cached(
        partitioned.select(feature_vector(features), label)
    ) as labelled:
        return FittedForest(estimator.fit(labelled), tuple(features), tuple(class_ids))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into MLlib's ``features`` vector."""
    return array_to_vector(F.array(*features)).alias("features")


def _partition_count(row_count: int) -> int:
    """Return a partition count that is independent of cluster size.

    It grows slowly with the row count because each partition emits statistics for every tree node.
    """
    return math.ceil(max(row_count ** (1 / 3) / 6, row_count / MAX_ROWS_PER_PARTITION))


def _repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort the rows so that their layout depends only on their values.

    Duplicates are salted round-robin. Sorting keeps similar rows adjacent, which speeds up tree traversal.
    """
    columns = ", ".join(df.columns)
    salted = (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, least(count, {num_partitions}) - 1)) AS hand"
        )
        .selectExpr("*", f"xxhash64({columns}, hand) AS place")
    )
    return (
        salted.repartition(num_partitions, "place")
        .sortWithinPartitions(*df.columns)
        .selectExpr(
            *df.columns, f"explode(sequence(hand, count - 1, {num_partitions})) AS copy"
        )
        .drop("copy")
    )
