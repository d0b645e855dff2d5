"""Batch inference with stored random forests.

Each tree is traversed from its lowest node id, branching left when the split feature is at most the threshold, and
votes for the class of the leaf reached. A tree casts no vote if traversal hits an invalid split, enters a cycle or ends
on a leaf without a known class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.errors import UnknownModelError
from landloom.functions.land_classes import DEFAULT_SCHEME, ClassScheme
from landloom.functions.spectral import FEATURES
from landloom.kernels.trees import (
    NODE_BYTES,
    PackedTrees,
    Trees,
    feature_matrix,
    iter_feature_matrices,
    to_nested_lists,
)
from landloom.sharing import broadcast_with_code
from landloom.sources import model_store
from landloom.sources.namespace import Namespace
from landloom.sources.scratch import materialize, release
from landloom.sources.tables import FOREST_NODES

# Maximum size of the node arrays in a single broadcast.
MAX_BROADCAST_BYTES = 64 << 20
# Building trees takes several times their nodes' size in memory, so larger forests are built on the executors.
MAX_COLLECTED_NODES = 300_000
# A task deserializes each tree in a shard once per this many rows.
ROWS_PER_DESERIALIZATION = 400_000

_NODE_VISITS_SCHEMA = "model_version string, tree_index bigint, arrivals binary"


class Classifier:
    """Random forest classifier built from a table of nodes for one or more model versions.

    Small forests are sent as node arrays in a single broadcast, so classification needs no shuffle. For larger ones,
    trees are built and compressed on the executors, then broadcast sequentially in shards of up to ``max_bytes``. Votes
    accumulate per row across shards, and a task deserializes one tree at a time. Each uncompressed tree must fit in
    ``max_bytes``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        scheme: ClassScheme = DEFAULT_SCHEME,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.scheme = scheme
        self._nodes = nodes.selectExpr(*FOREST_NODES.columns)
        self._max_bytes = max_bytes
        self._max_nodes = max_bytes // NODE_BYTES
        node_count = self._nodes.count()
        self.is_empty = node_count == 0
        is_small = node_count <= min(self._max_nodes, MAX_COLLECTED_NODES)
        self._whole = self._broadcast(self._nodes.toArrow()) if is_small else None

    @classmethod
    def load(
        cls, store: Namespace, version: str, scheme: ClassScheme = DEFAULT_SCHEME
    ) -> Classifier:
        """Load a stored model version using only its own node rows."""
        if store.has(FOREST_NODES):
            classifier = cls(model_store.read_version_nodes(store, version), scheme)
            if not classifier.is_empty:
                return classifier
        raise UnknownModelError(version)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Return each row once per ``model_version``, with per-class vote counts in ``tally`` and the predicted class.

        ``classification`` is the class with the most votes, with ties broken by lowest class id. It is null if no tree
        votes, which is always the case for rows with a missing feature.
        """
        scored = (
            _count_votes(rows, self._whole)
            if self._whole
            else self._tally_in_shards(rows)
        )
        return scored.withColumn("classification", self.scheme.leading("tally"))

    def count_arrivals(self, rows: DataFrame) -> DataFrame:
        """Count the rows whose traversal ends at each node. Rows must have all features.

        Each chunk of input yields one row per tree, with the counts for all its nodes in ``arrivals``. One row per node
        would scale quadratically, as both the chunk count and the size of a fully grown tree grow with the sample count.
        """
        return (
            _count_node_visits(rows, self._whole)
            if self._whole
            else self._arrivals_in_shards(rows)
        )

    def _tally_in_shards(self, rows: DataFrame) -> DataFrame:
        versions = sorted(
            row[0] for row in self._packed.select("model_version").distinct().collect()
        )
        scored = _repartition_to_default_parallelism(rows)
        for shard_index, shard in enumerate(self._shards()):
            votes = _count_shard_votes(shard, versions, len(self.scheme.ids))
            if shard_index:
                votes = F.zip_with(
                    "_votes",
                    votes,
                    lambda old, new: F.zip_with(old, new, lambda a, b: a + b),
                )
            previous = scored
            scored = materialize(scored.withColumn("_votes", votes))
            release(previous)
        return _explode_votes_by_version(scored, F.col("_votes"), versions).drop(
            "_votes"
        )

    def _arrivals_in_shards(self, rows: DataFrame) -> DataFrame:
        features = materialize(
            _repartition_to_default_parallelism(rows.select(*FEATURES))
        )
        shard_counts = [
            materialize(_count_shard_node_visits(features, shard))
            for shard in self._shards()
        ]
        release(features)
        return reduce(DataFrame.union, shard_counts)

    @cached_property
    def _packed(self) -> DataFrame:
        """One row per serialized ``tree``, with its ``size`` in bytes and a ``place`` id increasing in file order."""
        class_ids = self.scheme.ids
        nodes_by_tree = self._nodes.groupBy("tree_index", "model_version")
        if not nodes_by_tree.count().filter(f"count > {self._max_nodes}").isEmpty():
            raise ValueError(
                f"A single tree has more than {self._max_nodes} nodes; raise max_bytes."
            )

        def serialize_tree(nodes: pa.Table) -> pa.Table:
            tree = Trees(nodes, FEATURES, class_ids)
            return pa.table({"model_version": tree.versions, "tree": [tree.pack()]})

        serialized = nodes_by_tree.applyInArrow(
            serialize_tree, "model_version string, tree binary"
        )
        return materialize(
            serialized.selectExpr(
                "*", "length(tree) AS size", "monotonically_increasing_id() AS place"
            )
        )

    def _shards(self) -> Iterator[Broadcast]:
        """Yield each shard as a broadcast list of serialized trees.

        Each broadcast is destroyed before the next is loaded, so callers must materialize its results first.
        """
        shards, shard_bytes = [], 0
        for tree_id, tree_bytes in sorted(
            self._packed.select("place", "size").collect()
        ):
            if not shards or shard_bytes + tree_bytes > self._max_bytes:
                shards.append([])
                shard_bytes = 0
            shards[-1].append(tree_id)
            shard_bytes += tree_bytes
        for tree_ids in shards:
            trees = self._packed.filter(
                F.col("place").between(tree_ids[0], tree_ids[-1])
            ).select("tree")
            shard = trees.sparkSession.sparkContext.broadcast(
                [bytes(row.tree) for row in trees.collect()]
            )
            yield shard
            shard.destroy()

    def _broadcast(self, nodes: pa.Table) -> Broadcast:
        return broadcast_with_code(
            self._nodes.sparkSession, Trees(nodes, FEATURES, self.scheme.ids)
        )


def _count_votes(rows: DataFrame, trees: Broadcast) -> DataFrame:
    @F.arrow_udf("array<array<int>>")
    def count_votes_udf(*columns: pa.Array) -> pa.Array:
        return to_nested_lists(trees.value.count_votes(feature_matrix(columns)))

    return _explode_votes_by_version(
        rows, count_votes_udf(*FEATURES), trees.value.versions
    )


def _explode_votes_by_version(
    rows: DataFrame, vote_counts: Column, versions: list[str]
) -> DataFrame:
    exploded = rows.select("*", F.posexplode(vote_counts).alias("_forest", "tally"))
    return exploded.withColumn(
        "model_version", F.get(F.lit(versions).cast("array<string>"), "_forest")
    ).drop("_forest")


def _repartition_to_default_parallelism(rows: DataFrame) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _count_shard_votes(
    shard: Broadcast, versions: Sequence[str], class_count: int
) -> Column:
    @F.arrow_udf("array<array<int>>")
    def count_votes_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        trees = PackedTrees(shard.value)
        for features in iter_feature_matrices(batches, ROWS_PER_DESERIALIZATION):
            yield to_nested_lists(trees.count_votes(features, versions, class_count))

    return count_votes_udf(*FEATURES)


def _count_node_visits(rows: DataFrame, trees: Broadcast) -> DataFrame:
    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visit_counts = np.zeros(trees.value.size + 1, np.int64)
        for batch in batches:
            for _, terminal_nodes in trees.value.walk(feature_matrix(batch.columns)):
                np.add.at(visit_counts, terminal_nodes.ravel(), 1)
        yield trees.value.by_tree(visit_counts)

    return rows.select(*FEATURES).mapInArrow(count_visits, _NODE_VISITS_SCHEMA)


def _count_shard_node_visits(spectra: DataFrame, shard: Broadcast) -> DataFrame:
    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = PackedTrees(shard.value)
        for features in iter_feature_matrices(
            (batch.columns for batch in batches), ROWS_PER_DESERIALIZATION
        ):
            yield from trees.count_arrivals(features)

    return spectra.mapInArrow(count_visits, _NODE_VISITS_SCHEMA)


def votes_cast(tally: str) -> Column:
    """Return the number of trees that voted."""
    return F.expr(f"aggregate({tally}, 0, (total, votes) -> total + votes)")


def with_vote_counts(classified: DataFrame) -> DataFrame:
    """Add the predicted class's ``votes`` and its ``vote_share`` of all votes cast; both are null if no tree voted."""
    votes = F.expr("bigint(nullif(array_max(tally), 0))")
    return classified.withColumns(
        {"votes": votes, "vote_share": F.try_divide(votes, votes_cast("tally"))}
    )


def classify_image(image: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the ``class_id`` predicted by a single forest to a feature image, dropping rows without a prediction."""
    classified = classifier.classify(image).filter("classification IS NOT NULL")
    return classified.selectExpr(*image.columns, "classification AS class_id")
