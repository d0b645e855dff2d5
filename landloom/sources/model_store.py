"""Versioned random forest models, stored as one row per tree node."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.errors import UnknownModelError
from landloom.sources.namespace import Namespace, conform_to_schema
from landloom.sources.tables import FOREST_NODES

# One partition per version, keyed by a hash because raw version strings are unsafe as directory names: they may be
# empty, too long, or differ only by case on a case-insensitive file system.
_PARTITION_COLUMN = "version_digest"


def save_version(store: Namespace, nodes: DataFrame, version: str) -> int:
    """Save a forest under ``version``, overwriting that version's trees, and return the tree count.

    Other versions are neither read nor rewritten. A forest with no nodes or a null key is rejected before anything
    is written. Concurrent writes to the same version are not supported.
    """
    if version is None:
        raise ValueError("A model version must not be null")
    counts = nodes.selectExpr(
        "count(DISTINCT tree_index) AS trees",
        "count_if(tree_index IS NULL OR node_id IS NULL) AS unkeyed",
    ).first()
    if counts.unkeyed:
        raise ValueError(
            f"Refusing to save {version!r}: {counts.unkeyed} nodes have a null tree_index or node_id"
        )
    if not counts.trees:
        raise ValueError(f"Refusing to save {version!r}: the forest has no nodes")
    import_versions(store, nodes.withColumn("model_version", F.lit(version)))
    return counts.trees


def import_versions(store: Namespace, nodes: DataFrame) -> None:
    """Write every model version in ``nodes``, e.g. from another store. The table is created if missing."""
    if store.has(FOREST_NODES) and not all(
        _PARTITION_COLUMN in path for path in store.read_back(FOREST_NODES).inputFiles()
    ):
        raise ValueError(
            f"{store.path(FOREST_NODES)} is not laid out by version; import it into a new store first"
        )
    (
        conform_to_schema(nodes, FOREST_NODES)
        .withColumn(_PARTITION_COLUMN, F.sha2("model_version", 256))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_PARTITION_COLUMN)
        .parquet(store.path(FOREST_NODES))
    )


def read_version_nodes(store: Namespace, version: str) -> DataFrame:
    """Read the nodes that match ``version`` exactly, if any. Unpartitioned node tables are also supported."""
    store.verify(FOREST_NODES)
    nodes = store.spark.read.schema(
        f"{FOREST_NODES.schema}, {_PARTITION_COLUMN} string"
    ).parquet(store.path(FOREST_NODES))
    digest = hashlib.sha256(version.encode()).hexdigest()
    return (
        nodes.filter(f"{_PARTITION_COLUMN} IS NULL OR {_PARTITION_COLUMN} = '{digest}'")
        .filter(F.col("model_version") == version)
        .drop(_PARTITION_COLUMN)
    )


def load_version(store: Namespace, version: str) -> DataFrame:
    """Load a model version's nodes, raising :class:`UnknownModelError` if the version does not exist."""
    if store.has(FOREST_NODES):
        nodes = read_version_nodes(store, version)
        if not nodes.isEmpty():
            return nodes
    raise UnknownModelError(version)
