"""Connected components of spatially partitioned graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.kernels.components import label_block
from landloom.sources.scratch import materialize_measured

# Blocks grow by this factor along each axis from one pass to the next.
BLOCK_GROWTH = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID in its component, returning ``(node, component)`` rows.

    Each edge has BIGINT endpoints ``a`` and ``b``, and a ``block`` array with the integer coordinates of its spatial
    partition. Each block is contracted independently. Nodes shared between blocks then link the local components into
    a much smaller graph, which is solved recursively with larger blocks. The number of passes is therefore logarithmic
    in the spatial extent, regardless of component diameter.
    """
    block_labels = (
        edges.selectExpr("a", "b", "CAST(block AS array<bigint>) AS block")
        .groupBy("block")
        .applyInArrow(label_block, "block array<bigint>, node bigint, root bigint")
        .selectExpr("*", "min(root) OVER (PARTITION BY node) AS piece")
    )
    block_labels, stats = materialize_measured(
        block_labels, ties="count_if(root != piece)"
    )
    node_labels = block_labels.select("node", "piece").distinct()
    if not stats["ties"]:
        return node_labels.toDF("node", "component")

    contracted_edges = block_labels.filter("root != piece").selectExpr(
        "root AS a",
        "piece AS b",
        f"transform(block, axis -> axis div {BLOCK_GROWTH}) AS block",
    )
    merged_labels = connected_components(contracted_edges.distinct()).toDF(
        "piece", "component"
    )
    return node_labels.join(merged_labels, "piece", "left").selectExpr(
        "node", "coalesce(component, piece) AS component"
    )
