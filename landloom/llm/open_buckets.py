"""Exact resolution of MinHash buckets whose nodes still span multiple connected components.

These buckets can be huge, e.g. when many short texts share a passage or a widely copied text has many loosely similar
variants, so their pairs are never materialized. Counting the shingles each node shares with other components prunes
most nodes in linear time. The rest are compared in bounded-size tiles (pairs of blocks), skipping pairs within the
largest component. The first pass compares nodes with a few blocks, and each later pass covers more. Nodes merged into
the largest component reduce the work of the next pass. The final pass over a pool of buckets covers all other pairs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.components import star_components
from landloom.llm.kernels.minhash import find_tile_edges
from landloom.llm.narrow_tables import MaterializedTable
from landloom.operators.relational import (
    apply_join_hint,
    join_lookup,
    repartition_evenly,
    summarize,
)
from landloom.sources.scratch import materialize_measured, release

# Target shingles per block. Each set counts as at least MIN_WEIGHT shingles, which also bounds the sets per block.
BLOCK_SHINGLES = 250_000
MIN_WEIGHT = 250
# Number of blocks a node is compared with in the first pass, and the growth factor for each later pass.
SWEEP_BLOCKS = 8

_EDGE_SCHEMA = "a bigint, b bigint"


def merge_components(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Merge components that have similar nodes in the same bucket, and return the updated assignments.

    The input schemas are ``(bucket, node)``, ``(node, component)`` and ``(node, shingles)``. A node missing from
    ``components`` is treated as a singleton component.
    """
    assignments = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "coalesce(component, node) AS component"
    )
    # Related texts produce nearly identical buckets across bands, so pool the buckets by their minimum component id.
    pools = summarize(
        assignments, ["bucket"], pool="min(component)", last="max(component)"
    ).filter("pool != last")
    pool_members, metrics = materialize_measured(
        join_lookup(assignments, pools, ["bucket"])
        .select("pool", "node", "component")
        .distinct(),
        size="count(*)",
    )
    if not metrics["size"]:
        release(pool_members)
        return components
    prefiltered = MaterializedTable(
        _filter_by_overlap(
            shingle_sets.join(apply_join_hint(pool_members, metrics["size"]), "node"),
            percent,
        )
    )
    min_sizes = summarize(prefiltered.rows, ["pool"], smallest="min(size)")
    candidates = MaterializedTable(
        join_lookup(prefiltered.rows, min_sizes, ["pool"]).filter("reach >= smallest")
    )
    release(pool_members)
    prefiltered.release()

    width = SWEEP_BLOCKS
    while candidates.size:
        blocked = MaterializedTable(_assign_blocks(candidates.rows))
        candidates.release()
        blocked_sets = shingle_sets.join(
            apply_join_hint(blocked.rows, blocked.size), "node"
        )
        components = star_components(
            _sweep(blocked_sets, width, percent).union(components)
        )
        unresolved = blocked.rows.filter(f"blocks > {width}").join(
            components, "node", "left"
        )
        component = F.coalesce(components.component, "node").alias("component")
        candidates = MaterializedTable(
            unresolved.select("pool", "node", "size", component)
        )
        blocked.release()
        width *= SWEEP_BLOCKS
    candidates.release()
    return components


def _sweep(blocked_sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Find cross-component edges ``(a, b)`` by comparing each minor block with its pool's last ``width`` blocks."""
    window_start = f"greatest(blocks - {width}, 0)"
    paired_blocks = f"""array_union(
        IF(block < minor, sequence({window_start}, blocks - 1), array()),
        IF(block >= {window_start}, sequence(0, minor - 1), array()))"""
    tiles = blocked_sets.selectExpr(
        "*", f"explode({paired_blocks}) AS partner"
    ).selectExpr(
        "pool",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "block",
        "component",
        "shingles",
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, percent)

    tile_key = ["pool", "low_block", "high_block"]
    return (
        repartition_evenly(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _filter_by_overlap(pooled_sets: DataFrame, percent: int) -> DataFrame:
    """Keep nodes that share enough shingles with other components in their pool for a match to be possible.

    Sets of sizes x and y match if their intersection has at least ``percent * (x + y) / (100 + percent)`` shingles. The
    intersection cannot exceed the node's shared shingle count, which gives an upper bound on y, returned as ``reach``.
    """
    postings = pooled_sets.selectExpr(
        "pool",
        "node",
        "component",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_flags = summarize(
        postings, ["pool", "shingle"], is_shared="min(component) != max(component)"
    )
    shared_postings = join_lookup(
        postings, shingle_flags.filter("is_shared"), ["pool", "shingle"]
    )
    return (
        summarize(
            shared_postings, ["pool", "node", "component", "size"], shared="count(*)"
        )
        .filter(f"100 * shared >= {percent:d}L * size")
        .selectExpr(
            "pool",
            "node",
            "component",
            "size",
            f"{100 + percent:d} * shared div {percent:d} - size AS reach",
        )
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each node a 0-based ``block``, and add its pool's block count as ``blocks``.

    A pool's largest component fills the last blocks, which need not be compared with each other. The ``minor`` blocks
    come first and hold all other components.
    """
    weights = summarize(
        nodes, ["pool", "component"], weight=f"sum(greatest(size, {MIN_WEIGHT}))"
    )
    layout = summarize(
        weights,
        ["pool"],
        largest="max(struct(weight, component)).component",
        major=f"ceil(max(weight) / {BLOCK_SHINGLES})",
        minor=f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES})",
    )
    return join_lookup(nodes, layout.filter("minor > 0"), ["pool"]).selectExpr(
        "pool",
        "node",
        "component",
        "IF(component = largest, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor)) AS block",
        "size",
        "minor",
        "minor + major AS blocks",
    )
