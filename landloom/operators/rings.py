"""Assemble directed boundary edges into rings without collecting a whole shape or region in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.kernels.rings import close_chains, join_chains
from landloom.operators.components import BLOCK_GROWTH, connected_components
from landloom.operators.relational import summarize
from landloom.sources.scratch import materialize, materialize_measured, release

_CHAIN_SCHEMA = "shape bigint, id bigint, next bigint, area double, path array<struct<x: double, y: double>>"


def trace_rings(borders: DataFrame, tile_size: int) -> DataFrame:
    """Build simple rings ``(shape, area, path)`` from edges ``(shape, x1, y1, x2, y2)`` with the shape on their left.

    An edge's successor is the leftmost outgoing edge at its end vertex. Edges are sorted by square tiles of side
    ``tile_size`` and chained one Arrow batch at a time, which bounds Python memory regardless of edge density. Most
    rings close within a batch. Open chains are grouped into connected components using only their endpoints, and each
    component is then collected and closed separately.
    """
    edges = materialize(borders.selectExpr("*", "monotonically_increasing_id() AS id"))
    linked_edges = _with_successors(edges).selectExpr(
        "*", f"floor(x / {tile_size}) AS tile_x", f"floor(y / {tile_size}) AS tile_y"
    )
    sort_keys = ["tile_x", "tile_y", "x", "y"]
    linked_edges = linked_edges.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chains, metrics = materialize_measured(
        linked_edges.selectExpr(
            "shape", "id", "next", "array(struct(x, y)) AS path"
        ).mapInArrow(join_chains, _CHAIN_SCHEMA),
        open="count_if(area IS NULL)",
    )
    release(edges)
    rings = chains.filter("area IS NOT NULL")
    open_chains = chains.filter("area IS NULL")
    if metrics["open"]:
        block_coords = ", ".join(
            f"floor(path[0].{axis} / {tile_size * BLOCK_GROWTH})" for axis in "xy"
        )
        components = connected_components(
            open_chains.selectExpr(
                "id AS a", "next AS b", f"array({block_coords}) AS block"
            )
        )
        grouped_chains = summarize(
            open_chains.join(components.toDF("id", "walk"), "id"),
            ["walk"],
            chains="collect_list(struct(shape, id, next, path))",
        )
        rings = rings.union(grouped_chains.mapInArrow(close_chains, _CHAIN_SCHEMA))
    return rings.select("shape", "area", "path")


def _with_successors(edges: DataFrame) -> DataFrame:
    """Return each edge's ``id``, its end vertex ``(x, y)`` and the id of the ``next`` edge."""
    endpoints = edges.selectExpr(
        "shape",
        "struct(id, double(x2 - x1) AS dx, double(y2 - y1) AS dy) AS edge",
        "stack(2, double(x1), double(y1), true, double(x2), double(y2), false) AS (x, y, leaves)",
    )
    vertices = summarize(
        endpoints,
        ["shape", "x", "y"],
        exits="collect_list(edge) FILTER (WHERE leaves)",
        arrivals="collect_list(edge) FILTER (WHERE NOT leaves)",
    )
    turn_angle = "atan2(dx * exit.dy - dy * exit.dx, dx * exit.dx + dy * exit.dy)"
    leftmost_id = f"array_max(transform(exits, exit -> struct({turn_angle} AS turn, exit.id AS id))).id"
    return vertices.selectExpr(
        "shape", "x", "y", "exits", "inline(arrivals)"
    ).selectExpr(
        "shape",
        "x",
        "y",
        "id",
        f"IF(size(exits) = 1, exits[0].id, {leftmost_id}) AS next",
    )
