"""Slab decomposition for joining points to only the edges needed for a point-in-polygon test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions.geometry import make_box
from landloom.operators.box_join import join_overlapping

# Outlines with more edges than this are split into slabs. The slab count grows with the square root of the edge count.
EDGES_PER_SLAB = 32


def join_to_slabs(
    points: DataFrame, outlines: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each ``point``, a zero-size box, to the outlines whose ``extent`` contains it.

    Complex outlines are split into horizontal slabs, and each output row includes only the ``edges`` that intersect the
    point's slab. A point on the boundary between two slabs matches both.
    """

    def interpolate_latitude(index: str) -> str:
        return f"IF({index} = slabs, extent.north, extent.south + (extent.north - extent.south) * ({index}) / slabs)"

    in_slab = "greatest(e.y1, e.y2) >= slab.south AND least(e.y1, e.y2) <= slab.north"
    slabs = (
        outlines.selectExpr(
            "*", f"ceil(sqrt(size(flatten(edges)) / {EDGES_PER_SLAB})) AS slabs"
        )
        .selectExpr("*", "explode(sequence(1, slabs)) AS number")
        .withColumn(
            "slab",
            make_box(
                "extent.west",
                interpolate_latitude("number - 1"),
                "extent.east",
                interpolate_latitude("number"),
            ),
        )
        .selectExpr(
            "* EXCEPT (edges, extent, slabs, number)",
            f"IF(slabs = 1, edges, transform(edges, sides -> filter(sides, e -> {in_slab}))) AS edges",
        )
    )
    return join_overlapping(slabs, "slab", points, "point", cell_size, on).drop("slab")
