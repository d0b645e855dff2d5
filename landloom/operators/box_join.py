"""Spatial join on overlapping bounding boxes, for objects ranging in size from small buildings to countries.

The index is a hierarchy of grids, each eight times coarser than the one below. A box's native level (``_home``) is the
finest on which it spans only a few cells. Each pair is joined at the native level of the larger box (the host), to which
the smaller box is promoted. This bounds the replication of each box, and small boxes are only compared with nearby ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.concurrency import run_concurrently
from landloom.functions.geometry import EDGES, boxes_overlap
from landloom.functions.literals import double
from landloom.operators.relational import apply_join_hint
from landloom.sources.scratch import materialize_measured

LEVEL_RATIO = 8
CELLS_PER_SIDE = 4
# A coarse cell can hold the promoted boxes of a whole country, so the join key is salted to limit skew.
# The number of salts doubles with each level, up to this limit.
MAX_SALTS = 16
# Box edges are clamped to this distance from the origin, in cells of the finest grid.
_MAX_CELL = 2**40


@dataclass(frozen=True)
class BoxIndex:
    """Materialized rows with the native grid level of each box, and statistics collected during materialization."""

    rows: DataFrame
    box: str
    cell_size: float
    levels: list[int]
    row_count: int
    host_copies: int

    @classmethod
    def build(cls, df: DataFrame, box_column: str, cell_size: float) -> BoxIndex:
        """Index boxes with finite, ordered bounds. The finest grid's ``cell_size`` should be near the typical box size."""
        west, south, east, north = _box_bounds_in_cells(box_column, cell_size)
        span = f"greatest({east} - {west}, {north} - {south})"
        native_level = (
            f"int(ceil(log({LEVEL_RATIO}, greatest({span} / {CELLS_PER_SIDE}, 1))))"
        )
        materialized, stats = materialize_measured(
            df.selectExpr("*", f"{native_level} AS _home", f"float({span}) AS _across"),
            levels="collect_set(_home)",
            row_count="count(*)",
            host_copies=f"nvl(ceil(sum(pow(_across / pow({LEVEL_RATIO}, _home) + 2, 2) * {_salt_count_sql('_home')})), 0)",
        )
        return cls(materialized.drop("_across"), box_column, cell_size, **stats)

    def prefixed(self, prefix: str) -> BoxIndex:
        """Return a copy of the index with prefixed column names, for use in a self-join."""
        renames = {name: prefix + name for name in self.rows.columns if name != "_home"}
        return replace(
            self, rows=self.rows.withColumnsRenamed(renames), box=prefix + self.box
        )

    def join(self, right: BoxIndex, on: Sequence[str] = ()) -> DataFrame:
        """Join rows whose boxes overlap or touch and whose ``on`` columns are equal, returning each pair once.

        The indexes must have the same cell size. Only the right one can be broadcast, so rows of unbounded width, such
        as polygon geometries, belong on the left.
        """
        # At any level coarser than its native level, a box covers at most four cells.
        coarser_level_count = sum(
            level > min(right.levels, default=0) for level in self.levels
        )
        estimated_right_rows = (
            right.host_copies + 4 * right.row_count * coarser_level_count
        )
        join_keys = ["_x", "_y", "_level", "_left_hosts", "_salt"]
        # A pair can share several cells. Deduplicate by keeping the south-western one, where one box starts on each axis.
        is_reference_cell = F.expr(
            "(_left_dx = 0 OR _right_dx = 0) AND (_left_dy = 0 OR _right_dy = 0)"
        )
        return (
            self._in_cells("left", right.levels)
            .join(
                apply_join_hint(
                    right._in_cells("right", self.levels), estimated_right_rows
                ),
                [*join_keys, *on],
            )
            .filter(is_reference_cell & boxes_overlap(self.box, right.box))
            .drop(*join_keys, "_left_dx", "_left_dy", "_right_dx", "_right_dy")
        )

    def _in_cells(self, side: str, other_levels: Sequence[int]) -> DataFrame:
        """Explode each row into its grid cells, at its native level and at coarser levels where the other side has hosts."""
        is_left = side == "left"
        level_structs = ["struct(_home AS _level, true AS _hosts)"]
        level_structs += [
            f"struct({level} AS _level, false AS _hosts)" for level in other_levels
        ]
        # Tie-break: when both boxes have the same native level, the right one is the host.
        rank = "_home - 0.5D" if is_left else "_home + 0.5D"
        west, south, east, north = (
            f"floor({edge} / _scale)"
            for edge in _box_bounds_in_cells(self.box, self.cell_size)
        )
        salt_count = _salt_count_sql("_level")
        return (
            self.rows.selectExpr("*", f"inline(array({', '.join(level_structs)}))")
            .filter(
                f"IF(_hosts, {rank} > {min(other_levels, default=0)}, {rank} < _level)"
            )
            .selectExpr("*", f"pow({LEVEL_RATIO}, _level) AS _scale")
            .selectExpr(
                "*", f"posexplode(sequence({west}, {east})) AS (_{side}_dx, _x)"
            )
            .selectExpr(
                "*", f"posexplode(sequence({south}, {north})) AS (_{side}_dy, _y)"
            )
            .selectExpr(
                "* EXCEPT (_home, _hosts, _scale)",
                f"_hosts = {is_left} AS _left_hosts",
                f"explode(IF(_hosts, sequence(0, {salt_count} - 1), array(pmod(hash({self.box}), {salt_count})))) AS _salt",
            )
        )


def join_overlapping(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    cell_size: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Index two DataFrames concurrently and join them with :meth:`BoxIndex.join`."""
    build_jobs = [
        partial(BoxIndex.build, df, box_column, cell_size)
        for df, box_column in ((left, left_box), (right, right_box))
    ]
    left_index, right_index = run_concurrently(left.sparkSession, build_jobs)
    return left_index.join(right_index, on)


def _box_bounds_in_cells(box_column: str, cell_size: float) -> list[str]:
    return [
        f"least(greatest({box_column}.{edge} / {double(cell_size)}, -{_MAX_CELL}), {_MAX_CELL})"
        for edge in EDGES
    ]


def _salt_count_sql(level: str) -> str:
    return f"least(shiftleft(1, {level}), {MAX_SALTS})"
