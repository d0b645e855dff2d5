"""Narrow scratch tables with a few numeric columns, whose size is independent of the corpus size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from landloom.sources import scratch

ROWS_PER_TASK = 250_000


class MaterializedTable:
    """A DataFrame that is materialized once and coalesced according to its row count.

    The session's partition count is tuned for the corpus. Without coalescing, task scheduling overhead would dominate
    iterations over the much smaller edge tables. ``measures`` holds the results of any additional SQL aggregates.
    """

    def __init__(self, rows: DataFrame, **aggregates: str):
        self._stored, self.measures = scratch.materialize_measured(
            rows, size="count(*)", **aggregates
        )
        self.size = self.measures["size"]
        self.rows = self._stored.coalesce(max(1, math.ceil(self.size / ROWS_PER_TASK)))

    def release(self) -> None:
        scratch.release(self._stored)
