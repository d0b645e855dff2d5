"""Global prefix sums that avoid moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.operators.relational import summarize

PARTS_PER_STRETCH = 2048


def with_exclusive_running_total(
    df: DataFrame, value_expr: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_expr`` over all preceding rows.

    ``order_by`` must be a unique key whose first column is a 0-based partition index. Each range of partitions is
    summed independently, and only the per-range totals go through a global window.
    """
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_range = df.selectExpr(
        "*", f"{order_by[0]} div {PARTS_PER_STRETCH} AS _stretch"
    )
    offsets = summarize(
        with_range, ["_stretch"], _total=f"sum({value_expr})"
    ).selectExpr(
        "_stretch",
        f"coalesce(sum(_total) OVER (ORDER BY _stretch {window_frame}), 0) AS _base",
    )
    local_sum = f"sum({value_expr}) OVER (PARTITION BY _stretch ORDER BY {', '.join(order_by)} {window_frame})"
    return with_range.join(offsets, "_stretch").selectExpr(
        *df.columns, f"_base + coalesce({local_sum}, 0) AS {output_col}"
    )
