"""Exact median aggregations, optimized for either many small groups or a few very large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions.literals import double
from landloom.operators.relational import join_lookup, summarize
from landloom.sources.scratch import materialize

MIN_SKETCH_ACCURACY = 1000


def compute_small_group_medians(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute the median of each value column, ignoring nulls, plus any extra aggregates, for groups of bounded size.

    Intended for the observations of a grid cell, which has at most one per scene. These are in different files, so
    map-side aggregation would save nothing. Instead, the raw rows are repartitioned by the first key and sorted per
    group, which is many times faster than the per-group hash map used by Spark's ``median``.
    """
    sorted_arrays = {
        column: f"sort_array(collect_list({column}))" for column in value_cols
    }
    median_exprs = [
        f"(double(get({c}, (size({c}) - 1) div 2)) + get({c}, size({c}) div 2)) / 2 AS {c}"
        for c in value_cols
    ]
    return summarize(
        rows.repartition(keys[0]), keys, **aggregates, **sorted_arrays
    ).selectExpr(*keys, *aggregates, *median_exprs)


def compute_large_group_medians(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute medians like :func:`compute_small_group_medians`, for finite values in groups of any size.

    Uses two passes, following Munro and Paterson (1980). A quantile sketch with a guaranteed error first gives lower and
    upper bounds for each median. Clamping values to those bounds preserves the median, and reduces the distinct values
    held by the exact aggregate to about the square root of the row count.
    """
    accuracy = max(MIN_SKETCH_ACCURACY, math.isqrt(rows.count()))
    quantiles = f"array({double(0.5 - 3 / accuracy)}, {double(0.5 + 3 / accuracy)})"
    bound_exprs, median_exprs = {}, {}
    for column in value_cols:
        approx_bounds = f"percentile_approx({column}, {quantiles}, {accuracy})"
        full_range = f"array(min({column}), max({column}))"
        bound_exprs[f"_{column}"] = (
            f"IF(count({column}) > {accuracy}, {approx_bounds}, {full_range})"
        )
        median_exprs[column] = (
            f"median(nvl2({column}, least(greatest({column}, _{column}[0]), _{column}[1]), NULL))"
        )
    rows_with_bounds = join_lookup(
        rows, materialize(summarize(rows, keys, **bound_exprs)), keys
    )
    return summarize(rows_with_bounds, keys, **aggregates, **median_exprs)
