"""Approximate quantiles from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landloom.functions.literals import double

# This size keeps the normalized rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def quantile_sketch(value: str) -> Column:
    """Aggregate a column's non-null values into a KLL sketch (Karnin, Lang and Liberty 2016)."""
    return F.expr(f"kll_sketch_agg_double(double({value}), {QUANTILE_SKETCH_SIZE})")


def estimate_quantile(sketch: str, quantile: float) -> Column:
    """Estimate a quantile from a non-empty :func:`quantile_sketch`. The result is one of the input values."""
    return F.expr(f"kll_sketch_get_quantile_double({sketch}, {double(quantile)})")
