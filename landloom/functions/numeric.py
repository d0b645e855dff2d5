"""Predicates for filtering out null, NaN and infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(*columns: str) -> Column:
    """Return true if no column is null, NaN or infinite. The result is never null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in columns
        )
    )


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this keeps NaN and supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
