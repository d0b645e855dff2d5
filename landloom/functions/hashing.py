"""Deterministic pseudo-random values derived from a seed and a row's id, independent of partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(id_col: str, seed: int | str) -> Column:
    """Return the MD5 hex digest of ``<id>_<seed>``. Sorting by it gives a reproducible random order."""
    return F.md5(F.concat(F.col(id_col).cast("string"), F.lit(f"_{seed}")))


def seeded_uniform(id_col: str, seed: int | str) -> Column:
    """Return a uniform value in [0, 1) from the first 52 bits of :func:`seeded_hash`."""
    return F.conv(F.substring(seeded_hash(id_col, seed), 1, 13), 16, 10).cast(
        "bigint"
    ) / float(2**52)
