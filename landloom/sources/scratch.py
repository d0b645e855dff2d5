"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer accurate
size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landloom.concurrency import run_concurrently
from landloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_DIRECTORY = f"landloom-{uuid.uuid4().hex}"
_MATERIALIZED_DIRECTORIES: WeakKeyDictionary[DataFrame, files.OwnedDirectory] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and cleaned up on application exit."""
    return _new_scratch_directory(spark, prefix).path


def materialize(rows: DataFrame, filed_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    If ``filed_by`` is set, the table is partitioned by that column to enable partition pruning.
    """
    return _write(_rebalance(rows, filed_by), filed_by)


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _MATERIALIZED_DIRECTORIES.pop(df, None):
            scratch_dir.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_measured(
    rows: DataFrame, filed_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return (
        _write(_rebalance(rows, filed_by).observe(observation, *metrics), filed_by),
        observation.get,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _rebalance(rows: DataFrame, filed_by: str | None) -> DataFrame:
    return rows.hint("rebalance", filed_by) if filed_by else rows


def _write(rows: DataFrame, filed_by: str | None) -> DataFrame:
    scratch_dir = _new_scratch_directory(rows.sparkSession, "table")
    rows.write.parquet(scratch_dir.path, partitionBy=filed_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_dir.path
    )
    _MATERIALIZED_DIRECTORIES[materialized_df] = scratch_dir
    return materialized_df


def _new_scratch_directory(spark: SparkSession, prefix: str) -> files.OwnedDirectory:
    run_dir = f"{_get_scratch_root(spark).rstrip('/')}/{_RUN_DIRECTORY}"
    files.make_temporary_directory(spark, run_dir)
    return files.OwnedDirectory(spark, run_dir, prefix)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
