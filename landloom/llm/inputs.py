"""Helpers for reading corpus tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from landloom.errors import MissingInputError


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in a local folder, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)
