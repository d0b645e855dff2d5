"""Read and write Parquet tables under a common root directory."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landloom.concurrency import run_concurrently
from landloom.errors import MissingInputError
from landloom.sources import files, scratch
from landloom.sources.tables import Table


@dataclass(frozen=True)
class Namespace:
    """A set of tables under one root directory. Each table is a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Namespace:
        """Return an empty namespace in the shared scratch directory. It is deleted on application exit."""
        return cls(spark, scratch.new_scratch_path(spark, "output"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Fails if the table or any of its columns is missing."""
        self.verify(table)
        return self.read_back(table)

    def read_back(self, table: Table) -> DataFrame:
        """Read a table that this job has just written, skipping the column validation in :meth:`read`."""
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.path(table))
            .selectExpr(*table.columns)
        )

    def missing_columns(self, table: Table) -> list[str]:
        """Return the declared columns missing from the stored table, or an empty list if it has no files yet."""
        try:
            stored_columns = {
                name.lower()
                for name in self.spark.read.parquet(self.path(table)).columns
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
        return [name for name in table.columns if name not in stored_columns]

    def verify(self, *tables: Table) -> None:
        """Raise if a table is missing a declared column, which Spark would otherwise silently fill with nulls."""
        for table in tables:
            if missing := self.missing_columns(table):
                raise MissingInputError(
                    f"{self.path(table)} lacks the columns {', '.join(missing)}"
                )

    def read_stream(self, table: Table, max_files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a streaming file source. The table can be a single file or a directory with any layout."""
        self.verify(table)
        path = self.path(table)
        if not files.is_directory(self.spark, path):
            # The file source rejects a literal path to a single file, but accepts a glob pattern that matches it.
            path = (
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.root))
                + f"/{table.name}[.]parquet"
            )
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(path).selectExpr(*table.columns)

    def create(self) -> None:
        """Create the root directory if it does not exist."""
        files.make_directory(self.spark, str(self.root))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the stored result. On failure, the table is left unchanged."""
        return self.replace_with(table, conform_to_schema(rows, table).write)

    def replace_with(self, table: Table, writer: DataFrameWriter) -> DataFrame:
        """Overwrite a table like :meth:`replace`, using a writer configured with a custom layout.

        The new data is staged under ``_spare`` and then swapped with the old data, which stays there until the next
        replacement overwrites it.
        """
        staging_path = f"{self.root}/_spare/{table.name}"
        files.recover_interrupted_swap(self.spark, staging_path, self.path(table))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            staging_path
        )
        files.swap_directories(self.spark, staging_path, self.path(table))
        return self.read_back(table)

    def retire(self, *tables: Table) -> None:
        """Archive tables by moving their files to ``_retired``. Missing tables are skipped."""
        for table in filter(self.has, tables):
            files.move(
                self.spark,
                self.path(table),
                f"{self.root}/_retired/{table.name}-{time.time_ns()}",
            )

    def replace_all(self, *outputs: tuple[Table, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return the written row counts, keyed by table name."""

        def write_and_count(table: Table, rows: DataFrame) -> tuple[str, int]:
            observation = Observation()
            self.replace(table, rows.observe(observation, F.expr("count(*) AS size")))
            return table.name, observation.get["size"]

        return dict(
            run_concurrently(
                self.spark, [partial(write_and_count, *output) for output in outputs]
            )
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, creating it if missing. If any row fails validation, nothing is appended."""
        conform_to_schema(rows, table).write.mode("append").parquet(self.path(table))


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the table's schema. A null in a required column fails the write."""

    def with_null_check(name: str) -> str:
        if name not in table.required:
            return name
        return f"coalesce({name}, raise_error('{table.name}.{name} must not be null'))"

    return rows.selectExpr(
        *(
            f"CAST({with_null_check(name)} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows, such as a legend, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
