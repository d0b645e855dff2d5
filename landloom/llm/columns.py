"""Helpers for adding computed columns to a DataFrame with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.llm.kernels.text import SLICE_BYTES, iter_slices
from landloom.sharing import broadcast_with_code

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few text slices, unless the session already configures a batch size.

    Each batch is held off-heap, twice by the JVM and once by the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 3 * SLICE_BYTES)


def annotate(
    df: DataFrame,
    schema: str,
    kernel: Callable[..., Sequence],
    text: Column,
    *cols: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` in a single pass, without a shuffle.

    The kernel receives the input columns as Arrow arrays, a few megabytes of ``text`` at a time, and returns one
    sequence per output column. It is broadcast, so its size must be bounded, and workers reuse it across tasks.
    """
    set_default_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))
    broadcast_kernel = broadcast_with_code(df.sparkSession, kernel)

    @F.arrow_udf(output_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                results = broadcast_kernel.value(*batch[row_slice].flatten())
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            # Workers are reused across stages and would otherwise retain each stage's peak memory.
            pa.default_memory_pool().release_unused()

    inputs = F.struct(
        *(col.alias(f"input_{index}") for index, col in enumerate([text, *cols]))
    )
    # Wrap the UDF in a generator so the optimizer does not duplicate the call in every filter on its output.
    return df.select(
        *columns_except(df, output_schema.names),
        F.inline(F.array(apply_kernel(inputs))),
    )
