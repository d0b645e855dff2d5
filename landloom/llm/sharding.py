"""Seeded two-pass global shuffle of a table into shards, using only built-in Spark functions.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second loads one bucket per
task, permutes it with Spark's array ``shuffle`` function (Fisher-Yates), and writes it. The concatenated buckets form
a uniform permutation of the table (Rao 1961), which is split into contiguous shards of equal size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import column, columns_except
from landloom.llm.running_totals import with_exclusive_running_total
from landloom.operators.relational import apply_join_hint, repartition_evenly, summarize
from landloom.sources import scratch

BUCKET_BYTES = 16 << 20
# Estimated in-memory size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 200
# Maximum number of copies of a duplicate row that one task explodes at a time.
COPIES_PER_RUN = 10_000


def write_shuffled_shards(
    rows: DataFrame,
    path: str,
    shards: int,
    seed: int = 42,
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them to a new ``path`` as Parquet partitioned by ``shard``, and return the written data.

    Adds or replaces ``shard`` and ``slot`` (the row's consecutive index within its shard), both zero-based. Shard row
    counts differ by at most one. The order is deterministic for the same rows, ``seed`` and ``bucket_bytes``,
    regardless of input partitioning or task retries. ``text_col`` is the column that dominates the row size. Each
    bucket runs as one task and needs about five times its size in memory; for multi-terabyte inputs, use the largest
    buckets that fit. ``rows`` is scanned one extra time before the two passes to count the rows per bucket.

    All rows are kept, including those with nulls. Rows with identical text are shuffled independently, as are exact
    duplicates, however many there are. A text larger than ``bucket_bytes`` enlarges its bucket accordingly. With fewer
    rows than shards, some shards are empty. Empty input returns no rows.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    records_df = rows.select(*columns_except(rows, ["shard", "slot"]))
    hashed_df = records_df.select(
        F.struct("*").alias("record"),
        _row_hash(records_df, seed).alias("hash"),
        (
            F.coalesce(F.octet_length(column(text_col)), F.lit(0)).cast("bigint")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
    )
    hash_counts_df, stats = scratch.materialize_measured(
        summarize(hashed_df, ["hash"], copies="count(*)", size="sum(size)"),
        count="sum(copies)",
        size="sum(size)",
        repeated="count_if(copies > 1)",
    )
    num_buckets = max(1, math.ceil((stats["size"] or 0) / bucket_bytes))
    row_key = "xxhash64(hash, copy)"
    bucket = f"int(pmod({row_key}, {num_buckets})) AS bucket"
    sizes_df = summarize(
        _explode_copies(hash_counts_df.select("hash", "copies")).selectExpr(bucket),
        ["bucket"],
        held="count(*)",
    )
    offsets_df = with_exclusive_running_total(
        sizes_df, "held", ["bucket"], "first"
    ).select("bucket", "first")

    keyed_df = _number_duplicates(
        hashed_df, hash_counts_df, stats["repeated"]
    ).selectExpr(bucket, f"{row_key} AS ticket", "record")
    # F.shuffle seeds its RNG per partition, so use the bucket number as the partition id to keep it deterministic.
    buckets_df = summarize(
        keyed_df.repartitionById(num_buckets, "bucket"),
        ["bucket"],
        held="collect_list(struct(ticket, record))",
    )
    sorted_records = F.expr(
        "array_sort(held, (a, b) -> int(a.ticket > b.ticket) - int(a.ticket < b.ticket))"
    )
    shuffled_df = buckets_df.select(
        "bucket", F.shuffle(sorted_records, seed).alias("held")
    )
    total_rows = stats["count"] or 1
    sharded_df = (
        shuffled_df.join(apply_join_hint(offsets_df, num_buckets), "bucket", "left")
        .selectExpr("first", "posexplode(held) AS (place, entry)")
        .selectExpr(
            "entry.record",
            "first + place AS place",
            f"(first + place) * {shards:d} div {total_rows} AS shard",
        )
        .selectExpr(
            "record.*",
            f"place - (shard * {total_rows} + {shards - 1}) div {shards} AS slot",
            "int(shard) AS shard",
        )
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    scratch.release(hash_counts_df)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _row_hash(rows: DataFrame, seed: int) -> Column:
    """Return a seeded, null-aware hash of all columns. Values are cast to strings because maps are not hashable."""
    values = [column(name).cast("string") for name in rows.columns]
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def _number_duplicates(
    hashed_df: DataFrame, hash_counts_df: DataFrame, repeated: int
) -> DataFrame:
    """Return ``(record, hash, copy)``, numbering each hash's rows from 0 without moving them all to one task."""
    if not repeated:
        return hashed_df.selectExpr("record", "hash", "0L AS copy")
    duplicate_hashes_df = apply_join_hint(
        hash_counts_df.filter("copies > 1").select("hash"), repeated
    )
    counts_df = summarize(
        hashed_df.join(duplicate_hashes_df, "hash", "semi"),
        ["record", "hash"],
        copies="count(*)",
    )
    # On a hash collision, offset each distinct row's copy numbers so that they don't overlap.
    copy_offset = "sum(copies) OVER (PARTITION BY hash ORDER BY to_json(record) ROWS UNBOUNDED PRECEDING) - copies"
    numbered_df = _explode_copies(counts_df.selectExpr("*", f"{copy_offset} AS before"))
    unique_df = hashed_df.join(duplicate_hashes_df, "hash", "anti").selectExpr(
        "record", "hash", "0L AS copy"
    )
    return unique_df.union(
        numbered_df.selectExpr("record", "hash", "before + copy AS copy")
    )


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Large counts are split across tasks to avoid skew."""
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_RUN})) AS run"
    )
    return repartition_evenly(chunks_df, "hash", "run").selectExpr(
        *counts_df.columns,
        f"explode(sequence(run, least(run + {COPIES_PER_RUN}, copies) - 1)) AS copy",
    )
