"""Ranking, aggregation and join helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt buckets used to prefilter a very large group.
PREFILTER_BUCKETS = 256
# Maximum row count for a broadcast hint, assuming rows of a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum number of 64-bit words in a broadcast Bloom filter.
FILTER_WORDS = 1 << 19


def summarize(
    rows: DataFrame, keys: Sequence[str], **aggregates: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, given as SQL or Columns. Empty keys yield a single row."""
    agg_cols = [
        F.expr(f"{agg} AS {name}") if isinstance(agg, str) else agg.alias(name)
        for name, agg in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*agg_cols)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the ORDER BY clause ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only ``limit`` rows per task.
    """
    # Spark compares a prefix of the first sort key before comparing full rows; a leading hash makes it selective.
    partition_by = ", ".join(
        keys if len(keys) == 1 else [f"xxhash64({', '.join(keys)})", *keys]
    )
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {limit:d}")


def first_row(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per group by the ORDER BY clause ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def top_n_per_large_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Run a salted :func:`top_n_per_group` for huge groups, where ``limit`` rows per task would overload a reducer."""
    salted = rows.selectExpr(
        "*", f"spark_partition_id() % {PREFILTER_BUCKETS} AS _lane"
    )
    candidates = top_n_per_group(salted, [*keys, "_lane"], order, limit, rank_col).drop(
        "_lane", rank_col
    )
    return top_n_per_group(candidates, keys, order, limit, rank_col)


def prefilter_top_n_with_ties(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return a superset of the top ``limit`` rows of each large group, regardless of how ties are later broken."""
    salted = rows.selectExpr(
        "*", f"spark_partition_id() % {PREFILTER_BUCKETS} AS _lane"
    )
    ranked = salted.selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {', '.join(keys)}, _lane ORDER BY {order}) AS _rank",
    )
    return ranked.filter(f"_rank <= {limit:d}").drop("_lane", "_rank")


def prefilter_group_max(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return a superset of the rows that have their group's maximum ``value``, treating null as lowest.

    Unlike ranking, which sorts each task's entire input, this neither sorts nor shuffles the rows. Group maxima go into
    a Bloom filter that can be broadcast for any number of groups; more groups only raise the false positive rate.
    The filter is built eagerly in a separate pass, so the input must be deterministic.
    """
    hash_expr = f"xxhash64({', '.join(keys)}, {value})"
    word_index = f"pmod(shiftright({hash_expr}, 12), {FILTER_WORDS}) AS _word"
    bitmask = f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"
    group_maxima = summarize(rows, keys, **{value: f"max({value})"})
    filter_words = summarize(
        group_maxima.selectExpr("*", word_index), ["_word"], _bits=f"bit_or({bitmask})"
    )
    bloom_filter = rows.sparkSession.createDataFrame(
        filter_words.toArrow(), filter_words.schema
    )
    joined = rows.selectExpr("*", word_index).join(
        apply_join_hint(bloom_filter, FILTER_WORDS), "_word"
    )
    return joined.filter(f"(_bits & {bitmask}) = {bitmask}").drop("_word", "_bits")


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order: str, stretch: str, value: str
) -> DataFrame:
    """Add ``previous``, the lag of the non-null ``value``, for groups too large for a single window partition.

    ``order`` must be unique within a group, and the ``stretch`` expression must split it into contiguous ranges. Each
    range is windowed separately; only its first and last rows enter a second window that fills in the boundaries.
    """
    partition_by = ", ".join(keys)
    range_window = f"OVER (PARTITION BY {partition_by}, {stretch} ORDER BY {order})"
    lagged = rows.selectExpr(
        "*",
        f"lag({value}) {range_window} AS previous",
        f"lead({value}) {range_window} AS _next",
    )
    range_starts = (
        lagged.filter("previous IS NULL OR _next IS NULL")
        .selectExpr(
            "*",
            f"lag({value}) OVER (PARTITION BY {partition_by} ORDER BY {order}) AS _across",
        )
        .filter("previous IS NULL")
        .selectExpr(*rows.columns, "_across AS previous")
    )
    return lagged.filter("previous IS NOT NULL").drop("_next").unionByName(range_starts)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe key equality.

    Intended for joining an aggregate back to its input. A join on the grouping columns would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting skewed partitions. Joining on a struct of
    the keys avoids this. A leading hash gives the join a numeric sort key.
    """
    join_keys = [
        f"xxhash64({', '.join(keys)}) AS _hash",
        f"struct({', '.join(keys)}) AS _key",
    ]
    joined = rows.selectExpr("*", *join_keys).join(
        table.selectExpr("*", *join_keys).drop(*keys), ["_hash", "_key"], how
    )
    return joined.drop("_hash", "_key")


def apply_join_hint(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the upper bound ``max_rows`` is small, else a sort-merge join. Assumes narrow rows."""
    return rows.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "merge")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row at this point in the plan.

    The optimizer inlines a projected expression into every filter on it, and from there into join conditions, where an
    array function would disable code generation for the join. A generator acts as an optimization barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step with high fan-out.

    AQE sizes tasks by input bytes, so it would put a few rows that explode into millions in a single task.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)
