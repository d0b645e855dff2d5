"""Exact top-k search by inner product, using columnar branch-and-bound within blocks of bounded size."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from landloom.llm.columns import column
from landloom.llm.kernels.branch_and_bound import find_top_k
from landloom.operators.relational import top_n_per_group
from landloom.sources.scratch import materialize_measured

# Number of 8-byte vector components per block. A task holds one query block and one candidate block.
BLOCK_VALUES = 2_000_000


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``id_col`` and a ``vector_col``. Ranks start at 1, and ties go to the smaller id. With
    ``exclude_self``, candidates with the query's own id are skipped. The score is an exact BIGINT if both inputs have
    integer vectors, and a DOUBLE otherwise.

    Neither input is collected or broadcast. Both are hash-partitioned into blocks of about ``block_values``
    components. Each pair of query and candidate blocks is searched within a task and emits at most ``k`` rows per query.

    Rows with a null id or vector, or with a null, NaN or infinite component, are dropped. Pairs are skipped if the
    product of their norms overflows the score type. Shorter vectors, including empty ones, are zero-padded.
    Queries are deduplicated, while duplicate candidates are ranked separately. With fewer than ``k`` candidates,
    all are returned. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(column(id_col).alias("id"), column(vector_col).alias("vector"))
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type = "bigint" if is_integral else "double"
    (query_df, query_stats), (candidate_df, candidate_stats) = (
        materialize_measured(
            _deduplicate_vectors(df, score_type),
            count="count(*)",
            width="max(size(vector))",
        )
        for df in inputs
    )

    block_rows = max(
        1, block_values // max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    )
    num_query_blocks = max(1, math.ceil(query_stats["count"] / block_rows))
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        math.ceil(candidate_stats["count"] / block_rows),
        math.ceil(num_cores / num_query_blocks),
    )
    query_df = query_df.selectExpr(
        "id",
        "hash",
        "vector",
        f"pmod(hash, {num_query_blocks}) AS query_block",
        f"explode(sequence(0L, {num_candidate_blocks - 1})) AS candidate_block",
    )
    # At most k duplicates of a candidate can appear in the top k.
    candidate_df = candidate_df.selectExpr(
        "*", f"explode(sequence(1, least(count, {k:d}))) AS copy"
    ).selectExpr(
        "id",
        "vector",
        f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block",
        f"pmod(hash, {num_candidate_blocks}) AS candidate_block",
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return find_top_k(query_block, candidate_block, k, exclude_self)

    block_keys = ["query_block", "candidate_block"]
    block_pairs = query_df.groupBy(*block_keys).cogroup(
        candidate_df.groupBy(*block_keys)
    )
    local_top_k_df = block_pairs.applyInArrow(
        search, f"query_id bigint, query_hash bigint, id bigint, score {score_type}"
    )
    ranked_df = top_n_per_group(
        local_top_k_df, ["query_id", "query_hash"], "score DESC, id", k, "rank"
    )
    return ranked_df.selectExpr("query_id", "rank", "id AS vec_id", "score")


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a BIGINT. Null, NaN and out-of-range values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _deduplicate_vectors(df: DataFrame, element_type: str) -> DataFrame:
    is_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_df = df.filter(f"id IS NOT NULL AND {is_finite}")
    typed_df = valid_df.selectExpr(
        "bigint(id) AS id", f"CAST(vector AS array<{element_type}>) AS vector"
    )
    return (
        typed_df.groupBy("id", "vector")
        .count()
        .selectExpr("*", "xxhash64(id, vector) AS hash")
    )
