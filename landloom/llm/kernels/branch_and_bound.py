"""Exact top-k inner product search over one query block and one candidate block (based on de Vries et al. 2002).

Vectors are stored in a vertical layout, one row per dimension, and scores are accumulated one block of dimensions at a
time. The product of the two remaining norms is an upper bound on what the remaining dimensions can add. Pairs that
cannot reach their query's k-th score under this bound are pruned and skipped in later blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landloom.llm.kernels.text import expand_counts

DIMENSION_BLOCKS = 4
QUERIES_PER_BATCH = 64
CANDIDATES_PER_BATCH = 2048
# Compact the active pairs into a list once they drop to this fraction. Above it, a dense matrix product is cheaper.
COMPACTION_THRESHOLD = 0.08
# Widen bounds by this fraction of the maximum score magnitude so that rounding never prunes a true top-k result.
ROUNDING_TOLERANCE = 1e-9


class VerticalLayout(NamedTuple):
    """Vectors indexed by block, dimension and row, with the remaining norm before each block and after the last."""

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    def part(self, rows: slice) -> VerticalLayout:
        return VerticalLayout(
            self.ids[rows], self.blocks[:, :, rows], self.remaining[:, rows]
        )


def find_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates, breaking ties by lower id. Both tables need ``id`` and ``vector``."""
    candidates = candidates.sort_by("id")
    score_type = queries.schema.field("vector").type.value_type
    query_layout, candidate_layout = _build_vertical_layouts(queries, candidates)
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, query_layout.blocks.dtype),
        )
    ]
    for start in range(0, query_layout.ids.size, QUERIES_PER_BATCH):
        query_idx, ids, scores = _search(
            query_layout.part(slice(start, start + QUERIES_PER_BATCH)),
            candidate_layout,
            k,
            exclude_self,
        )
        results.append((start + query_idx, ids, scores))
    query_idx, ids, scores = map(np.concatenate, zip(*results))
    query_cols = {
        "query_id": queries["id"].take(query_idx),
        "query_hash": queries["hash"].take(query_idx),
    }
    return pa.table(
        {**query_cols, "id": ids, "score": pa.array(scores).cast(score_type)}
    )


def prune_and_score(
    queries: VerticalLayout, candidates: VerticalLayout, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Prune against per-query ``thresholds`` and return the query index, candidate index and score of the rest."""
    cutoffs = (
        thresholds
        - ROUNDING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    partial_scores = np.zeros(
        (queries.ids.size, candidates.ids.size), queries.blocks.dtype
    )
    for blocks_done in range(1, DIMENSION_BLOCKS + 1):
        partial_scores += (
            queries.blocks[blocks_done - 1].T @ candidates.blocks[blocks_done - 1]
        )
        active = (
            partial_scores
            + np.outer(
                queries.remaining[blocks_done], candidates.remaining[blocks_done]
            )
            >= cutoffs[:, None]
        )
        if np.count_nonzero(active) <= COMPACTION_THRESHOLD * active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(active), candidates.ids.size)
    scores = partial_scores[query_idx, candidate_idx]
    for block in range(blocks_done, DIMENSION_BLOCKS):
        scores += np.einsum(
            "dp,dp->p",
            queries.blocks[block][:, query_idx],
            candidates.blocks[block][:, candidate_idx],
        )
        remaining_bound = (
            queries.remaining[block + 1, query_idx]
            * candidates.remaining[block + 1, candidate_idx]
        )
        active = scores + remaining_bound >= cutoffs[query_idx]
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores


def _search(
    queries: VerticalLayout, candidates: VerticalLayout, k: int, exclude_self: bool
) -> tuple[np.ndarray, ...]:
    dtype = queries.blocks.dtype
    limits = np.iinfo(dtype) if dtype == np.int64 else np.finfo(dtype)
    thresholds = np.full(queries.ids.size, limits.min)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
    for batch in map(candidates.part, _growing_batches(candidates.ids.size, 4 * k)):
        query_idx, candidate_idx, scores = prune_and_score(queries, batch, thresholds)
        # Candidates are sorted by id, so a later one must strictly exceed the k-th score.
        mask = scores > thresholds[query_idx]
        mask &= (
            queries.remaining[0, query_idx] * batch.remaining[0, candidate_idx]
            < (1 - ROUNDING_TOLERANCE) * limits.max
        )
        if exclude_self:
            mask &= queries.ids[query_idx] != batch.ids[candidate_idx]
        query_idx, ids, scores = map(
            np.concatenate,
            zip(top_k, (query_idx[mask], batch.ids[candidate_idx[mask]], scores[mask])),
        )
        order = np.lexsort((ids, -scores, query_idx))
        _, rank = expand_counts(np.bincount(query_idx))
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k, thresholds[query_idx[kth_idx]] = (
            query_idx[top_idx],
            ids[top_idx],
            scores[top_idx],
        ), scores[kth_idx]
    return top_k


def _growing_batches(count: int, batch_size: int) -> Iterator[slice]:
    """Yield slices of increasing size, starting small because pruning needs a k-th score to compare against."""
    start = 0
    while start < count:
        batch_size = min(2 * batch_size, CANDIDATES_PER_BATCH)
        yield slice(start, start + batch_size)
        start += batch_size


def _build_vertical_layouts(*tables: pa.Table) -> list[VerticalLayout]:
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    block_width = -(
        -max(int(length.max(initial=1)) for length in lengths) // DIMENSION_BLOCKS
    )
    matrices = []
    for column, length in zip(vectors, lengths):
        values = column.flatten().to_numpy()
        matrix = np.zeros((len(column), DIMENSION_BLOCKS * block_width), values.dtype)
        matrix[np.arange(matrix.shape[1]) < length[:, None]] = values
        matrices.append(matrix.T)

    # Put the dimensions with the largest norms first so that the bounds tighten fastest.
    order = np.argsort(
        -np.prod([np.linalg.norm(matrix, axis=1) for matrix in matrices], axis=0),
        kind="stable",
    )
    layouts = []
    for table, matrix in zip(tables, matrices):
        blocks = np.ascontiguousarray(matrix[order]).reshape(
            DIMENSION_BLOCKS, block_width, len(table)
        )
        sq_norms = np.pad(
            np.einsum("bdr,bdr->br", blocks, blocks, dtype=np.float64), ((0, 1), (0, 0))
        )
        layouts.append(
            VerticalLayout(
                table["id"].to_numpy(),
                blocks,
                np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1]),
            )
        )

    # Doubles multiply much faster than integers and are exact as long as no sum can exceed 2^53.
    if np.prod([layout.remaining.max(initial=1) for layout in layouts]) < 2**52:
        return [
            layout._replace(blocks=layout.blocks.astype(np.float64, copy=False))
            for layout in layouts
        ]
    return layouts
