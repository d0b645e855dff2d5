"""Shingling, MinHash signatures, and exact Jaccard comparison between two blocks of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landloom.kernels.components import connected_components
from landloom.llm.kernels.text import flatten, mix64, find_runs, word_hashes

SHINGLES_PER_BATCH = 256
COLUMNS_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as sorted 64-bit hashes."""
    data, offsets = flatten(pc.ascii_lower(texts), after=b" ")
    starts, ends = find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    word_offsets = np.searchsorted(starts, offsets)
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    words = np.insert(
        word_hashes(data, starts, ends), np.repeat(word_offsets[1:], width), 0
    )
    shingles = words[: words.size - width]
    for shift in range(1, width):
        shingles = mix64(shingles) + words[shift : shift + shingles.size]
    for row, (start, end) in enumerate(pairwise(word_offsets.tolist())):
        count = max(end - start - width + 1, min(end - start, 1))
        ordered = np.sort(shingles[start + row * width :][:count])
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def full_sets(width: int, texts: pa.Array) -> tuple[list[np.ndarray]]:
    """Return the output of :func:`shingle_sets` as a column of signed integer arrays."""
    return ([shingles.view(np.int64) for shingles in shingle_sets(texts, width)],)


class MinHasher:
    """Computes the size, 128-bit digest and MinHash signature of each text's shingle set.

    Signatures keep 16 bits of each minimum. The hash functions are ``(a * x + b) mod 2^64 div 2^32`` for a 32-bit
    ``x``, a strongly universal family (Dietzfelbinger 1996).
    """

    def __init__(self, width: int, hashes: int, seed: int):
        self._width = width
        self._factors, self._addends = np.random.default_rng(seed).integers(
            2**64, size=(2, hashes), dtype=np.uint64
        )

    def __call__(self, texts: pa.Array) -> tuple[list, list, list]:
        sets = list(shingle_sets(texts, self._width))
        return (
            [s.size for s in sets],
            [*map(xxhash.xxh3_128_digest, sets)],
            [*map(self._signature, sets)],
        )

    def _signature(self, shingles: np.ndarray) -> bytes:
        keys = shingles[:, None] >> 32
        minima = np.full(self._factors.size, 2**64 - 1, np.uint64)
        for start in range(0, shingles.size, SHINGLES_PER_BATCH):
            values = keys[start : start + SHINGLES_PER_BATCH] * self._factors
            values += self._addends
            np.minimum(minima, values.min(axis=0), out=minima)
        return (minima >> 32).astype("<u2").tobytes()


def find_tile_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return edges linking components with similar sets across a tile's two blocks: one per component, not per pair."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    left_sets = left["shingles"].combine_chunks()
    right_sets = right["shingles"].combine_chunks()
    intersection = _intersection_sizes(left_sets, right_sets)
    union = (
        left_sets.value_lengths().to_numpy()[:, None]
        - intersection
        + right_sets.value_lengths().to_numpy()
    )
    left_rows, right_rows = np.nonzero(100 * intersection >= threshold_percent * union)

    labels, inverse = np.unique_inverse(
        np.concatenate([left["component"].to_numpy(), right["component"].to_numpy()])
    )
    roots = labels[
        connected_components(
            labels.size, inverse[left_rows], inverse[len(left) + right_rows]
        )
    ]
    return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})


def _intersection_sizes(*sides: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the two sides' incidence matrices over shared shingles."""
    left, right = (pc.unique(sets.flatten()) for sets in sides)
    shared = left.filter(pc.is_in(left, right))
    entries = []
    for sets in sides:
        columns = pc.index_in(sets.flatten(), shared).fill_null(-1).to_numpy()
        order = np.argsort(columns)
        entries.append(
            (len(sets), sets.value_parent_indices().to_numpy()[order], columns[order])
        )

    sizes = np.zeros([len(sets) for sets in sides], np.int64)
    for start in range(0, len(shared), COLUMNS_PER_PRODUCT):
        width = min(COLUMNS_PER_PRODUCT, len(shared) - start)
        matrices = []
        for n_rows, rows, columns in entries:
            batch = slice(*np.searchsorted(columns, [start, start + width]))
            matrices.append(np.zeros((n_rows, width), np.float32))
            matrices[-1][rows[batch], columns[batch] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
