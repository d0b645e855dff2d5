"""Helpers for processing text columns as flat arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text per kernel call. This bounds kernel memory use regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` bytes of text (or token ids) each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def flatten(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and the row offsets.

    Null texts are treated as empty.
    """
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return unpack(
        pc.binary_join_element_wise(
            before, texts.cast(pa.large_binary()).fill_null(b""), after, separator
        )
    )


def unpack(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's data and offset buffers. The array must not be a slice of another array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), offsets.size - 1, buffers)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive groups, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(counts.size), counts)
    return group_ids, np.arange(group_ids.size) - counts_to_offsets(counts)[group_ids]


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to character offsets."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word, in 8-byte blocks."""
    blocks = np.ndarray(data.size + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return blocks[start] << (8 * np.maximum(start + 8 - end, 0)).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(read_block(starts, ends)) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    group_ids, block = expand_counts((lengths[long_words] - 1) // 8)
    word, block = long_words[group_ids], block + 1
    np.add.at(
        hashes,
        word,
        mix64(
            read_block(starts[word] + 8 * block, ends[word])
            ^ mix64(block.view(np.uint64))
        ),
    )
    return mix64(hashes)


class ChunkTokenCache:
    """Caches token ids for independently encoded text chunks, so each distinct chunk is encoded once.

    Chunks and ids are stored in two Arrow arrays. When these exceed ``MAX_BYTES``, all chunks except those in the
    current batch are evicted.
    """

    MAX_BYTES = 24 << 20

    def __init__(self) -> None:
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_chunk_start: np.ndarray,
        encode_chunk: Callable[[bytes], bytes],
    ) -> pa.ListArray:
        """Return the token ids of each text.

        ``is_chunk_start`` marks each chunk's first byte. ``encode_chunk`` packs one chunk's ids as 32-bit integers.
        """
        is_chunk_start = np.append(is_chunk_start, True)
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = split_bytes(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.cast(pa.binary())

        cache_indices = np.full(len(distinct) + 1, -1)
        cache_indices[pc.index_in(self._chunks, distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(self._chunks))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(misses.size)
        uncached = distinct.take(misses)
        encoded = pa.array(
            map(encode_chunk, uncached.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, uncached]
        ), pa.concat_arrays([self._ids, encoded])

        packed_ids = self._ids.take(cache_indices[:-1])
        if self._chunks.nbytes + self._ids.nbytes > self.MAX_BYTES:
            self._chunks, self._ids = distinct, packed_ids
        ids, id_offsets = unpack(
            packed_ids.cast(pa.large_binary()).take(chunks.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4, ids.view(np.int32)
        )
