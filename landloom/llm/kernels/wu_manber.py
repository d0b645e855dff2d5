"""Wu-Manber (1994) multi-pattern matching over word sequences, with words as the alphabet."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landloom.llm.kernels.text import (
    byte_to_char_offsets,
    flatten,
    mix64,
    find_runs,
    expand_counts,
    word_hashes,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Lowercases A-Z and maps every non-word byte to a space.
_NORMALIZATION_TABLE = b"".join(
    byte if re.match(WORD.encode(), byte) else b" "
    for byte in (bytes([b]).lower() for b in range(256))
)

MAX_BLOCK_WORDS = 3
# The scan is vectorized by splitting the text into lanes of this many words, each with its own cursor.
LANE_WORDS = 96


class Words:
    """The words in a text column, indexed consecutively across all rows."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten(texts, after=b" ")
        self.folded = self.data.tobytes().translate(_NORMALIZATION_TABLE)
        normalized = np.frombuffer(self.folded, np.uint8)
        self.starts, self.ends = find_runs(normalized != ord(" "))
        self.hashes = word_hashes(normalized, self.starts, self.ends)
        self.firsts = np.searchsorted(self.starts, self.bounds)

    def block_hashes(self, last_words: np.ndarray, width: int) -> np.ndarray:
        """Hash the block of ``width`` words ending at each index in ``last_words``."""
        hashes = self.hashes[last_words]
        for offset in range(1, width):
            hashes = mix64(hashes) + self.hashes[last_words - offset]
        return hashes


class PatternTable:
    """The shift table and suffix buckets for distinct patterns that all have ``length`` words."""

    def __init__(self, patterns: list[bytes], length: int):
        self.length = length
        self._block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        bits = max(12, (32 * len(patterns)).bit_length())
        self._spare_bits = 64 - bits
        words = Words(pa.array(patterns, pa.large_binary()))
        last_words = words.firsts[1:] - 1

        # A block's shift is its minimum distance from the end of any pattern.
        self._shift = np.full(
            1 << bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for distance in reversed(range(length - self._block + 1)):
            self._shift[
                words.block_hashes(last_words - distance, self._block)
                >> self._spare_bits
            ] = distance

        keys = self._bucket_keys(words, last_words)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = [patterns[i] for i in order]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, bytes]]:
        """Yield the row, the index of the first word within that row, and the pattern for every match."""
        last_words = self._stops(words)
        rows = np.searchsorted(words.firsts, last_words, "right") - 1
        within_text = last_words - self.length + 1 >= words.firsts[rows]
        last_words = last_words[within_text]
        rows = rows[within_text]

        keys = self._bucket_keys(words, last_words)
        lower_bounds = np.searchsorted(self._keys, keys)
        key_indices, positions = expand_counts(
            np.searchsorted(self._keys, keys, "right") - lower_bounds
        )
        rows = rows[key_indices]
        first_words = last_words[key_indices] - self.length + 1
        last_words = last_words[key_indices]
        candidates = (
            rows,
            first_words - words.firsts[rows],
            words.starts[first_words],
            words.ends[last_words],
            lower_bounds[key_indices] + positions,
        )
        for row, first_word, start, end, pattern_index in zip(
            *(values.tolist() for values in candidates)
        ):
            if (
                b" ".join(words.folded[start:end].split())
                == self._patterns[pattern_index]
            ):
                yield row, first_word, self._patterns[pattern_index]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the indices of words with a zero shift, the only positions where a pattern can end."""
        cursors = np.arange(self.length - 1, words.hashes.size, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, words.hashes.size)
        candidate_ends = [cursors[:0]]
        while cursors.size:
            shifts = self._shift[
                words.block_hashes(cursors, self._block) >> self._spare_bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, words: Words, last_words: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash, avoiding linear scans of large buckets."""
        suffix = words.block_hashes(last_words, self._block)
        prefix = words.block_hashes(last_words - self.length + self._block, self._block)
        return suffix << 32 | prefix >> 32


class PassageFinder:
    """Finds benchmark windows in texts and merges the matches with the results of previous passes."""

    def __init__(self, windows: pa.Table):
        self._items = defaultdict(list)
        for window, item_id in zip(
            windows["window"].to_pylist(), windows["item_id"].to_pylist()
        ):
            self._items[window.encode()].append(item_id)
        by_length = defaultdict(list)
        for pattern in self._items:
            by_length[pattern.count(b" ") + 1].append(pattern)
        # A table's shortest pattern caps its shifts, so build a separate table for each pattern length.
        self._tables = [
            PatternTable(patterns, length) for length, patterns in by_length.items()
        ]

    def __call__(
        self, texts: pa.Array, previous_passages: pa.Array, previous_item_ids: pa.Array
    ) -> tuple:
        words = Words(texts)
        hits = [
            [(span["first_word"], span["n_words"]) for span in row]
            for row in previous_passages.to_pylist()
        ]
        patterns_by_row = defaultdict(set)
        for table in self._tables:
            for row, first_word, pattern in table.occurrences(words):
                hits[row].append((first_word, table.length))
                patterns_by_row[row].add(pattern)

        item_ids = previous_item_ids.to_pylist()
        for row, patterns in patterns_by_row.items():
            item_ids[row] = sorted(
                set(item_ids[row]).union(*map(self._items.get, patterns)) - {None}
            )
        passages = _merge_hits(words, hits)
        return (
            np.diff(words.firsts),
            [sum(span["n_words"] for span in row) for row in passages],
            passages,
            item_ids,
        )


def _merge_hits(words: Words, hits: list[list[tuple[int, int]]]) -> list[list[dict]]:
    """Merge each row's overlapping and adjacent hits into passages with character offsets."""
    merged = []
    for row, spans in enumerate(hits):
        for first_word, length in sorted(spans):
            if merged and merged[-1][0] == row and first_word <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], first_word + length)
            else:
                merged.append([row, first_word, first_word + length])
    rows, first_words, end_words = np.array(merged, np.int64).reshape(-1, 3).T
    byte_offsets = (
        words.bounds[rows],
        words.starts[words.firsts[rows] + first_words],
        words.ends[words.firsts[rows] + end_words - 1],
    )
    row_starts, char_starts, char_ends = byte_to_char_offsets(
        words.data, np.stack(byte_offsets)
    )
    passages = [[] for _ in hits]
    for (row, first_word, end_word), start, end in zip(
        merged, char_starts - row_starts, char_ends - row_starts
    ):
        passages[row].append(
            {
                "first_word": first_word,
                "n_words": end_word - first_word,
                "start": start,
                "end": end,
            }
        )
    return passages
