"""SentencePiece encoding and decoding. Segmentation is a single Viterbi pass over Aho-Corasick matches."""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from landloom.llm.kernels.text import (
    ChunkTokenCache,
    counts_to_offsets,
    split_bytes,
    flatten,
    unpack,
)

# SentencePiece's whitespace marker, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARKER = "\u2581"
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceModel:
    """A SentencePiece vocabulary whose pieces use literal spaces instead of the whitespace marker.

    The automaton scans a text once. At each character, its output links yield every piece that ends there, and each
    piece relaxes the best score for that position. In a unigram model, a piece adds its log probability. In a BPE
    model, scores rank merges, and the correct path is the only one where every adjacent pair of pieces is itself a
    valid BPE tokenization (Berglund and van der Merwe 2023). A BPE piece therefore scores zero if it forms a valid pair
    with the previous piece, and is rejected otherwise.
    """

    pieces: dict[str, tuple[int, float]]
    spellings: list[bytes]
    unknown_id: int
    byte_ids: list[int]
    merges: bool
    adds_space: bool
    normalizer: SentencePieceProcessor | None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten(self._normalized(texts))
        is_chunk_start = np.ones(data.size, bool)
        is_chunk_start[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        encoded = self._memo.encode(
            data, offsets, is_chunk_start, lambda chunk: self._segment(chunk.decode())
        )
        return encoded if self.byte_ids else self._one_id_per_unknown_run(encoded)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Out-of-range ids decode as the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        )
        data, offsets = unpack(self._spelling_table.take(flat_ids))
        texts = split_bytes(
            data,
            offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if not self.adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.normalizer:
            return pa.array(
                [
                    self.normalizer.normalize(text).replace(SPACE_MARKER, " ")
                    for text in texts.to_pylist()
                ]
            )
        prefixed = (
            pc.binary_replace_slice(texts, 0, 0, " ") if self.adds_space else texts
        )
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def _segment(self, chunk: str) -> bytes:
        matches = self._automaton.iter(chunk)
        if not self._alphabet.issuperset(chunk):
            unknown = [
                (end, self._unknown(char))
                for end, char in enumerate(chunk)
                if char not in self._alphabet
            ]
            matches = heapq.merge(matches, unknown, key=itemgetter(0))

        # Both lists are indexed by the position of a path's last character. The sentinel at -1 is the empty path.
        best_scores = [-math.inf] * len(chunk) + [0.0]
        last_pieces = [(0, 0.0, "", b"")] * (len(chunk) + 1)
        can_follow = self._follows
        for end, piece in matches:
            prev_end = end - piece[0]
            score = best_scores[prev_end] + piece[1]
            if score > best_scores[end] and can_follow(
                last_pieces[prev_end][2], piece[2]
            ):
                best_scores[end], last_pieces[end] = score, piece

        path, end = [], len(chunk) - 1
        while end >= 0:
            length, _, _, ids = last_pieces[end]
            path.append(ids)
            end -= length
        return b"".join(path[::-1])

    def _entry(
        self, text: str, score: float, ids: list[int]
    ) -> tuple[int, float, str, bytes]:
        return len(text), 0.0 if self.merges else score, text, array("i", ids).tobytes()

    def _unknown(self, char: str) -> tuple[int, float, str, bytes]:
        ids = (
            [self.byte_ids[byte] for byte in char.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )
        return self._entry(char, self._worst_score - UNKNOWN_PENALTY, ids)

    def _one_id_per_unknown_run(self, encoded: pa.ListArray) -> pa.ListArray:
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        keep_mask = np.ones(ids.size + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, (piece_id, score) in self.pieces.items():
            automaton.add_word(text, self._entry(text, score, [piece_id]))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _follows(self) -> Callable[[str, str], bool]:
        return (
            lru_cache(100_000)(partial(_is_valid_bpe_pair, self.pieces))
            if self.merges
            else lambda left, right: True
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table of byte pairs that no piece or character spans, where text can safely be split into chunks."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for text in self.pieces for pair in pairwise(text.encode())}:
            can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(text for text in self.pieces if len(text) == 1)

    @cached_property
    def _worst_score(self) -> float:
        return min(score for _, score in self.pieces.values())

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    @cached_property
    def _memo(self) -> ChunkTokenCache:
        return ChunkTokenCache()


def _is_valid_bpe_pair(
    pieces: dict[str, tuple[int, float]], left: str, right: str
) -> bool:
    """Return whether BPE on ``left + right`` (highest score first, leftmost on ties) yields the same two pieces."""
    symbols = list(left + right)
    while candidates := [
        (-pieces[a + b][1], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in pieces
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols == ([left, right] if left else [right])
