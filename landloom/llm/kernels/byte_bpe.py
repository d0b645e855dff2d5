"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landloom.llm.kernels.text import ChunkTokenCache, flatten

# The character that represents a space in the byte-level alphabet.
_SPACE = "\u0120"
# UTF-8 lead bytes of all possible whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_ASCII_LETTERS = [byte for byte in range(128) if chr(byte).isalpha()]


class TokenEncoder:
    """Encodes whole texts without adding special tokens, matching the underlying tokenizer's output exactly.

    The byte-level pre-tokenizer always splits before the last whitespace character preceding a visible one, and between
    a letter and punctuation. Texts are pre-split at these boundaries so that each distinct word is tokenized only once.
    Tokenizers with any other splitting rules receive whole texts.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool):
        self._definition = definition
        self._special_tokens_as_text = special_tokens_as_text
        self._memo = ChunkTokenCache()
        config = json.loads(definition)
        self._splits_at_words = _splits_at_words(config)
        # Added tokens are extracted first, which changes how the preceding whitespace is split.
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._opens_word = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        self._is_letter = np.isin(np.arange(256), _ASCII_LETTERS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten(texts)
        is_chunk_start = np.zeros(data.size, bool)
        if self._splits_at_words:
            is_chunk_start[offsets[offsets < data.size]] = True
            space_idx = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            space_idx = space_idx[
                self._opens_word[data[space_idx + 1]] & ~is_chunk_start[space_idx + 1]
            ]
            punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            is_chunk_start[space_idx] = True
            is_chunk_start[space_idx[data[space_idx] == ord("\n")] + 1] = True
            is_chunk_start[
                punctuation_idx[self._is_letter[data[punctuation_idx - 1]]]
            ] = True
        return self._memo.encode(data, offsets, is_chunk_start, self._encode)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, chunk: bytes) -> bytes:
        # The pre-tokenizer never splits a word of ASCII letters, so pass it directly to the model.
        if self._splits_at_words and chunk.removeprefix(b" ").isalpha():
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    chunk.decode().replace(" ", _SPACE)
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [chunk.decode()], add_special_tokens=False
            )[0].ids
        return array("i", ids).tobytes()


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )
