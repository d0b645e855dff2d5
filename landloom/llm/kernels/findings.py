"""Candidate secret detection, and the features a random forest uses to separate real secrets from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 60
NEIGHBOUR_WORDS = 6

# Documented access key and token formats.
_KNOWN_FORMATS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{30,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"AIza[\w-]{35}",
    r"[sr]k_live_[A-Za-z0-9]{16,}",
    r"sk-[\w-]{24,}",
    r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
)
_KNOWN_FORMAT = rf"\b({'|'.join(_KNOWN_FORMATS)})"
# Don't start a JWT match after a hyphen, or a long hyphenated run would be rescanned from every hyphen.
_NO_TOKEN_IN_RUN = r"(?!(?<=-)eyJ)"
# Private key lines may be separated by escaped newlines (as in JSON) and preceded by headers (as in encrypted keys).
_BREAK = r"(?:\s|\\{1,4}[rn])+"
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]{0,200}(?=[\r\n\\])"
_PRIVATE_KEY = (
    rf"(-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----(?:{_BREAK}{_KEY_HEADER}){{0,8}}"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]{{16,}})+(?:[\w+/=\s\\]{{0,64}}-----END[A-Z ]+-----)?)"
)
_SECRET_NAME = (
    r"(?i:(?:password|passwd|passphrase|pwd|secret|token|key|credential|auth)\w{0,16}[\"']?[ \t]{0,8}(?:=>|:=|[:=])"
    r"[ \t]{0,8}[\"'`]?(?:bearer |basic )?|bearer )"
)
# Commas and semicolons end a value unless it is quoted.
_VALUE = r"((?<=\")[^\s\"]{6,}(?=\")|(?<=')[^\s']{6,}(?=')|[^\s\"'`,;]{6,})"
_MIXED_ALPHANUMERIC = r"[0-9][A-Za-z]|[A-Za-z][0-9]"
# Matches template variables, environment variables, attribute access and function calls.
_CODE = r"[$%]?[<{(]|\$[A-Z_]+$|[A-Za-z_]+[.(\[][A-Za-z_.()\[\]]*$"

# Maps each candidate kind to its (pattern, prefilter) regexes. Earlier kinds take precedence when matches overlap.
KINDS = {
    "private_key": (_PRIVATE_KEY, "PRIVATE KEY(?: BLOCK)?-----"),
    "known_format": (_NO_TOKEN_IN_RUN + _KNOWN_FORMAT, _KNOWN_FORMAT),
    "url_password": (r"://[^\s:/@]{0,64}:([^\s/@]{4,})@", r"://\S+@"),
    "assignment": (_SECRET_NAME + _VALUE, _SECRET_NAME + r"\S{6}"),
    "opaque_string": (
        rf"(?<![\w+/-])(?=[\w+/-]*?(?:{_MIXED_ALPHANUMERIC}))([\w+/-]{{20,}}={{0,2}})",
        _MIXED_ALPHANUMERIC,
    ),
}

# Keywords in a candidate's context or file path that make it more or less likely to be a secret.
SECRET_WORDS = frozenset(
    "api apikey auth authorization bearer credential key passphrase passwd password pwd secret token".split()
)
IDENTIFIER_WORDS = frozenset(
    "build cache checksum commit digest etag fingerprint guid hash id image integrity md public request revision sha"
    " trace uuid version".split()
)
EXAMPLE_WORDS = frozenset(
    "demo doc docs dummy example examples fake fixture fixtures mock readme sample test tests".split()
)
CONFIG_WORDS = frozenset(
    "conf config credentials deploy env ini prod production properties settings toml yaml yml".split()
)
GENERATED_WORDS = frozenset(
    "changelog dist lock log manifest min sum svg vendor".split()
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    candidate: str
    before: str
    after: str


class Features(NamedTuple):
    length: float
    entropy: float
    digit_share: float
    upper_share: float
    symbol_share: float
    hex_share: float
    class_changes: float
    repeats: float
    ascents: float
    vowel_changes: float
    dictionary_coverage: float
    has_known_format: float
    looks_like_code: float
    is_assigned: float
    path_is_example: float
    path_is_config: float
    path_is_generated: float
    secret_word_distance: float
    identifier_word_distance: float
    example_word_near: float


def find_candidates(texts: pa.Array) -> list[list[Finding]]:
    """Return each text's non-overlapping candidates in order. Prefiltering in Arrow keeps most texts out of Python."""
    masks = [
        pc.match_substring_regex(texts, prefilter).fill_null(False)
        for _, prefilter in KINDS.values()
    ]
    prefilter_hits = np.stack(
        [mask.to_numpy(zero_copy_only=False) for mask in masks], axis=1
    )
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(prefilter_hits.any(axis=1)).tolist():
        text = texts[row].as_py()
        covered = bytearray(len(text))
        for (kind, (pattern, _)), may_match in zip(KINDS.items(), prefilter_hits[row]):
            for match in re.finditer(pattern, text, re.ASCII) if may_match else ():
                start, end = match.span(1)
                if covered.find(1, start, end) < 0:
                    covered[start:end] = b"\1" * (end - start)
                    context = (
                        text[max(0, start - CONTEXT_CHARS) : start],
                        text[end : end + CONTEXT_CHARS],
                    )
                    findings[row].append(Finding(kind, start, end, match[1], *context))
        findings[row].sort(key=lambda finding: finding.start)
    return findings


class FeatureExtractor:
    """Computes classifier features for a candidate, using a dictionary of lowercase words."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._dictionary.add_word(word)
        self._dictionary.make_automaton()

    def __call__(self, candidate: str, before: str, after: str, path: str) -> Features:
        size = len(candidate)
        n_pairs = max(1, len(candidate) - 1)
        lowered = candidate.lower()
        classes = [_character_class(char) for char in candidate]
        letter_pairs = (
            pair for pair in pairwise(lowered) if all(map(str.isalpha, pair))
        )
        covered = {
            i
            for end, length in self._dictionary.iter(lowered)
            for i in range(end - length + 1, end + 1)
        }
        words_before = _split_words(before)[::-1][:NEIGHBOUR_WORDS]
        path_words = _split_words(path)
        return Features(
            length=size,
            entropy=-sum(
                count / size * math.log2(count / size)
                for count in Counter(candidate).values()
            ),
            digit_share=classes.count("digit") / size,
            upper_share=classes.count("upper") / size,
            symbol_share=classes.count("symbol") / size,
            hex_share=sum(char in "0123456789abcdef" for char in lowered) / size,
            class_changes=sum(a != b for a, b in pairwise(classes)) / n_pairs,
            repeats=sum(a == b for a, b in pairwise(lowered)) / n_pairs,
            ascents=sum(ord(b) - ord(a) == 1 for a, b in pairwise(lowered)) / n_pairs,
            vowel_changes=sum((a in "aeiou") != (b in "aeiou") for a, b in letter_pairs)
            / n_pairs,
            dictionary_coverage=len(covered) / size,
            has_known_format=bool(re.match(f"{_KNOWN_FORMAT}|-----BEGIN", candidate)),
            looks_like_code=bool(re.match(_CODE, candidate)),
            is_assigned=bool(re.search(r"[:=>][ \t]*[\"'`]?$", before)),
            path_is_example=not EXAMPLE_WORDS.isdisjoint(path_words),
            path_is_config=not CONFIG_WORDS.isdisjoint(path_words),
            path_is_generated=not GENERATED_WORDS.isdisjoint(path_words),
            secret_word_distance=(
                0
                if re.search(r"://[^\s:/]*:$", before)
                else _keyword_distance(words_before, SECRET_WORDS)
            ),
            identifier_word_distance=_keyword_distance(words_before, IDENTIFIER_WORDS),
            example_word_near=not EXAMPLE_WORDS.isdisjoint(
                words_before + _split_words(after)[:NEIGHBOUR_WORDS]
            ),
        )


def _character_class(char: str) -> str:
    return (
        "digit"
        if char.isdigit()
        else "upper" if char.isupper() else "lower" if char.isalpha() else "symbol"
    )


def _split_words(text: str) -> list[str]:
    """Split prose, snake_case and camelCase text into lowercase words."""
    return [
        word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\dA-Z_]+", text)
    ]


def _keyword_distance(words_by_distance: list[str], keywords: frozenset[str]) -> int:
    return next(
        (i for i, word in enumerate(words_by_distance) if word in keywords),
        NEIGHBOUR_WORDS,
    )
