"""A linear-chain conditional random field (Lafferty et al. 2001) for word-level language identification."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.llm.kernels.text import (
    counts_to_offsets,
    byte_to_char_offsets,
    split_bytes,
    flatten,
    find_runs,
    expand_counts,
)

UNDETERMINED = "und"

FEATURE_BITS = 18
MAX_NGRAM = 3
MAX_AFFIX = 4

EPOCHS = 2
STEPS_PER_EPOCH = 24
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.3


class Words:
    """Words (runs of letters and combining marks), dictionary-encoded as indices into the lowercased ``distinct``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten(texts, after=b" ")
        starts, ends = find_runs(_word_byte_mask(self.data))
        offsets = np.append(np.stack([starts, ends], axis=1), self.data.size)
        encoded = (
            split_bytes(self.data, offsets)
            .take(np.arange(0, 2 * starts.size, 2))
            .dictionary_encode()
        )
        self.distinct = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
        codes = encoded.indices.to_numpy()
        has_letter = pc.match_substring_regex(self.distinct, r"\PM").to_numpy(
            zero_copy_only=False
        )[codes]
        self.codes = codes[has_letter]
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))


class Features:
    """Hashed word features: character n-grams, affixes and lexicon membership. Index zero means no feature."""

    def __init__(self, words: pa.Array, lexicons: Sequence[pa.Array]):
        lengths = pc.utf8_length(words).to_numpy()
        self._owner, positions = expand_counts(lengths)
        self._firsts, remaining_chars = (
            counts_to_offsets(lengths)[:-1],
            lengths[self._owner] - positions,
        )
        code_points = np.pad(_code_points(flatten(words)[0]), (0, MAX_AFFIX))

        self._per_character = []
        self._per_word = [
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            * ((1 << FEATURE_BITS) + lexicon_id)
            for lexicon_id, lexicon in enumerate(lexicons, 1)
        ]
        hashes = np.zeros(positions.size, np.uint32)
        for n in range(1, MAX_AFFIX + 1):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[n - 1 :][: hashes.size]
            ) * np.uint32(0x9E3779B1)
            if n <= MAX_NGRAM:
                self._per_character.append(
                    _feature_indices(hashes, template=0) * (remaining_chars >= n)
                )
            has_affix = lengths >= n
            self._per_word.append(
                _feature_indices(hashes[self._firsts], template=1) * has_affix
            )
            self._per_word.append(
                _feature_indices(
                    hashes[self._firsts + (lengths - n) * has_affix], template=2
                )
                * has_affix
            )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and label."""
        char_scores = sum(
            weights.take(feature_idx, axis=0) for feature_idx in self._per_character
        )
        word_scores = sum(
            weights.take(feature_idx, axis=0) for feature_idx in self._per_word
        )
        return word_scores + np.add.reduceat(char_scores, self._firsts)

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        """Aggregate the (word, label) errors into a (feature, label) gradient."""
        feature_idx = np.concatenate([*self._per_character, *self._per_word])
        word_idx_arrays = [self._owner] * len(self._per_character) + [
            np.arange(len(errors))
        ] * len(self._per_word)
        word_idx = np.concatenate(word_idx_arrays)
        active = feature_idx > 0
        return np.stack(
            [
                np.bincount(feature_idx[active], error[word_idx[active]], num_features)
                for error in errors.T
            ],
            axis=1,
        )


class LanguageTagger:
    """A CRF tagger with word feature weights, transition weights and one lexicon for each of its ``languages``."""

    def __init__(self, languages: Sequence[str], lexicons: Sequence[Sequence[str]]):
        self.languages = list(languages)
        self._lexicons = [pa.array(words, pa.large_string()) for words in lexicons]
        num_labels = max(1, len(languages))
        self._weights = np.zeros(
            ((1 << FEATURE_BITS) + len(lexicons) + 1, num_labels), np.float32
        )
        self.transitions = np.zeros((num_labels, num_labels), np.float32)

    def fit(
        self,
        passages: pa.Array,
        labels: np.ndarray,
        passages_per_sequence: int,
        seed: int,
    ) -> None:
        """Use AdaGrad to maximize the likelihood of code-switched sequences built from monolingual passages."""
        rng = np.random.default_rng(seed)
        accumulators = np.ones_like(self._weights), np.ones_like(self.transitions)
        for _ in range(EPOCHS):
            for batch in filter(
                len, np.array_split(rng.permutation(len(passages)), STEPS_PER_EPOCH)
            ):
                gradients = self._gradients(
                    Words(passages.take(batch)), labels[batch], passages_per_sequence
                )
                # The few transition weights need larger updates, so they use a higher learning rate.
                rates = LEARNING_RATE, 4 * LEARNING_RATE
                for params, gradient, sum_sq, rate in zip(
                    (self._weights, self.transitions), gradients, accumulators, rates
                ):
                    rows = np.unique(np.flatnonzero(gradient) // gradient.shape[1])
                    regularized_gradient = gradient[rows] + WEIGHT_DECAY * params[rows]
                    sum_sq[rows] += regularized_gradient**2
                    params[rows] -= rate * regularized_gradient / np.sqrt(sum_sq[rows])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's most likely language, the expected fraction of words in it, and the language spans."""
        words = Words(texts if self.languages else pa.nulls(len(texts), texts.type))
        potentials = self._potentials(Features(words.distinct, self._lexicons)).take(
            words.codes, axis=0
        )
        marginals, _ = forward_backward(
            potentials, np.exp(self.transitions), words.counts
        )
        has_words = words.counts > 0
        offsets = counts_to_offsets(words.counts)
        fractions = np.zeros((len(texts), marginals.shape[1]))
        fractions[has_words] = (
            np.add.reduceat(marginals, offsets[:-1][has_words], dtype=float)
            / words.counts[has_words, None]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        language = label_names.take(
            np.where(has_words, fractions.argmax(axis=1), len(self.languages))
        )
        return (
            language,
            np.minimum(fractions.max(axis=1), 1),
            _build_language_spans(words, marginals.argmax(axis=1), label_names),
        )

    def _potentials(self, features: Features) -> np.ndarray:
        scores = features.scores(self._weights)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def _gradients(
        self, words: Words, labels: np.ndarray, passages_per_sequence: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the feature and transition gradients as expected minus observed counts."""
        features = Features(words.distinct, self._lexicons)
        targets = np.repeat(labels, words.counts)
        lengths = np.add.reduceat(
            words.counts, np.arange(0, labels.size, passages_per_sequence)
        )
        marginals, transition_gradient = forward_backward(
            self._potentials(features)[words.codes], np.exp(self.transitions), lengths
        )
        marginals[np.arange(targets.size), targets] -= 1
        successor_idx = np.flatnonzero(expand_counts(lengths)[1])
        np.subtract.at(
            transition_gradient, (targets[successor_idx - 1], targets[successor_idx]), 1
        )
        errors = np.stack(
            [
                np.bincount(words.codes, error, len(words.distinct))
                for error in marginals.T
            ],
            axis=1,
        )
        return features.gradient(errors, len(self._weights)), transition_gradient


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for concatenated sequences.

    Words are packed in time-major order, longest sequence first, so each step is vectorized over all active sequences.
    """
    batch_sizes = lengths.size - np.cumsum(np.bincount(lengths))[:-1]
    position, rank = expand_counts(batch_sizes)
    word_idx = (
        counts_to_offsets(lengths)[np.argsort(-lengths, kind="stable")][rank] + position
    )
    offsets = counts_to_offsets(batch_sizes)
    emissions = potentials.take(word_idx, axis=0)
    ones = np.ones_like(transitions)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        previous_start, start, end = offsets[step - 1 : step + 2].tolist()
        return slice(previous_start, previous_start + end - start), slice(start, end)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for previous, current in map(get_step_slices, range(1, batch_sizes.size)):
        unnormalized = forward[previous].dot(transitions) * emissions[current]
        forward[current] = unnormalized / unnormalized.dot(ones)
    for previous, current in map(get_step_slices, reversed(range(1, batch_sizes.size))):
        unnormalized = (backward[current] * emissions[current]).dot(transitions.T)
        backward[previous] = unnormalized / unnormalized.dot(ones)

    successors = slice(np.count_nonzero(lengths), None)
    source_probs = forward.take(
        np.arange(word_idx.size)[successors] - batch_sizes[position[successors] - 1],
        axis=0,
    )
    target_probs = backward[successors] * emissions[successors]
    expected_counts = transitions * source_probs.T.dot(
        target_probs / (source_probs.dot(transitions) * target_probs).dot(ones)
    )

    forward *= backward
    inverse_idx = np.empty_like(word_idx)
    inverse_idx[word_idx] = np.arange(word_idx.size)
    return (forward / forward.dot(ones)).take(inverse_idx, axis=0), expected_counts


def _build_language_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    text_offsets = counts_to_offsets(words.counts)
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, text_offsets)
    offsets = np.searchsorted(boundaries, text_offsets)
    byte_offsets = (
        np.repeat(words.bounds[:-1], np.diff(offsets)),
        words.starts[boundaries[:-1]],
        words.ends[boundaries[1:] - 1],
    )
    text_start, start, end = byte_to_char_offsets(words.data, np.stack(byte_offsets))
    fields = {
        "lang": label_names.take(labels[boundaries[:-1]]),
        "start": start - text_start,
        "end": end - text_start,
    }
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def _feature_indices(hashes: np.ndarray, template: int) -> np.ndarray:
    return 1 + (
        (hashes + np.uint32(template)) * np.uint32(0x85EBCA6B) >> 32 - FEATURE_BITS
    ).astype(np.int64)


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters or combining marks."""
    mask = (data | 0x20) - np.uint8(ord("a")) < 26
    non_ascii = data >= 0x80
    code_points = _code_points(data[non_ascii])
    is_word_char = np.bincount(code_points, minlength=1) > 0
    for code_point in np.flatnonzero(is_word_char).tolist():
        is_word_char[code_point] = unicodedata.category(chr(code_point))[0] in "LM"
    mask[non_ascii] = np.repeat(
        is_word_char[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask
