"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission scores come from its character n-grams, its affixes and its entry in a lexicon of each
language's most frequent words. Learned transition scores penalize language switches, and the
forward-backward algorithm combines both into the marginal probability of each label given the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseflow.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedSteps,
    TokenizedTexts,
    lengths_to_offsets,
)

_FEATURE_BITS = 18
_MAX_AFFIX_LENGTH = 4
_LEARNING_RATE = 0.1

# Lower bound on a word's log emission score relative to its best label, to keep products from underflowing.
_MIN_SCORE = -25


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and lowercase texts, keeping only letters and marks and dropping words with no letters."""
    words = TokenizedTexts.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    words = TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.counts
    )
    return words.only(pc.match_substring_regex(words.vocabulary, r"\pL"))


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities for each word and the expected transition counts.

    ``emissions`` has a row of potentials for each word in the sequences with the given ``lengths``.
    ``transitions`` is the matrix of label-to-label transition potentials.
    """
    steps = PackedSteps.of(lengths)
    marginals = emissions.take(steps.forward, axis=0)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    beliefs = marginals.copy()
    for prev_step, step in zip([None, *steps.slices], steps.slices):
        if prev_step:
            beliefs[step] *= beliefs[prev_step][: step.stop - step.start] @ transitions
        beliefs[step] /= beliefs[step] @ ones
    # Backward pass: smooth each forward belief with the evidence from later words.
    transition_counts = np.zeros_like(transitions)
    for step, prev_step in zip(steps.slices[:0:-1], steps.slices[-2::-1]):
        prev_beliefs = beliefs[prev_step][: step.stop - step.start]
        smoothing_ratio = beliefs[step] / (prev_beliefs @ transitions)
        transition_counts += prev_beliefs.T @ smoothing_ratio
        prev_beliefs *= smoothing_ratio @ transitions.T
    marginals[steps.forward] = beliefs
    return marginals, transition_counts * transitions


class _Features(NamedTuple):
    """Character-level and word-level hashed features, as row indices into the weight matrix."""

    of_characters: list[np.ndarray]
    of_words: list[np.ndarray]
    characters: np.ndarray


def _feature_index(state: np.ndarray) -> np.ndarray:
    return (state * GOLDEN_RATIO_64 >> np.uint64(64 - _FEATURE_BITS)).astype(np.intp)


class LanguageModel:
    """A language identification CRF whose parameter count depends only on the number of ``languages``.

    ``lexicon`` maps each word to an integer that encodes the set of languages in which it is common.
    """

    def __init__(self, languages: list[str], lexicon: Mapping[str, int]):
        self.languages = languages
        self._listed = pa.array(list(lexicon), pa.string())
        self._listed_in = np.array([0, *lexicon.values()], np.uint64)
        self._weights = np.zeros((2**_FEATURE_BITS, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return a row of language probabilities for each word. ``words.counts`` gives the sequence lengths."""
        return self._infer(self._features(words.vocabulary), words)[0]

    def fit(self, batches: Iterable[tuple[TokenizedTexts, np.ndarray]]) -> None:
        """Maximize the label log-likelihood, taking one AdaGrad step per batch of sequences."""
        params = self._weights, self.transitions
        accumulators = [np.full_like(param, 1.0) for param in params]
        for words, labels in batches:
            for param, accumulator, gradient in zip(
                params, accumulators, self._gradients(words, labels)
            ):
                accumulator += gradient**2
                param += (
                    (_LEARNING_RATE if param is self._weights else 1.0)
                    * gradient
                    / np.sqrt(accumulator)
                )

    def _features(self, vocabulary: pa.Array) -> _Features:
        # Each word is followed by a space, which marks its end and the start of the next.
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 1
        text = " " + " ".join(vocabulary.to_pylist()) + "  "
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        unigrams = code_points[1:-1]
        bigrams = code_points[:-2] * GOLDEN_RATIO_64 + unigrams
        trigrams = bigrams * GOLDEN_RATIO_64 + np.where(
            unigrams == ord(" "), unigrams, code_points[2:]
        )

        lexicon_ids = pc.index_in(vocabulary, self._listed).fill_null(-1).to_numpy() + 1
        word_features = [
            lexicon_ids.astype(np.uint64) + np.uint64(1 << 32),
            self._listed_in[lexicon_ids] + np.uint64(2 << 32),
        ]
        offsets = lengths_to_offsets(lengths)
        for feature_type, (boundary, direction) in enumerate(
            [(offsets[:-1], 1), (offsets[1:], -1)], start=3
        ):
            affix = np.full(len(lengths), feature_type << 32, np.uint64)
            for affix_length in range(1, _MAX_AFFIX_LENGTH + 1):
                affix = (
                    affix * GOLDEN_RATIO_64
                    + code_points[
                        boundary + direction * np.minimum(affix_length, lengths)
                    ]
                )
                word_features.append(affix)
        return _Features(
            list(map(_feature_index, (unigrams, bigrams, trigrams))),
            list(map(_feature_index, word_features)),
            lengths,
        )

    def _infer(
        self, features: _Features, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        char_scores = sum(
            self._weights.take(indices, axis=0) for indices in features.of_characters
        )
        scores = np.add.reduceat(
            char_scores, lengths_to_offsets(features.characters)[:-1]
        )
        scores += sum(
            self._weights.take(indices, axis=0) for indices in features.of_words
        )
        emissions = np.exp(
            (scores - scores.max(axis=1, keepdims=True)).clip(min=_MIN_SCORE)
        )
        return forward_backward(
            emissions.take(words.codes, axis=0), words.counts, np.exp(self.transitions)
        )

    def _gradients(
        self, words: TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients: observed minus expected feature and transition counts."""
        features = self._features(words.vocabulary)
        expected, expected_transitions = self._infer(features, words)
        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        non_start_indices = np.setdiff1d(
            np.arange(len(labels)), lengths_to_offsets(words.counts), assume_unique=True
        )
        feature_indices = np.concatenate([*features.of_characters, *features.of_words])
        gradient = np.empty_like(self._weights)
        for label, residuals in enumerate((observed - expected).T):
            word_residuals = np.bincount(words.codes, residuals, len(words.vocabulary))
            contributions = [np.repeat(word_residuals, features.characters)] * len(
                features.of_characters
            )
            contributions += [word_residuals] * len(features.of_words)
            gradient[:, label] = np.bincount(
                feature_indices, np.concatenate(contributions), len(gradient)
            )
        return (
            gradient,
            observed[non_start_indices - 1].T @ observed[non_start_indices]
            - expected_transitions,
        )
