"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's features are its prefixes and suffixes, its inner character n-grams, and the languages
whose lexicon contains it. Words are lowercased and stripped of non-letters first.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from promptaudit.llm.arrays import mix64, parent_indices, run_start_mask
from promptaudit.llm.chain import Posterior
from promptaudit.llm.fitting import minimize_proximal_adam
from promptaudit.llm.words import encode_words

MAX_NGRAM_LENGTH = 4
NUM_HASHED_FEATURES = 1 << 16
LEXICON_MIN_COUNT = 3
FRAGMENTS_PER_SEQUENCE = 4
TRAINING_STEPS = 40
L2_PENALTY = 1.0


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


class _VocabularyChars:
    """The letters of a vocabulary's words, with a space before each word and after the last."""

    def __init__(self, vocabulary: pa.Array):
        joined = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False), ""]).lower()
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._points = codepoints[
            _build_letter_mask()[codepoints] | (codepoints == ord(" "))
        ].astype(np.uint64)
        self._edges = np.flatnonzero(self._points == ord(" "))
        self._word = parent_indices(self._edges)
        self.has_letters = np.diff(self._edges) > 1

    def word_hashes(self) -> np.ndarray:
        positions = (np.arange(len(self._word)) - self._edges[self._word]).astype(
            np.uint64
        )
        prefix_sums = np.cumsum(mix64(self._points[:-1] | positions << 32))
        return np.diff(np.append(np.uint64(0), prefix_sums)[self._edges])

    def features(self, lexicons: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, feature) index pairs. An n-gram containing a space is a prefix or suffix."""
        chars_remaining = self._edges[self._word + 1] - np.arange(len(self._word))
        padded = np.pad(self._points, (0, MAX_NGRAM_LENGTH))
        ngram_hashes = np.zeros(len(self._word), np.uint64)
        word_ids, feature_ids = [], []
        for offset in range(MAX_NGRAM_LENGTH):
            ngram_hashes = mix64(ngram_hashes + padded[offset:][: len(ngram_hashes)])
            in_bounds = chars_remaining >= offset
            word_ids.append(self._word[in_bounds])
            feature_ids.append(
                (ngram_hashes[in_bounds] % NUM_HASHED_FEATURES).astype(np.int64)
            )
        hashes = self.word_hashes()
        for language_id, lexicon in enumerate(lexicons):
            word_ids.append(np.flatnonzero(np.isin(hashes, lexicon)))
            feature_ids.append(
                np.full(len(word_ids[-1]), NUM_HASHED_FEATURES + language_id)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def _scatter_add(
    values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
) -> np.ndarray:
    """Sum each row's entries at `source` indices into a row of length `size` at `target` indices."""
    return np.stack([np.bincount(target, row[source], size) for row in values])


class TaggedWords(NamedTuple):
    """The text index, position and language probabilities of each word that contains a letter.

    Positions count all words in the text, including those without letters.
    """

    text: np.ndarray
    place: np.ndarray
    marginals: np.ndarray


@dataclass(frozen=True)
class WordTagger:
    """A fitted CRF. Its size depends only on the number of languages and the training sample."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> TaggedWords:
        words = encode_words(texts)
        vocab_chars = _VocabularyChars(words.vocabulary)
        word_ids, feature_ids = vocab_chars.features(self.lexicons)
        scores = _scatter_add(
            self.weights, feature_ids, word_ids, len(words.vocabulary)
        ).T
        token_indices = np.flatnonzero(vocab_chars.has_letters[words.ids])
        text_ids = parent_indices(words.bounds)[token_indices]
        posterior = Posterior(
            scores[words.ids[token_indices]], self.transitions, run_start_mask(text_ids)
        )
        return TaggedWords(
            text_ids, token_indices - words.bounds[text_ids], posterior.marginals
        )


def fit_word_tagger(fragments: pa.Array, labels: Sequence[str]) -> WordTagger:
    """Fit the CRF by maximising the conditional likelihood of concatenated adjacent fragments.

    Each fragment must be monolingual and contain a letter. In random order, the fragments form
    synthetic code-switched text with a known language label for every word.
    """
    languages, fragment_labels = np.unique(
        np.array(labels, dtype=object), return_inverse=True
    )
    num_languages = len(languages)
    num_features = NUM_HASHED_FEATURES + num_languages
    if not num_languages:
        return WordTagger([], [], np.zeros((0, num_features)), np.zeros((0, 0)))

    words = encode_words(fragments)
    vocab_chars = _VocabularyChars(words.vocabulary)
    has_letters = vocab_chars.has_letters[words.ids]
    token_ids = words.ids[has_letters]
    fragment_ids = parent_indices(words.bounds)[has_letters]
    token_labels = fragment_labels[fragment_ids]
    is_start = run_start_mask(fragment_ids // FRAGMENTS_PER_SEQUENCE)

    hashes = vocab_chars.word_hashes()[token_ids]
    word_counts = (
        np.unique(hashes[token_labels == label], return_counts=True)
        for label in range(num_languages)
    )
    lexicons = [entries[counts >= LEXICON_MIN_COUNT] for entries, counts in word_counts]
    word_ids, feature_ids = vocab_chars.features(lexicons)
    one_hot = np.eye(num_languages)[token_labels]
    observed_transitions = one_hot[:-1][~is_start[1:]].T @ one_hot[~is_start]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = _scatter_add(
            params[:, :num_features], feature_ids, word_ids, len(words.vocabulary)
        ).T
        posterior = Posterior(scores[token_ids], params[:, num_features:], is_start)
        errors = (posterior.marginals - one_hot).T
        word_grad = _scatter_add(
            errors, np.arange(len(token_ids)), token_ids, len(words.vocabulary)
        )
        transition_grad = posterior.expected_transitions() - observed_transitions
        grad = np.hstack(
            [
                _scatter_add(word_grad, word_ids, feature_ids, num_features),
                transition_grad,
            ]
        )
        return grad + L2_PENALTY * params

    fitted = minimize_proximal_adam(
        compute_gradient,
        np.zeros((num_languages, num_features + num_languages)),
        TRAINING_STEPS,
        rate=0.15,
    )
    return WordTagger(
        languages.tolist(), lexicons, fitted[:, :num_features], fitted[:, num_features:]
    )
