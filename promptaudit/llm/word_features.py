"""Sparse binary text features, with readable names that keep fitted models interpretable.

word      the text contains this word, ignoring case and punctuation
stem*     at least one word starts with this prefix
stem*+    multiple distinct words start with this prefix
#128      the text has at least this many distinct words, so more stems match by chance
"""

from collections.abc import Sequence
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promptaudit.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    parent_indices,
    run_start_mask,
    runs,
)
from promptaudit.llm.words import encode_words

STEM_LETTERS = range(3, 9)
LENGTH_FEATURES = {f"#{2**power}": 2**power for power in range(6, 16)}

_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚¡¿…–—"
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_LOW_32_MASK = (1 << 32) - 1


def extract_features(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the feature names and parallel arrays of text and feature indices, one entry per match.

    If `vocabulary` is given, only those words and stems are matched.
    """
    words, text_indices, word_indices = _distinct_words(texts)
    stems = [
        _append_suffix(pc.utf8_slice_codeunits(words, 0, length), "*")
        for length in STEM_LETTERS
    ]
    terms = pa.concat_arrays([words, *stems])
    names = terms.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    term_indices = pc.index_in(terms, names).fill_null(-1).to_numpy()
    term_indices = term_indices.reshape(1 + len(stems), len(words))
    is_long_enough = (
        pc.utf8_length(words).to_numpy() >= np.array([0, *STEM_LETTERS])[:, None]
    )
    feature_indices = np.where(is_long_enough, term_indices, -1)[:, word_indices]

    pairs = np.sort((text_indices << 32 | feature_indices)[feature_indices >= 0])
    run_starts, run_lengths = runs(pairs)
    pairs = np.concatenate(
        [pairs[run_starts], pairs[run_starts[run_lengths > 1]] + len(names)]
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    long_text_indices, threshold_indices = np.nonzero(
        word_counts[:, None] >= list(LENGTH_FEATURES.values())
    )
    return (
        pa.concat_arrays(
            [names, _append_suffix(names, "+"), pa.array(list(LENGTH_FEATURES))]
        ),
        np.concatenate([pairs >> 32, long_text_indices]),
        np.concatenate([pairs & _LOW_32_MASK, threshold_indices + 2 * len(names)]),
    )


def extract_feature_indices(
    texts: pa.Array, feature_names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features as flattened indices into `feature_names`, with per-text offsets."""
    names, text_indices, feature_indices = extract_features(
        texts, sorted({name.rstrip("+") for name in feature_names})
    )
    output_indices = (
        pc.index_in(names, pa.array(feature_names, pa.string()))
        .fill_null(-1)
        .to_numpy()[feature_indices]
    )
    pairs = np.sort((text_indices << 32 | output_indices)[output_indices >= 0])
    return pairs & _LOW_32_MASK, lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=len(texts))
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary and the distinct (text, word) pairs as parallel index arrays."""
    data, offsets = flatten_strings(texts)
    cleaned_data = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    words = encode_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), cleaned_data
        )
    )
    trimmed = pc.utf8_trim(words.vocabulary.cast(pa.string()), _TYPOGRAPHIC_MARKS)
    normalized = pc.utf8_lower(trimmed).dictionary_encode()
    pairs = np.sort(
        parent_indices(words.bounds) << 32 | normalized.indices.to_numpy()[words.ids]
    )
    pairs = pairs[run_start_mask(pairs)]
    return normalized.dictionary, pairs >> 32, pairs & _LOW_32_MASK


def _append_suffix(strings: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(strings, suffix, "")
