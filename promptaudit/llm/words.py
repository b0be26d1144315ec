"""Word tokenization and shingling for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from promptaudit.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` consists of `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash for each word of each text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]


def split_word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace (space and codes 9 to 13); return all words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = segment_sums(
        is_word, lengths_to_offsets(token_lists.value_lengths().to_numpy())
    )
    return words.filter(is_word), lengths_to_offsets(counts)


def encode_words(texts: pa.Array) -> EncodedWords:
    words, offsets = split_word_lists(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted signed 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased first. A text with fewer than `shingle_size` words yields a single
    shingle of all its words, and a text without words yields none.
    """
    words = encode_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)

    # Zero-pad each text so that a short text's shingle cannot extend into the next text.
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.ids) + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()
    shingle_starts = concat_ranges(starts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_size):
        shingles = mix64(shingles + padded_hashes[position:][shingle_starts])

    shingles = shingles.view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, parent_indices(offsets))
    return shingles[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )
