"""Encode text as token ids using the vocabulary files of public tokenizers.

Each file is read once on the driver and then broadcast, so executors need no local copy.
"""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from promptaudit.llm.arrays import flatten_lists
from promptaudit.llm.words import encode_words

REMEMBERED_WORDS = 1_500_000

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunks end before a word, where pre-tokenization splits anyway. A split is only forced elsewhere
# after thousands of characters without such a boundary, since merging them takes quadratic time.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{1,8192}", re.DOTALL)


def get_vocabulary_path(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encode whole texts using a `tokenizers` JSON file, without adding special tokens.

    Set `by_word` only for a tokenizer that drops whitespace and never merges across it. A word's
    ids are then independent of context, so each worker can encode it once and cache the result.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if not self._by_word:
            return flatten_lists(self._encode_each(texts))
        words = encode_words(texts)
        ids, word_offsets = flatten_lists(
            self._look_up(words.vocabulary).take(words.ids)
        )
        return ids, word_offsets[words.bounds]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[start : start + 512] for start in range(0, len(strings), 512)
        )
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return pa.array(ids, self._word_ids.type)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching those seen first (usually the most common)."""
        vocabulary = vocabulary.cast(self._words.type)
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays([self._word_ids, self._encode_each(uncached_words)])
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)


class LosslessEncoder:
    """Byte-level BPE encoder loaded from a rank file. Has no special tokens and round-trips any text."""

    def __init__(self, path: str):
        self._rank_lines = Path(path).read_bytes()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self._rank_lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "lossless",
            pat_str=_BYTE_BPE_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the first unused token id."""
        return self._encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in _CHUNK_PATTERN.findall(text):
            ids += self._encoding.encode_ordinary(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)
