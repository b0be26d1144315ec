"""Line-level quality filtering: drop lines that fail a rule, then reject texts that lose too much."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from promptaudit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_strings,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from promptaudit.llm.blocks import Columns, apply_arrow_udf
from promptaudit.llm.corpus import string_or_empty, read_corpus_table
from promptaudit.llm.expressions import with_struct_fields
from promptaudit.llm.words import EncodedWords, encode_words

SYMBOLS = "#*$%&|<>"

# Terminal punctuation in several scripts, optionally followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]]*"""

# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Link and button labels, matched against the whole line.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that indicate legal or technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_RESULT_DDL = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, lost_share double, n_punctuation_lines bigint,
    n_navigation_lines bigint, n_boilerplate_lines bigint, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level phrases and thresholds, followed by document-level thresholds.

    Phrases match literally and case-insensitively. Extend the English defaults for other languages.
    """

    menu_entries: Sequence[str] = MENU_ENTRIES
    notice_phrases: Sequence[str] = BOILERPLATE_PHRASES
    min_paragraph_words: int = 20
    max_marks_per_word: float = 0.5
    max_words_per_menu_entry: int = 4
    max_notice_words: int = 30
    max_stutter_share: float = 0.5

    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def with_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text`, the `kept` flag, and the underlying quality metrics.

    A line containing words is removed if it fails any of these rules:
    - punctuation: it has no terminal punctuation and is not a paragraph containing a sentence, or
      it has too many symbols, `!` and `?` per word;
    - navigation: it is a delimited list of short entries, or a known link label;
    - boilerplate: it is a short notice, duplicates an earlier line, or consists mostly of
      consecutively repeated words.

    `n_<rule>_lines` counts the lines that fail each rule. `lost_share` is the removed fraction of
    `word_chars`, the number of code points in words. The base metrics are computed before cleaning:
    `n_words`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words covered by a repeated n-gram).
    `base_failed` flags texts that are too short or too repetitive. A text is `kept` unless it is
    flagged or exceeds `max_lost_share`. Rows are evaluated independently; a null or empty text has
    all counts 0 and is rejected.
    """
    quality_result = apply_arrow_udf(
        partial(_evaluate_quality, rules=rules), _RESULT_DDL, string_or_empty("text")
    )
    return with_struct_fields(documents, quality_result)


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = encode_words(lines)
    has_words = np.diff(words.bounds) > 0
    line_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
    )
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        has_words & pd.Index(parent_indices(offsets) << 32 | line_ids).duplicated()
    )

    failure_masks = {
        "n_punctuation_lines": has_words & _fails_punctuation(lines, words, rules),
        "n_navigation_lines": has_words & _fails_navigation(lines, words, rules),
        "n_boilerplate_lines": is_duplicate | _fails_boilerplate(lines, words, rules),
    }
    is_removed = np.logical_or.reduce(list(failure_masks.values()))
    clean_lines = to_list_array(
        lines.filter(~is_removed),
        lengths_to_offsets(segment_sums(~is_removed, offsets)),
    )

    n_words = np.diff(words.bounds[offsets])
    word_chars = segment_sums(line_chars, offsets)
    n_repeat_words = _count_repeated_words(
        words.ids, words.bounds[offsets], rules.repeat_window_words
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = segment_sums(line_chars * is_removed, offsets) / np.maximum(
        word_chars, 1
    )
    return {
        name: segment_sums(mask, offsets) for name, mask in failure_masks.items()
    } | {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_ascii(texts, SYMBOLS),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    is_match = pc.match_substring_regex(lines, pattern, ignore_case=True)
    return is_match.to_numpy(zero_copy_only=False)


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the phrases literally, or never matches if there are none."""
    literals = (
        "".join(rf"\x{{{ord(char):x}}}" for char in phrase)
        for phrase in phrases
        if phrase
    )
    return "|".join(literals) or r"[^\s\S]"


def _count_ascii(strings: pa.Array, characters: str) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    is_target_byte = np.isin(np.arange(256), list(characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


def _fails_punctuation(
    lines: pa.Array, words: EncodedWords, rules: QualityRules
) -> np.ndarray:
    # Exclude one symbol from the count so that short exclamations and questions pass.
    symbol_counts = _count_ascii(lines, SYMBOLS + "!?") - 1
    word_counts = np.diff(words.bounds)
    is_paragraph = (word_counts >= rules.min_paragraph_words) & _matches(
        lines, rf"{SENTENCE_END}\s"
    )
    is_prose = is_paragraph | _matches(lines, rf"{SENTENCE_END}\s*$")
    return ~is_prose | (symbol_counts > rules.max_marks_per_word * word_counts)


def _fails_navigation(
    lines: pa.Array, words: EncodedWords, rules: QualityRules
) -> np.ndarray:
    separator_counts = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    words_per_entry = (np.diff(words.bounds) - separator_counts) / (
        separator_counts + 1
    )
    is_menu = (separator_counts >= 2) & (
        words_per_entry <= rules.max_words_per_menu_entry
    )
    return is_menu | _matches(
        lines, rf"^\PL*({_build_phrase_pattern(rules.menu_entries)})\PL*$"
    )


def _fails_boilerplate(
    lines: pa.Array, words: EncodedWords, rules: QualityRules
) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    has_phrase = _matches(lines, _build_phrase_pattern(rules.notice_phrases))
    is_notice = has_phrase & (word_counts <= rules.max_notice_words)
    consecutive_repeats = segment_sums(
        ~run_start_mask(words.ids, parent_indices(words.bounds)), words.bounds
    )
    return is_notice | (consecutive_repeats > rules.max_stutter_share * word_counts)


def _count_repeated_words(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text.

    N-grams are grouped by a prefix that grows one word at a time, and singleton groups are pruned
    at each step.
    """
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    group_ids = parent_indices(lengths_to_offsets(ngram_counts))
    for position in range(ngram_size):
        group_ids, _ = pd.factorize(group_ids << 32 | word_ids[starts + position])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    for position in range(ngram_size):
        is_covered[starts + position] = True
    return segment_sums(is_covered, offsets)


def query_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `kept` flag after line filtering, along with its quality metrics."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(documents).drop("text", "clean_text")
