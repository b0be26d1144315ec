"""Word-level language identification, with support for mixed-language texts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from promptaudit.llm.arrays import to_list_array, runs, segment_sums
from promptaudit.llm.blocks import Columns, apply_arrow_udf
from promptaudit.llm.corpus import in_fold, string_or_empty, read_corpus_table
from promptaudit.llm.expressions import let, with_struct_fields
from promptaudit.llm.word_tagger import WordTagger, fit_word_tagger
from promptaudit.operators.lookup import broadcast_if_small

UNDETERMINED = "und"
SAMPLE_FRAGMENTS = 8_000
FRAGMENT_WORDS = 12

# Deliberately overestimated, to err toward oversampling before the limit is applied.
_FRAGMENT_BYTES = 10 * FRAGMENT_WORDS

_SPANS_TYPE = "array<struct<start: int, end: int, lang: string>>"


def train_language_tagger(
    documents: DataFrame, sample_fragments: int = SAMPLE_FRAGMENTS
) -> WordTagger:
    """Fit the tagger on up to `sample_fragments` 12-word fragments of `text`, labelled by `lang`.

    Fragments are sampled from the full texts, roughly balanced across languages, and deduplicated.
    Rows with a null `lang` or no letters are not used for training.
    """
    labelled = documents.select(
        col("lang").cast("string"), string_or_empty("text").alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & (col("text") != ""))
    bytes_by_lang = broadcast_if_small(
        labelled.groupBy("lang").agg(F.sum(octet_length("text")).alias("bytes"))
    )
    target_bytes = _FRAGMENT_BYTES * math.ceil(
        sample_fragments / max(bytes_by_lang.count(), 1)
    )

    # Oversample documents 30x before splitting them, so the fragments come from many documents.
    sample_fraction = target_bytes / col("bytes")
    doc_fraction = least(30 * sample_fraction, lit(1.0))
    sample = (
        labelled.join(bytes_by_lang, "lang")
        .filter(_hash_uniform("text") < doc_fraction)
        .select(
            "lang",
            "bytes",
            explode(let(split("text", r"\s+"), _split_fragments)).alias("part"),
        )
        .filter(
            (_hash_uniform("lang", "part") < sample_fraction / doc_fraction)
            & col("part").rlike(r"\p{L}")
        )
        .select("lang", "part")
        .distinct()
        .orderBy(F.hash("part"), "lang", "part")
        .limit(sample_fragments)
        .collect()
    )
    fragments = pa.array([row.part for row in sample], pa.string())
    return fit_word_tagger(fragments, [row.lang for row in sample])


def _hash_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _split_fragments(words: Column) -> Column:
    """Split words into consecutive fragments, with a character limit for scripts without spaces."""
    starts = sequence(lit(1), size(words), lit(FRAGMENT_WORDS))
    chunk_pattern = lit(f"(?s).{{1,{2 * _FRAGMENT_BYTES}}}")

    def extract_chunks(start: Column) -> Column:
        return regexp_extract_all(
            array_join(F.slice(words, start, FRAGMENT_WORDS), " "), chunk_pattern, 0
        )

    return flatten(transform(starts, extract_chunks))


def with_language(documents: DataFrame, tagger: WordTagger) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, using the full `text` as the only input.

    `lang_pred` is the language with the highest expected fraction of words, with ties broken
    alphabetically, and `score` is that fraction. `lang_spans` lists single-language spans as
    zero-based, half-open word ranges. Texts that are null or have no letters get `und`, a score
    of 0 and no spans, as do all texts if the tagger was not trained on any language.
    """
    if not tagger.languages:
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            array().cast(_SPANS_TYPE).alias("lang_spans"),
        )
        return with_struct_fields(documents, undetermined)
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    schema = f"lang_pred string, score double, lang_spans {_SPANS_TYPE}"
    predictions = apply_arrow_udf(
        lambda texts: _detect_languages(broadcast_tagger.value, texts),
        schema,
        string_or_empty("text"),
    )
    return with_struct_fields(documents, predictions)


def _detect_languages(tagger: WordTagger, texts: pa.Array) -> Columns:
    words = tagger.tag(texts)
    labels = pa.array([*tagger.languages, UNDETERMINED])
    text_indices = np.arange(len(texts) + 1)
    offsets = np.searchsorted(words.text, text_indices)
    word_counts = np.diff(offsets)
    lang_scores = np.stack(
        [segment_sums(probabilities, offsets) for probabilities in words.marginals.T]
    )
    lang_scores /= np.maximum(word_counts, 1)

    word_langs = words.marginals.argmax(axis=1)
    span_starts, span_lengths = runs(words.text, word_langs)
    spans = pa.StructArray.from_arrays(
        [
            words.place[span_starts],
            words.place[span_starts + span_lengths - 1] + 1,
            labels.take(word_langs[span_starts]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": labels.take(
            np.where(word_counts > 0, lang_scores.argmax(axis=0), len(labels) - 1)
        ),
        "score": np.minimum(lang_scores.max(axis=0), 1.0),
        "lang_spans": to_list_array(
            spans, np.searchsorted(words.text[span_starts], text_indices)
        ),
    }


def query_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a tagger trained on a 75% split of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    tagger = train_language_tagger(documents.filter(~held_out))
    tagged = with_language(documents.select("doc_id", "text"), tagger)
    return tagged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
