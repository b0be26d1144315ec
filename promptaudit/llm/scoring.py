"""Score texts with language models trained on the corpus itself.

Both models represent a text as its ASCII-lowercased words followed by an end-of-sequence (EOS)
token, so their log probabilities are comparable. A null text or one with no words is just EOS.
Duplicate training rows count once per occurrence; rows with null `is_training` are not trained on.
Results have one row per `doc_id` and `digest`; join them back with `corpus.join_on_doc_key`.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from promptaudit.llm import context_tree
from promptaudit.llm.arrays import to_list_array, flatten_strings
from promptaudit.llm.blocks import block_sized_batches
from promptaudit.llm.corpus import DOC_KEY, in_fold, join_on_doc_key, read_corpus_table
from promptaudit.llm.key_scores import MAX_HOT_KEYS, count_keys, sum_scores_by_document
from promptaudit.llm.words import encode_words, split_word_lists
from promptaudit.llm.workspace import workspace
from promptaudit.sources.scratch import materialize

CONTEXT_BYTES = 4
SMOOTHING = 0.1


def code_lengths(
    documents: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_BYTES,
    head_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Compute each document's `score` (log10 probability) and `bits_per_byte` by context tree weighting.

    Words are joined by single spaces and scored as bytes, with EOS counting as one byte.
    Contexts are up to `depth` bytes long. With no training rows, every byte costs eight bits.
    `head_keys` limits the broadcast size and does not affect the result.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {context_tree.MAX_DEPTH}")

    def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_word_lists(pc.ascii_lower(texts))
        normalized = pc.binary_join(
            to_list_array(words, offsets), pa.scalar(" ", words.type)
        )
        return context_tree.extract_ngrams(*flatten_strings(normalized), depth)

    spark = documents.sparkSession
    with block_sized_batches(spark), workspace(spark, "context-tree") as save:
        counts = save(count_keys(documents, is_training, extract_byte_ngrams))
        model = save(context_tree.compute_ngram_code_lengths(counts, depth, save))
        totals = materialize(
            sum_scores_by_document(
                documents, extract_byte_ngrams, model, ["bits"], head_keys
            )
        )
    return totals.select(
        *DOC_KEY,
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    smoothing: float = SMOOTHING,
    head_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Compute each document's `base_score`, its log10 probability under a baseline unigram model.

    Adds `smoothing` to every count and treats all out-of-vocabulary words as one extra token type.
    Also returns `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (the total
    number of training tokens). Words are identified by 64-bit hashes.
    """

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = encode_words(pc.ascii_lower(texts))
        hashes_with_eos = np.insert(words.hashes().view(np.int64), words.bounds[1:], 0)
        return hashes_with_eos, words.bounds + np.arange(len(words.bounds))

    is_known = col("trained") > 0
    spark = documents.sparkSession
    with block_sized_batches(spark), workspace(spark, "unigrams") as save:
        counts = save(count_keys(documents, is_training, tokenize))
        n_train_tokens, vocab_size = counts.agg(
            zeroifnull(F.sum("trained")), count_if(is_known)
        ).first()
        probability = (col("trained") + smoothing) / (
            n_train_tokens + smoothing * (vocab_size + 1)
        )
        model = counts.withColumns(
            {"base_score": log10(probability), "known": is_known.cast("int")}
        )
        totals = materialize(
            sum_scores_by_document(
                documents, tokenize, model, ["base_score", "known"], head_keys
            )
        )
    return totals.select(
        *DOC_KEY,
        col("n_keys").alias("n_tokens"),
        F.round("known").cast("bigint").alias("n_known"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def query_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    is_training = ~col("held_out")
    scores = unigram_scores(documents, is_training), code_lengths(
        documents, is_training
    )
    return join_on_doc_key(documents, *scores).drop("text")
