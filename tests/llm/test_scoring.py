"""The unigram and context-tree language models match their reference implementations."""

import math
import random
from statistics import median
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from promptaudit.llm.arrays import flatten_strings
from promptaudit.llm.blocks import BLOCK_BYTES
from promptaudit.llm.context_tree import compute_ngram_code_lengths, extract_ngrams
from promptaudit.llm.corpus import join_on_doc_key
from promptaudit.llm.key_scores import count_keys, sum_scores_by_document
from promptaudit.llm.scoring import code_lengths, query_text_scores, unigram_scores
from promptaudit.llm.workspace import workspace
from tests.building import settings
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    read_sample_texts,
    with_conflicting_columns,
)

TRAINING = [(1, "The cat\tsat"), *[(2, " the café sat\n")] * 2, (2, "cat"), (3, None)]
HELD_OUT = [(10, "the cat"), (11, "THE dog É"), (12, ""), (None, "sat"), (None, "\0")]

BROADCAST_SMALL_FILES = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


def with_code_length(df, *args, **kwargs):
    return join_on_doc_key(df, code_lengths(df, *args, **kwargs))


def with_unigram_score(df, *args, **kwargs):
    return join_on_doc_key(df, unigram_scores(df, *args, **kwargs))


def edge_case_documents(spark):
    return with_conflicting_columns(
        documents(spark, TRAINING + HELD_OUT), "score", "n_tokens"
    )


@pytest.mark.parametrize("depth, head_keys", [(0, 1000), (3, 8)])
def test_code_lengths_match_context_tree_weighting(spark, as_if_huge, depth, head_keys):
    score = brute_force.context_tree_scorer([text for _, text in TRAINING], depth)
    rows = with_code_length(
        edge_case_documents(spark), col("doc_id") < 10, depth, head_keys
    ).collect()
    expected = [(*row, score(row[1])) for row in TRAINING + HELD_OUT]
    assert_same_rows([(row.doc_id, row.text, row.score) for row in rows], expected)
    (bits_per_byte,) = (row.bits_per_byte for row in rows if row.doc_id == 10)
    assert bits_per_byte == pytest.approx(-score("the cat") / math.log10(2) / 8)
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize("head_keys", [0, 3])
def test_unigram_scores_are_independent_of_broadcast_key_count(spark, head_keys):
    score = brute_force.unigram_scorer([text for _, text in TRAINING])
    scored_df = with_unigram_score(
        edge_case_documents(spark), col("doc_id") < 10, head_keys=head_keys
    )
    scored_df = scored_df.select(
        "doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(scored_df, [(*row, *score(row[1])) for row in TRAINING + HELD_OUT])


def test_context_tree_is_not_broadcast_despite_small_files(spark, capsys):
    with settings(spark, BROADCAST_SMALL_FILES), workspace(spark, "tree") as save:
        counts_df = save(
            spark.range(1000).selectExpr("id as key", "1L as seen", "0L as trained")
        )
        model_df = compute_ngram_code_lengths(counts_df, 2, save)
        assert [row.bits for row in model_df.collect()] == pytest.approx([8] * 1000)
        model_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rare_keys_are_not_broadcast_despite_small_files(spark, capsys):
    def extract_keys(texts):
        return extract_ngrams(*flatten_strings(texts), 0)

    docs_df = documents(spark, {1: "aaab", 2: "ac"})
    with settings(spark, BROADCAST_SMALL_FILES), workspace(spark, "keys") as save:
        counts_df = save(count_keys(docs_df, lit(True), extract_keys))
        totals_df = sum_scores_by_document(
            docs_df, extract_keys, counts_df, ["trained"], head_keys=1
        )
        assert {row.doc_id: row.trained for row in totals_df.collect()} == {1: 15, 2: 7}
        totals_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("scores", [unigram_scores, code_lengths])
def test_arrow_batches_are_limited_to_about_one_block(spark, scores):
    def validate_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 * BLOCK_BYTES:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id as doc_id", "repeat('word ', 12000) as text"
    )
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {config_key: "64m"}):
        assert (
            scores(
                docs_df.mapInArrow(validate_batch_sizes, docs_df.schema), lit(True)
            ).count()
            == 100
        )
        assert spark.conf.get(config_key) == "64m"


def test_sample_base_scores_are_exact_and_held_out_text_compresses(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    score = brute_force.unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out
    )
    rows = query_text_scores(spark, sample_dir).collect()
    expected = [
        (doc_id, doc_id in held_out, *score(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert median(row.bits_per_byte for row in rows if row.held_out) < 3


def test_code_length_of_long_text_approaches_entropy(spark):
    rng = random.Random(0)
    texts = {n: "".join(rng.choices(["ab", "cd"], k=500_000)) for n in (0, 1)}
    scored_df = with_code_length(documents(spark, texts), col("doc_id") == 0, depth=2)
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx(
        [0.5, 0.5], abs=0.001
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    scored_df = with_code_length(documents(spark, {1: "abc"}), lit(False), depth=1)
    assert scored_df.first().bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    scored_df = with_unigram_score(documents(spark, []), lit(True))
    assert with_code_length(scored_df, lit(True), depth=1).collect() == []
