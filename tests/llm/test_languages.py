"""The language tagger's inference is exact, and it is accurate on held-out and code-switched text."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from promptaudit.llm import chain
from promptaudit.llm.corpus import in_fold, read_corpus_table
from promptaudit.llm.languages import (
    query_document_languages,
    train_language_tagger,
    with_language,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def held_out(sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    return {
        row["doc_id"]: row
        for row in rows
        if crc32(str(row["doc_id"]).encode()) % 4 == 2
    }


@pytest.mark.parametrize("lane_steps", [2, 64])
def test_forward_backward_matches_brute_force(monkeypatch, lane_steps):
    monkeypatch.setattr(chain, "_LANE_STEPS", lane_steps)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(8, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    start_mask = np.array([1, 0, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=8):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[range(8), labels].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[range(8), labels] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posterior = chain.Posterior(scores, transitions, start_mask)
    assert posterior.marginals == pytest.approx(marginals / marginals[0].sum())
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / marginals[0].sum()
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, held_out):
    rows = query_document_languages(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out.keys()
    assert (
        np.mean([r.lang_pred == held_out[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_predicts_language_per_word_in_code_switched_text(spark, sample_dir, held_out):
    train_df = read_corpus_table(spark, sample_dir, "documents").filter(~in_fold(4, 2))
    tagger = train_language_tagger(train_df, sample_fragments=1000)
    assert (tagger.transitions.argmax(axis=1) == range(len(tagger.languages))).all()

    labeled_words = [
        (word, row["lang"])
        for row in held_out.values()
        for word in row["text"].split()[:7]
    ]
    text = " ".join(word for word, _ in labeled_words)
    spans = with_language(documents(spark, {1: text}), tagger).first().lang_spans
    n_correct = sum(
        labeled_words[i][1] == span.lang
        for span in spans
        for i in range(span.start, span.end)
    )
    assert n_correct > 0.95 * len(labeled_words)


def test_handles_edge_case_rows(spark):
    # Both languages are synthetic.
    examples = [("aa", "lala nana"), ("zz", "жужу зузу" * 99)]
    examples += [(None, "x"), ("qq", None), ("nn", "12")]
    train_df = table(spark, "lang string, text string", 2 * examples)
    tagger = train_language_tagger(with_conflicting_columns(train_df, "bytes", "part"))
    assert tagger.languages == ["aa", "zz"]
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "42 ?! ٣ 🙂", "und"),
        (None, "NANA!", "aa"),
        (4, "зузу", "zz"),
        (4, "зузу", "zz"),
        (5, "lala " * 100_000 + "жужу " * 200_000, "zz"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "score"
    )
    rows = with_language(docs_df, tagger).collect()
    assert_same_rows(
        [(row.doc_id, row.lang_pred) for row in rows], [case[::2] for case in cases]
    )
    scores = [row.score for row in rows if row.doc_id in (1, 5)]
    assert scores == pytest.approx([0, 2 / 3], abs=0.05)
    assert_extra_columns_unchanged(rows)
    assert with_language(documents(spark, []), tagger).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    tagger = train_language_tagger(table(spark, "lang string, text string", []))
    assert with_language(documents(spark, {1: "a"}), tagger).collect() == [
        (1, "a", "und", 0.0, [])
    ]
