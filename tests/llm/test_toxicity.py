"""The ordinal regression recovers known parameters and classifies held-out texts accurately.

The insults here are synthetic test data.
"""

import os

import numpy as np
import pytest

from promptaudit.llm.arrays import lengths_to_offsets
from promptaudit.llm.corpus import read_corpus_table
from promptaudit.llm.ordinal import fit_ordinal
from promptaudit.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 1.5, 4.0])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = np.nonzero(features)[1], lengths_to_offsets(features.sum(axis=1))
    model = fit_ordinal(*sparse_features, grades, size=4, lasso=0.0)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert (model.chances(*sparse_features) @ model.grades).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    assert model.regression.grades.tolist() == [0, 1, 2]
    truth_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 as truth"
    )
    rows = (
        with_toxicity(docs_df.join(truth_df, "doc_id"), model)
        .select("truth", "toxic")
        .collect()
    )
    assert np.mean([row.toxic for row in rows if row.truth]) > 0.9
    assert np.mean([row.toxic for row in rows if not row.truth]) < 0.01


def test_handles_explicit_grades_and_edge_case_rows(spark):
    insults = {0: "", 1: "you dimwit", 3: "you dimwit, vile ratbag"}
    grade_labels = list(enumerate([0, 0, 0, 1, 3] * 20))
    texts = [
        (n, f"{generate_text(n, 30)} {insults[grade]}") for n, grade in grade_labels
    ] + [(200, None)]
    edge_case_labels = [(None, 3), (0, None), (4, 0), (200, 0), (999, 3)]
    labels_df = table(
        spark, "doc_id bigint, level int", grade_labels + edge_case_labels
    )
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, 2 * texts), "grade", "draw"),
        with_conflicting_columns(labels_df, "text"),
        grade="level",
    )
    cases = [
        (1, None, 0),
        (2, "", 0),
        (None, "Hello", 0),
        (3, "You «DIMWIT»!", 1),
        (3, "You «DIMWIT»!", 1),
        (4, f"{'hello ' * 200_000} {insults[3]}", 3),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "toxic"
    )
    rows = with_toxicity(docs_df, model).collect()
    assert_same_rows(
        [(row.doc_id, row.grade) for row in rows], [case[::2] for case in cases]
    )
    assert all(abs(row.expected_severity - row.grade) < 0.1 for row in rows)
    retained_rows = drop_toxic(docs_df, model).collect()
    assert {row.doc_id for row in retained_rows} == {1, 2, None}
    assert_extra_columns_unchanged(retained_rows, "toxic")


def test_benign_word_sharing_a_prefix_with_an_insult_is_not_flagged(spark):
    texts = {n: generate_text(n, 30) + " disgusting" * (n % 5 == 0) for n in range(100)}
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in texts]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert [cue for cue in model.cues if cue.startswith("dis")] == ["disgusting"]
    scored_df = with_toxicity(
        documents(spark, {1: "A disguise", 2: "A mask", 3: "Disgusting"}), model
    )
    same_prefix, unrelated, insult = scored_df.orderBy("doc_id").collect()
    assert same_prefix.p_toxic == unrelated.p_toxic < 0.1 and insult.toxic


def test_predicts_non_toxic_without_training_labels(spark):
    model = train_toxicity_model(
        documents(spark, []), table(spark, "doc_id bigint, toxic int", [])
    )
    assert with_toxicity(documents(spark, {1: "a"}), model).collect() == [
        (1, "a", False, 0, 0, 0)
    ]
    assert with_toxicity(documents(spark, []), model).collect() == []
