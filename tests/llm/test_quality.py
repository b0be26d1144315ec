"""Line filters remove the expected lines, and the base metrics match a brute-force count."""

import random

from promptaudit.llm.quality import QualityRules, query_quality_verdicts, with_quality
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    read_sample_rows,
    read_sample_texts,
    with_conflicting_columns,
)


def test_sample_metrics_are_exact_and_verdicts_match_labels(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = {
        row.doc_id: row for row in query_quality_verdicts(spark, sample_dir).collect()
    }
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        n_words, *_, n_repeats = metrics = brute_force.compute_text_metrics(
            texts[doc_id]
        )
        assert row[1:7] == (*metrics, n_words < 20 or 100 * n_repeats > 30 * n_words)
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (rows[row["doc_id"]], row["quality"])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    matches = [row.kept == label for row, label in labeled_rows if not row.base_failed]
    assert sum(matches) > 0.99 * len(matches)


def test_metrics_are_exact_on_repetitive_text_with_unusual_whitespace(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "b\t",
        "\n",
        "\r\n",
        "é\N{NO-BREAK SPACE}# ",
        "\x0b",
        "\x1c",
    ]
    texts = {n: "".join(rng.choices(parts, k=n)) for n in range(300)}
    rows = with_quality(documents(spark, texts)).collect()
    assert [row[2:7] for row in rows] == [
        brute_force.compute_text_metrics(row.text) for row in rows
    ]


def test_each_rule_removes_bad_lines_and_preserves_prose(spark):
    good_lines = [
        f"{generate_text(1, 60)}.",
        "",
        "“Really?”",
        f"{generate_text(2, 20)}. Then it breaks off",
    ]
    bad_lines_by_rule = {
        "punctuation": [
            "no stop at the end",
            "BUY!! NOW!! CHEAP!!",
            "win$$$ big### cash%%%.",
        ],
        "navigation": ["News | World news | Sport | Local weather.", "Read more..."],
        "boilerplate": ["All rights reserved.", good_lines[2], "ha ha ha ha ha ha."],
    }
    texts = {
        n: "\n".join([*good_lines, *lines])
        for n, lines in enumerate(bad_lines_by_rule.values())
    }
    for row, (rule, lines) in zip(
        with_quality(documents(spark, texts)).collect(), bad_lines_by_rule.items()
    ):
        assert row.clean_text == "\n".join(good_lines)
        assert row.kept and row[f"n_{rule}_lines"] == len(lines)


def test_phrases_are_configurable_and_matched_literally(spark):
    lines = [
        "Read more...",
        "ZURÜCK.",
        "Alle Rechte (c) vorbehalten.",
        "Alle Rechte c bleiben.",
    ]
    docs_df = documents(spark, {1: "\n".join(lines)})
    german_rules = QualityRules(menu_entries=["zurück"], notice_phrases=["rechte (c)"])
    assert with_quality(docs_df, german_rules).first().clean_text.splitlines() == [
        lines[0],
        lines[3],
    ]
    empty_rules = QualityRules(menu_entries=[], notice_phrases=[""])
    assert with_quality(docs_df, empty_rules).first().clean_text.splitlines() == lines


def test_handles_edge_case_rows_and_removal_ratio_boundary(spark):
    half_removed_text = f"{generate_text(1, 15)}.\n{generate_text(2, 15)}x"
    cases = [
        (1, None, True, False),
        (2, "", True, False),
        (3, f"{generate_text(1, 19)}.", True, False),
        (None, f"{generate_text(1, 20)}.", False, True),
        (4, half_removed_text, False, True),
        (4, half_removed_text, False, True),
        (5, half_removed_text + "x", False, False),
        (6, f"{generate_text(3, 200_000)}.", False, True),
        (7, f"{generate_text(3, 100_000)} " * 2, True, False),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "KEPT"
    )
    rows = with_quality(docs_df).collect()
    expected = [(doc_id, *verdicts) for doc_id, _, *verdicts in cases]
    assert_same_rows(
        [(row.doc_id, row.base_failed, row.kept) for row in rows], expected
    )
    assert_extra_columns_unchanged(rows)
    assert with_quality(documents(spark, [])).collect() == []
