"""Substring deduplication removes exactly the same bytes as a brute-force scan of all windows."""

import random
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from promptaudit.llm.repeats import query_repeated_passages, remove_repeated_passages
from promptaudit.llm.suffix_sort import find_anchored_runs, mark_duplicate_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes)


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 11))
def test_radix_sort_marks_duplicate_windows_after_first_occurrence(text, depth):
    windows = brute_force.sliding_windows(text, depth)
    starts = np.arange(len(windows))
    is_duplicate = mark_duplicate_suffixes(
        np.frombuffer(text, np.uint8), starts, 0 * starts, depth
    )
    assert is_duplicate.tolist() == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 10), st.integers(0, 9))
def test_duplicate_windows_share_an_anchor_counted_at_least_twice(
    text, anchor_bytes, extra_bytes
):
    windows = brute_force.sliding_windows(text, anchor_bytes + extra_bytes)
    data = np.frombuffer(text, np.uint8)
    bounds = np.array([0, len(text)])
    runs = find_anchored_runs(data, bounds, anchor_bytes + extra_bytes, anchor_bytes)
    anchors = np.repeat(runs.anchor, runs.windows)
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))
    for window, anchor in zip(windows, anchors):
        assert runs.occurrences[runs.anchor == anchor].sum() >= min(
            windows.count(window), 2
        )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.repeats(texts, 100).items()
    }
    rows = query_repeated_passages(spark, sample_dir).collect()
    assert {row.doc_id: row[2:] for row in rows} == expected
    assert all(row.n_bytes == len(texts[row.doc_id].encode()) for row in rows)


def test_splitting_skewed_buckets_does_not_change_result(spark, as_if_huge):
    rng = random.Random(1)
    texts = {
        n: "".join(rng.choices("abé", k=rng.randrange(400))) for n in range(-20, 40)
    }
    texts |= {
        100 + n: f"{generate_text(n, 2)} a common line {generate_text(-n, 2)}"
        for n in range(1, 40)
    }
    rows = remove_repeated_passages(
        documents(spark, texts), window=13, bucket_windows=5
    ).collect()
    actual = {row.doc_id: (row.removed, row.kept_bytes) for row in rows}
    assert actual == brute_force.repeats(texts, 13)


def test_handles_edge_case_rows(spark):
    shared_prefix = generate_text(1, 20)
    duplicate_text = generate_text(2, 20)
    unique_text = generate_text(3, 20)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "short", "short"),
        (4, "short", "short"),
        (5, duplicate_text, duplicate_text),
        (5, duplicate_text, duplicate_text),
        (5, unique_text, unique_text),
        (6, shared_prefix + "é", shared_prefix + "é"),
        (7, shared_prefix + "ê!", "!"),
        (None, shared_prefix, ""),
        (8, "x" * 1_000_000, "x"),
        (9, generate_text(4, 50_000), generate_text(4, 50_000)),
        (10, f"<{generate_text(4, 50_000)}>", "<>"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "removed"
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert sorted(map(repr, ((row.doc_id, row.text) for row in rows))) == sorted(
        repr(case[::2]) for case in cases
    )
    assert [row.kept_bytes for row in rows if row.doc_id == 7] == [b"\xaa!"]
    assert_extra_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
