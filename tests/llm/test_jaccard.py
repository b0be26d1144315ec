"""The Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from promptaudit.llm import prefix_filter
from promptaudit.llm.jaccard import (
    drop_near_duplicates,
    query_jaccard_groups,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def components(df):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        new_word = rng.choice(["the", "of", generate_text(rng.random(), 1)])
        words[rng.randrange(len(words))] = new_word
    return " ".join(words)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force.jaccard_components(read_sample_texts(sample_dir), 4, 0.85)
    assert components(query_jaccard_groups(spark, sample_dir)) == expected


def test_tiling_preserves_components_of_large_near_threshold_group(spark, as_if_huge):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 40), rng, rng.randint(1, 3))
        for _ in range(90)
    ]
    texts += [" ".join(rng.sample("abcdefghijklmn", 9)) for _ in range(60)]
    chain_words = generate_text(2, 200).split()
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 100, 2)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force.jaccard_components(texts, 1, 0.8)
    assert 5 < len({component for _, component in expected.values()}) < 60
    assert (
        components(find_similarity_groups(documents(spark, texts), 1, 0.8, tile_sets=3))
        == expected
    )


def test_pairs_are_unique_and_duplicates_link_to_first_occurrence(spark):
    sets = random.Random(0).sample(list(map(set, combinations("abcdefghijkl", 9))), 40)
    pairs = combinations(enumerate(sets), 2)
    expected = [
        (a, b, 0.8) for (a, set_a), (b, set_b) in pairs if len(set_a & set_b) == 8
    ]
    texts = list(enumerate(" ".join(words) for words in [*sets, sets[3], sets[3]]))
    actual_df = find_similar_pairs(
        documents(spark, [*texts, *texts[-2:], (50, None)]), 1, tile_sets=4
    )
    assert len(expected) > 50
    assert_same_rows(actual_df, [*expected, (3, 40, 1.0), (3, 41, 1.0)])


def test_more_orderings_prune_candidates_without_losing_similar_pairs():
    rng, threshold = random.Random(0), Fraction(7, 10)
    sets = [
        prefix_filter.RankedSet(n, 20, np.array(sorted(rng.sample(range(1, 31), 20))))
        for n in range(60)
    ]
    single_order, multi_order = (
        list(prefix_filter.iter_candidate_masks(sets, threshold, n_orders))
        for n_orders in (1, 9)
    )
    tighter_masks = list(prefix_filter.iter_candidate_masks(sets, Fraction(9, 10), 3))
    looser_masks = list(prefix_filter.iter_candidate_masks(sets, Fraction(9, 10), 1))
    assert sum(map(int.bit_count, tighter_masks)) < sum(
        map(int.bit_count, looser_masks)
    )
    members = [set(ranked_set.shared) for ranked_set in sets]
    similar_pairs = [
        (a, b) for a in range(60) for b in range(a) if len(members[a] & members[b]) > 16
    ]
    assert similar_pairs and all(
        single_order[a] & multi_order[a] & 1 << b for a, b in similar_pairs
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(1, 23).split()
    cases = [
        (1, None, 0, 1, 1),
        (2, " \n", 0, 2, 1),
        (2, " \n", 0, 2, 1),
        (3, "Two\tWORDS", 1, 3, 3),
        (4, "two words", 1, 3, 3),
        (None, "two words", 1, 3, 3),
        (5, "É", 1, 5, 1),
        (6, "é", 1, 6, 2),
        (6, "é", 1, 6, 2),
        (6, "another text", 1, 6, 1),
        (7, " ".join(words), 20, 7, 2),
        (8, " ".join(words[:20]), 17, 7, 2),
        (9, " ".join(words[4:]), 16, 9, 1),
        (10, generate_text(2, 60_003), 60_000, 10, 2),
        (11, generate_text(2, 55_003), 55_000, 10, 2),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_shingles"
    )
    groups_df = find_similarity_groups(docs_df, 4, 0.85).drop("digest", "is_first")
    assert_same_rows(groups_df, [(doc_id, *result) for doc_id, _, *result in cases])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_groups(documents(spark, []), threshold=0)
