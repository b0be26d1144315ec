"""Winnowing finds every occurrence of a benchmark window without using Python UDFs."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import size, split

from promptaudit.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    query_benchmark_leaks,
    winnow,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    read_sample_rows,
    read_sample_texts,
    table,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir, capsys):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = []
    for doc_id, (n_words, hits, item_ids) in brute_force.leaks(
        read_sample_texts(sample_dir), items
    ).items():
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, len(hits), len(item_ids), digest, bool(hits)))
    actual_df = query_benchmark_leaks(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(actual_df, expected)
    actual_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("gram_words", [2, 5, 12])
def test_finds_all_matches_with_tied_hashes_and_varied_item_lengths(
    spark, as_if_huge, gram_words
):
    rng = random.Random(0)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    texts = {n: generate_random_text(n) + "rare" * (n % 7 == 0) for n in range(80)}
    items = [(n, generate_random_text(n)) for n in range(4, 25)] + [
        (1, "RARE"),
        (2, "b rare"),
        (3, "a " * 12),
    ]
    expected = [
        (doc_id, len(hits), brute_force.positions_to_spans(hits), item_ids)
        for doc_id, (_, hits, item_ids) in brute_force.leaks(texts, items).items()
        if hits
    ]
    leaks_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), gram_words=gram_words
    )
    assert sorted(leaks_df.drop("digest").collect()) == expected


def test_winnowing_selects_about_two_in_seven_ngrams(spark):
    words_df = documents(spark, {1: generate_text(1, 7000)}).select(
        split("text", " ").alias("words")
    )
    assert (
        1900
        < words_df.select(size(winnow(words_df.words, span=10, gram=5))).first()[0]
        < 2100
    )


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text(1, 10)
    null_id_text = generate_text(2, 10)
    empty_items = [(1, None), (2, "?")]
    items_df = benchmark(
        spark,
        [
            (9, leaked_text),
            (9, leaked_text),
            (10, leaked_text),
            (None, null_id_text),
            *empty_items,
        ],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (4, generate_text(1, 9)),
        (None, "clean"),
    ]
    contaminated = [
        (4, leaked_text),
        (4, leaked_text),
        (None, null_id_text),
        (5, f"{generate_text(3, 100_000)} {leaked_text}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated), "n_hit")
    leaks_df = find_contamination(docs_df, with_conflicting_columns(items_df)).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_same_rows(
        leaks_df, [(4, 10, ["10", "9"]), (None, 10, []), (5, 10, ["10", "9"])]
    )
    retained_rows = drop_contaminated(docs_df, items_df).collect()
    assert_same_rows([row[:2] for row in retained_rows], clean)
    assert_extra_columns_unchanged(retained_rows, "n_hit")


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(documents(spark, {1: "a"}), benchmark(spark, [])).collect()
        == []
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
