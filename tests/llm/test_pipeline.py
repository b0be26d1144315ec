"""Each pipeline stage removes only the test data designed to trigger it.

The insult here is synthetic test data.
"""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from promptaudit.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 12)
PASSAGE = generate_text("passage", 60)
TOXIC = [(n, f"{generate_text(n, 30)} you dimwit") for n in range(100, 110)]
CLEAN = [(n, generate_text(n, 30)) for n in range(40)]
EDGE_CASE_DOCS = [
    (50, None),
    (51, ""),
    (51, ""),
    (None, "no id"),
    (52, "one id"),
    (52, "two texts"),
]
LONG_DOC = (53, generate_text("long", 50_000))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write labels (omitting one toxic document), one benchmark item, and an empty documents table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 0) for n, _ in CLEAN] + [(n, 1) for n, _ in TOXIC[1:]]
    tables = {
        "labels": table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": table(spark, "item_id bigint, text string", [(1, QUESTION)]),
        "documents": documents(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_handles_only_its_cases_and_preserves_schema(spark, data_dir):
    retained = [
        *CLEAN,
        *EDGE_CASE_DOCS,
        LONG_DOC,
        (60, generate_text(60, 100)),
        (70, f"{generate_text(70, 99)}:{PASSAGE}"),
    ]
    duplicates = [CLEAN[0], (61, generate_text(60, 100)), (62, generate_text(60, 90))]
    passage_repeats = [(71, f"{generate_text(71, 99)};{PASSAGE}"), (72, PASSAGE)]
    deduped = [*retained, (71, f"{generate_text(71, 99)};")]
    leak = (80, f"So {QUESTION}?")
    expected = [
        [*retained, *duplicates, *passage_repeats, leak],
        [*retained, *passage_repeats, leak],
        [*deduped, leak],
        deduped,
    ]

    output_columns = ("toxic", "component_id", "removed", "kept_bytes", "n_hit")
    docs_df = documents(spark, TOXIC + expected[0])
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    docs_df = with_conflicting_columns(
        docs_df.withColumn("lang", lit(None).cast("string")), *output_columns
    )
    expected_dtypes = docs_df.dtypes
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows([row[:2] for row in rows], expected_rows)
        assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
        assert_extra_columns_unchanged(rows, *output_columns)

    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "piece = 0"
    )
    assert_same_rows(
        first_pieces_df.select("doc_id"), [(doc_id,) for doc_id, _ in deduped]
    )


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
