"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
contains the `labels` and `benchmark` tables. All stages but the last preserve the input columns.

Empty input produces empty output at every stage. Extra columns pass through unchanged, regardless
of their names. Null text is treated as empty: it is never filtered out and is packed as a single
end token. The second stage deduplicates repeated rows that contain at least one word.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from promptaudit.llm.corpus import read_corpus_table
from promptaudit.llm.decontamination import drop_contaminated
from promptaudit.llm.expressions import quoted_col
from promptaudit.llm.jaccard import drop_near_duplicates
from promptaudit.llm.packing import pack_documents, load_word_encoder
from promptaudit.llm.repeats import remove_repeated_passages
from promptaudit.llm.toxicity import drop_toxic, train_toxicity_model
from promptaudit.llm.workspace import workspace
from promptaudit.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages (100+ bytes) and drop documents this leaves blank."""
    other_cols = struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", other_cols))
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2048 tokens."""
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each one, and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs)
