"""Count corpus keys, such as words or byte contexts, and sum their scores per document.

The key table grows with the corpus, so only a bounded part of it is collected to the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when

from promptaudit.llm.arrays import segment_sums
from promptaudit.llm.blocks import Columns, take_columns, map_blocks
from promptaudit.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    select_keyed_texts,
    string_or_empty,
)

MAX_HOT_KEYS = 1 << 20

# Maps a batch of texts to a flat array of 64-bit keys and the offsets delimiting each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(
    documents: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count occurrences of each `key` in all rows (`seen`) and in training rows (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        keys, offsets = extract_keys(batch["text"])
        training_mask = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        encoded = pa.array(keys).dictionary_encode()
        key_ids = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        return {
            "key": encoded.dictionary,
            "seen": np.bincount(key_ids, minlength=n_distinct),
            "trained": np.bincount(key_ids[training_mask], minlength=n_distinct),
        }

    texts = documents.select(
        string_or_empty("text").alias("text"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    return (
        map_blocks(texts, count_batch, "key bigint, seen bigint, trained bigint")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def sum_scores_by_document(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    score_table: DataFrame,
    score_cols: Sequence[str],
    head_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Return each document's `DOC_KEY`, `n_keys`, and the sum of each score column over its keys.

    `score_table` must be materialized and contain `key`, `seen` and `score_cols` for every key in
    the documents. Up to `head_keys` of the most frequent keys are broadcast. The rest are joined;
    because they are rare, they add few rows and do not skew the join.
    """
    min_hot_count = _hot_key_threshold(score_table, head_keys)
    hot_table = (
        score_table.filter(col("seen") >= min_hot_count)
        .select("key", *score_cols)
        .toArrow()
    )
    # Keys missing from the broadcast lookup get index -1, which selects the appended zero.
    hot_scores = {
        name: np.append(hot_table[name].to_numpy(), 0.0) for name in score_cols
    }
    hot_index = pd.Index(hot_table["key"].to_numpy())
    broadcast_lookup = score_table.sparkSession.sparkContext.broadcast(
        (hot_index, hot_scores)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        index, scores = broadcast_lookup.value
        keys, offsets = extract_keys(batch["text"])
        lookup_indices = index.get_indexer(keys)
        rare_indices = np.flatnonzero(lookup_indices < 0)
        totals = {
            name: segment_sums(scores[name][lookup_indices], offsets)
            for name in score_cols
        }
        totals |= {"n_keys": np.diff(offsets), "copies": np.ones(len(batch), np.int64)}
        row_indices = np.concatenate(
            [np.arange(len(batch)), np.searchsorted(offsets, rare_indices, "right") - 1]
        )
        return (
            take_columns(batch, DOC_KEY, row_indices)
            | {
                name: np.pad(total, (0, len(rare_indices)))
                for name, total in totals.items()
            }
            # Per-document subtotal rows need no lookup; derive their join key from the digest to avoid skew.
            | {
                "key": np.concatenate(
                    [
                        batch["digest"].to_numpy() + row_indices[: len(batch)],
                        keys[rare_indices],
                    ]
                )
            }
        )

    score_schema = ", ".join(f"{name} double" for name in score_cols)
    partial_scores = map_blocks(
        select_keyed_texts(documents),
        score_batch,
        f"{DOC_KEY_DDL}, key bigint, n_keys bigint, copies bigint, {score_schema}",
    )
    rare_scores = score_table.filter(col("seen") < min_hot_count).select(
        "key", struct(*score_cols).alias("rare")
    )

    def aggregate_score(name: str) -> Column:
        contribution = when(col("copies") == 0, col("rare")[name]).otherwise(col(name))
        return (F.sum(contribution) / F.sum("copies")).alias(name)

    n_keys = F.max("n_keys").alias("n_keys")
    # Force a sort-merge join: Spark estimates size from compressed files and could broadcast a large table.
    joined = partial_scores.join(rare_scores.hint("merge"), "key", "left")
    return joined.groupBy(*DOC_KEY).agg(n_keys, *map(aggregate_score, score_cols))


def _hot_key_threshold(score_table: DataFrame, head_keys: int) -> int:
    """Return the smallest power-of-two threshold on `seen` that selects at most `head_keys` keys."""
    histogram = (
        score_table.groupBy(length(F.bin("seen")).alias("bits")).count().collect()
    )
    cumulative_keys = 0
    for bits, n_keys in sorted(histogram, reverse=True):
        cumulative_keys += n_keys
        if cumulative_keys > head_keys:
            return 1 << bits
    return 1
