"""Byte-level context-tree weighting (CTW), implemented as per-level aggregations and joins.

Based on Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties"
(1995). Each byte is decomposed into eight binary decisions. Each decision is identified by its bit
prefix within the byte and has its own context tree over the preceding bytes. A node's weighted
probability is the average of its Krichevsky-Trofimov (KT) probability and the product of its
children's weighted probabilities. A bit is predicted by mixing the estimates from all depths,
weighted by the posterior probability that the context ends at each depth.

An *n-gram* packs `depth` context bytes and the predicted byte into an integer, with the most recent
byte least significant. A *node* uses the same layout, but its low byte is a 1 followed by the bit
prefix, so masking off a node's most significant byte gives its parent.

All joins are hinted as sort-merge joins. Spark estimates table size from the compressed files,
where an n-gram takes a few bytes, and would otherwise build a broadcast table on the driver, where
each n-gram takes hundreds of bytes once exploded into eight decisions.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sequence,
    when,
)

from promptaudit.llm.arrays import lengths_to_offsets, concat_ranges
from promptaudit.llm.workspace import SaveFn

MAX_DEPTH = 6

# Sentinel that pads the start of a text and marks its end. This byte never occurs in UTF-8.
BOUNDARY = 0xFF


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for each byte and end-of-text marker, plus per-text offsets."""
    ngram_size = depth + 1
    padded = np.insert(data, np.repeat(offsets, ngram_size), BOUNDARY)
    ngrams = np.zeros(len(padded) - depth, np.int64)
    for i in range(ngram_size):
        ngrams <<= 8
        ngrams |= padded[i:][: len(ngrams)]
    counts = np.diff(offsets) + 1
    starts = offsets[:-1] + ngram_size * np.arange(len(counts)) + 1
    return ngrams[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def compute_ngram_code_lengths(
    counts: DataFrame, depth: int, save: SaveFn
) -> DataFrame:
    """Return each n-gram (`key`, `seen`) with `bits`, the code length of its predicted byte.

    `counts` should be materialized. The tree is built from the `trained` counts and stays fixed
    during scoring. A node has at most 256 children or n-grams, so no join has a hot key.
    """
    decisions = counts.withColumn(
        "step", explode(sequence(lit(0), lit(7)))
    ).withColumns(
        {
            "node": expr("(key & ~255L) | shiftright(256 | (key & 255), 8 - step)"),
            "bit": expr("shiftright(key, 7 - step) & 1"),
        }
    )
    bit_prob = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
    mixture = _mix_level_probabilities(_compute_node_weights(decisions, depth, save))
    return (
        decisions.join(mixture.hint("merge"), "node")
        .groupBy("key", "seen")
        .agg(F.sum(-log2(bit_prob)).alias("bits"))
    )


def _ancestor(depth: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _compute_node_weights(
    decisions: DataFrame, depth: int, save: SaveFn
) -> list[DataFrame]:
    """Return each level's node counts and posterior `stop` probabilities, root level first."""
    leaves = decisions.groupBy("node").agg(
        F.sum(col("trained") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("trained") * col("bit")).alias("ones"),
    )
    levels = [save(leaves.withColumns({"log_weighted": _log_kt(), "stop": lit(1.0)}))]
    log_own = col("log_own")
    log_split = col("log_split")
    log_sum = greatest(log_own, log_split) + log1p(exp(-F.abs(log_own - log_split)))
    for level in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_ancestor(level).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("log_split"),
            )
            .withColumn("log_own", _log_kt())
            .withColumns(
                {"log_weighted": log_sum - math.log(2), "stop": exp(log_own - log_sum)}
            )
        )
        levels.insert(0, save(parents))
    return levels


def _mix_level_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return `p_zero` and `p_one` for each leaf `node` as a weighted sum over context depths."""
    mixture = None
    for depth, level in enumerate(levels):
        if depth == 0:
            nodes = level.withColumns(
                {"p_zero": lit(0), "p_one": lit(0), "rest": lit(1)}
            )
        else:
            parents = mixture.withColumnRenamed("node", "parent").hint("merge")
            nodes = level.withColumn("parent", _ancestor(depth - 1)).join(
                parents, "parent"
            )
        weight = col("rest") * col("stop") / (col("zeros") + col("ones") + 1)
        mixture = nodes.select(
            "node",
            (col("p_zero") + weight * (col("zeros") + 0.5)).alias("p_zero"),
            (col("p_one") + weight * (col("ones") + 0.5)).alias("p_one"),
            (col("rest") * (1 - col("stop"))).alias("rest"),
        )
    return mixture


def _log_kt() -> Column:
    """Return the Krichevsky-Trofimov log probability for the `zeros` and `ones` counts."""
    zeros, ones = col("zeros"), col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma via Stirling's series at x + 8, where it is accurate to ten digits."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod(x + i for i in range(8))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
