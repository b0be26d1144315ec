"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node is mapped to the lowest-hash node in its neighbourhood. Each new hash shrinks a component by a
constant factor on average. Long chains therefore converge in logarithmically many steps, and a
high-degree node costs only a partial aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.scratch import materialize

# Reusing a hash contracts all of a hub's leaves within two steps; a new hash only halves them.
STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node that an edge (`a`, `b`) links to another node.

    `component` is an arbitrary representative node of the component.
    """
    remaining_edges = _simplify_edges(edges)
    mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        mapping = _find_min_hash_targets(
            remaining_edges, seed=len(mappings) // STEPS_PER_HASH
        )
        remaining_edges = _simplify_edges(
            _remap_nodes(_remap_nodes(remaining_edges, "a", mapping), "b", mapping)
        )
        mappings.append(mapping)
    if not mappings:
        return remaining_edges.select(
            col("a").alias("node"), col("b").alias("component")
        )

    # Compose the mappings in reverse order, so that the largest table is joined only once.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = broadcast_if_small(
            _remap_nodes(mappings.pop(), "target", composed_mapping)
        )
    return composed_mapping.select("node", col("target").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _find_min_hash_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("target")
        )
        for endpoint in ("a", "b")
    ]
    node_col = explode(array("a", "b")).alias("node")
    candidates = edges.select(node_col, least(*ranked_endpoints).alias("best"))
    return broadcast_if_small(
        candidates.groupBy("node").agg(F.min("best")["target"].alias("target"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their targets, leaving unmapped nodes unchanged."""
    joined_df = df.join(
        mapping.select("node", "target").toDF(column, "moved_to"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("moved_to", column)).select(
        *df.columns
    )
