"""Partition a set-similarity self-join into tiles of bounded size.

Sets that share a prefix shingle under the first global order form a *candidate group*. Each group
is hashed into blocks, and a tile holds one or two blocks. Tasks apply the filters for all orders
and verify pairs within a tile (see `prefix_filter`), so candidate pairs are never materialized.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from promptaudit.llm import prefix_filter
from promptaudit.llm.arrays import flatten_lists
from promptaudit.llm.blocks import Columns, iter_group_ranges, map_blocks
from promptaudit.llm.workspace import SaveFn
from promptaudit.operators.components import connected_components

# A set uses one slot in a block, plus one per this many shared shingles.
_SHINGLES_PER_SLOT = 10_000


def min_overlap(share: Fraction) -> Column:
    """Return the minimum overlap a set of size `n_shingles` needs to reach similarity `share`."""
    return expr(f"({share.numerator} * n_shingles - 1) div {share.denominator} + 1")


class TiledJoin:
    """Similarity self-join over a materialized table of ranked sets (`node`, `n_shingles`, `shared`)."""

    def __init__(
        self,
        sets: DataFrame,
        share: Fraction,
        n_orders: int,
        tile_sets: int,
        save: SaveFn,
    ):
        self._sets = sets
        self._share = share
        self._orders = n_orders
        self._tile_sets, self._save = tile_sets, save
        members = self._neighbourhoods()
        self._sizes = save(
            members.groupBy("leader")
            .agg(
                count("*").alias("sets"),
                ceil(F.sum("places") / tile_sets).alias("blocks"),
            )
            .filter(col("sets") > 1)
        )
        self._members = members.join(self._sizes, "leader")

    def links(self) -> DataFrame:
        """Return all similar node pairs (`a` < `b`) with their `similarity`."""
        tiles = self._remaining_tiles(
            self._members.withColumn("component", col("node"))
        )
        schema = "a bigint, b bigint, similarity double"
        return self._in_tiles(tiles, prefix_filter.links, schema).distinct()

    def components(self) -> DataFrame:
        """Return each `node`'s connected `component`, skipping most edges in large clusters.

        Comparisons within blocks connect most of a cluster. Only sets still outside their candidate
        group's largest component then need to be compared with every member of the group.
        """
        initial_component = col("node").alias("component")
        tiles = _random_tiles(self._members.select("*", initial_component))
        labels = self._merged(self._sets.select("node", initial_component), tiles)
        is_multi_block = col("blocks") > 1
        if self._sizes.filter(is_multi_block).isEmpty():
            return labels
        multi_block_members = self._save(
            self._members.filter(is_multi_block).join(labels, "node")
        )
        return self._merged(labels, self._remaining_tiles(multi_block_members))

    def _neighbourhoods(self) -> DataFrame:
        """Build candidate groups (`leader`, `node`, `places`) so any two similar sets share a leader.

        A prefix shingle's leader is the smallest node containing it. Near-duplicates share many
        shingles but few leaders, which limits replication. A positional filter drops a posting if
        too few shingles follow it to reach the threshold with even that shingle's smallest set.
        """
        prefix_length = (size("shared") - min_overlap(self._share) + 1).cast("int")
        prefixes = self._sets.withColumns(
            {"n_shared": size("shared"), "prefix": F.slice("shared", 1, prefix_length)}
        )
        postings = prefixes.select(
            "node",
            "n_shingles",
            "n_shared",
            posexplode_outer("prefix").alias("at", "shingle"),
        )
        leaders = self._save(
            postings.groupBy("shingle")
            .agg(
                F.min("node").alias("leader"),
                F.min("n_shingles").alias("smallest"),
                count("*").alias("holders"),
            )
            .filter(col("holders") > 1)
        )
        max_overlap = (col("n_shared") - col("at")).cast("bigint")
        min_union_size = col("n_shingles") + col("smallest") - max_overlap
        n_slots = 1 + floor(col("n_shared") / _SHINGLES_PER_SLOT)
        return self._save(
            postings.join(leaders, "shingle")
            .filter(
                max_overlap * self._share.denominator
                >= min_union_size * self._share.numerator
            )
            .select("leader", "node", n_slots.alias("places"))
            .distinct()
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each set outside its group's largest component with every group member."""
        unmerged_slots = F.sum("places") - F.max("places")
        unmerged_groups = self._save(
            members.groupBy("leader", "component")
            .agg(F.sum("places").alias("places"))
            .groupBy("leader")
            .agg(
                max_by("component", "places").alias("largest"),
                ceil(unmerged_slots / self._tile_sets).alias("stray_blocks"),
            )
            .filter(col("stray_blocks") > 0)
        )
        members = members.join(unmerged_groups, "leader")

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            block_ids = explode(sequence(lit(0), col(replica_col) - 1))
            return df.withColumn(
                salt_col, _assign_block(salt_col, lit(salt_col))
            ).withColumn(replica_col, block_ids)

        unmerged_members = members.filter(col("component") != col("largest"))
        replicated = salt_and_replicate(
            unmerged_members, "stray_blocks", "blocks"
        ).unionByName(salt_and_replicate(members, "blocks", "stray_blocks"))
        return replicated.withColumn(
            "tile", xxhash64("leader", "blocks", "stray_blocks")
        )

    def _merged(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = self._in_tiles(tiles, prefix_filter.merges, "a bigint, b bigint")
        component_mapping = connected_components(edges).toDF("component", "merged")
        merged_component = coalesce("merged", "component").alias("component")
        return self._save(
            labels.join(component_mapping, "component", "left").select(
                "node", merged_component
            )
        )

    def _in_tiles(
        self, tiles: DataFrame, join_fn: Callable[..., set[tuple]], schema: str
    ) -> DataFrame:
        """Apply `join_fn` to each tile's sets, identified by `component`, and return its rows."""
        threshold = self._share
        n_orders = self._orders
        column_names = StructType.fromDDL(schema).names

        def join_tiles(block: pa.RecordBatch) -> Columns:
            shingles, offsets = flatten_lists(block["shared"])
            columns = block["component"].to_pylist(), block["n_shingles"].to_pylist()
            sets = list(
                map(
                    prefix_filter.RankedSet, *columns, np.split(shingles, offsets[1:-1])
                )
            )
            rows = set()
            for tile in iter_group_ranges(block, "tile"):
                rows |= join_fn([sets[row] for row in tile], threshold, n_orders)
            return {
                name: [row[i] for row in rows] for i, name in enumerate(column_names)
            }

        tiled_sets = tiles.select("tile", "node", "component").join(self._sets, "node")
        sorted_sets = tiled_sets.repartition("tile").sortWithinPartitions("tile")
        return map_blocks(sorted_sets, join_tiles, schema, together="tile")


def _assign_block(block_count_col: str, salt: Column) -> Column:
    """Hash each group member into one of `block_count_col` blocks, independently for each `salt`."""
    return pmod(xxhash64("leader", "node", salt), col(block_count_col))


def _random_tiles(members: DataFrame) -> DataFrame:
    """Create one tile per block. Multi-block groups are hashed with two salts to connect the blocks."""
    salts = sequence(lit(1), when(col("blocks") > 1, 2).otherwise(1))
    tile_id = xxhash64("leader", "deal", _assign_block("blocks", col("deal")))
    return members.withColumn("deal", explode(salts)).withColumn("tile", tile_id)
