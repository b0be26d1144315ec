"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

The join applies prefix filtering under several global orderings, each from rare to common shingles:

1. Prune documents whose prefix contains only unique shingles, since they cannot match any other
   document. For most documents, counting a sample of the shingles is enough to prove this.
2. Deduplicate the remaining shingle sets and rank their shingles by exact frequency.
3. Group sets that share a prefix shingle under the first ordering into tiles of bounded size (see
   `tiles`). Within each tile, verify the candidate pairs that pass the filter under every ordering.

Shingles are compared using hashes of at least 57 bits.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from promptaudit.llm import prefix_filter
from promptaudit.llm.arrays import to_list_array, parent_indices
from promptaudit.llm.blocks import Columns, take_columns, map_blocks, apply_arrow_udf
from promptaudit.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    document_order,
    join_on_doc_key,
    select_keyed_texts,
    read_corpus_table,
)
from promptaudit.llm.expressions import with_struct_fields
from promptaudit.llm.tiles import TiledJoin, min_overlap
from promptaudit.llm.words import compute_shingle_sets
from promptaudit.llm.workspace import SaveFn, workspace
from promptaudit.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3
SETS_PER_TILE = 100

# Number of shingles sampled in step 1, as a multiple of the prefix length.
_PREFIX_PROBE_FACTOR = 1.5


def find_similarity_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns `doc_id`, `digest`, `n_shingles`, `component_id`, `component_size` and `is_first`.
    Two documents are connected if their shingle sets have a Jaccard similarity of at least
    `threshold`. `component_id` is the smallest id in the component, `component_size` is its row
    count, and `is_first` flags all rows of the document that sorts first in it.

    ASCII letters are lowercased, and a text shorter than `shingle_words` forms a single shingle.
    A text that is null or has no words matches nothing, not even a duplicate row. `component_id`
    is null only if all ids in the component are null. `orders` and `tile_sets` do not affect the
    result.
    """
    share = _as_fraction(threshold, shingle_words, orders, tile_sets)
    with workspace(documents.sparkSession, "jaccard") as save:
        singletons, candidates, sets = _shingle_documents(
            documents, shingle_words, share, save
        )
        tiled_join = TiledJoin(
            _rank_shingles(sets, share, save), share, orders, tile_sets, save
        )
        with_components = candidates.join(
            _summarize_components(sets, tiled_join.components(), save), "set_id", "left"
        )
        return materialize(
            with_components.unionByName(singletons, allowMissingColumns=True).select(
                *DOC_KEY,
                "n_shingles",
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("rows", lit(1)).alias("component_size"),
                coalesce(col("first") == document_order(), lit(True)).alias("is_first"),
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the edges underlying `find_similarity_groups` as `doc_a`, `doc_b` and `similarity`.

    `doc_a` sorts before `doc_b`. Among documents with identical shingle sets, the first acts as
    the representative, and the others are paired only with it, at similarity 1. Every edge between
    distinct sets is returned, so unlike the groups, the output grows quadratically with the size
    of a cluster of mutual near-duplicates.
    """
    share = _as_fraction(threshold, shingle_words, orders, tile_sets)
    with workspace(documents.sparkSession, "jaccard") as save:
        _, candidates, sets = _shingle_documents(documents, shingle_words, share, save)
        edges = TiledJoin(
            _rank_shingles(sets, share, save), share, orders, tile_sets, save
        ).links()
        for side in ("a", "b"):
            edges = edges.join(
                sets.select("node", "first").toDF(side, f"doc_{side}"), side
            )
        duplicate_pairs = (
            candidates.select("set_id", document_order().alias("doc_b"))
            .distinct()
            .join(sets.select("set_id", col("first").alias("doc_a")), "set_id")
            .filter(col("doc_a") != col("doc_b"))
        )
        return materialize(
            edges.unionByName(duplicate_pairs, allowMissingColumns=True).select(
                least("doc_a", "doc_b")["doc_id"].alias("doc_a"),
                greatest("doc_a", "doc_b")["doc_id"].alias("doc_b"),
                coalesce("similarity", lit(1.0)).alias("similarity"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one row with the smallest id from each group found by `find_similarity_groups`.

    All columns are preserved. Rows without words belong to no group and are always kept.
    """
    groups = find_similarity_groups(documents, shingle_words, threshold)
    has_duplicates = count_if(col("n_shingles") > 0) > 1
    representatives = materialize(
        groups.filter("is_first")
        .groupBy(*DOC_KEY)
        .agg(has_duplicates.alias("repeated"))
    )
    unique_docs = join_on_doc_key(
        documents, representatives.filter("not repeated"), how="left_semi"
    )
    duplicate_keys = representatives.filter("repeated")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated_docs = join_on_doc_key(
        documents, duplicate_keys, how="left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated_docs)


def _as_fraction(threshold: float, *counts: int) -> Fraction:
    if not 0 < threshold <= 1 or min(counts) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and the other parameters be at least 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _shingle_documents(
    documents: DataFrame, shingle_words: int, share: Fraction, save: SaveFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return known singletons, the remaining candidate rows, and the candidates' distinct sets."""
    texts = select_keyed_texts(documents)
    singletons = save(_find_singletons(texts, shingle_words, share))
    candidates = save(
        _with_shingle_sets(
            join_on_doc_key(texts, singletons, how="left_anti"), shingle_words
        )
    )
    return singletons, candidates, save(_distinct_sets(candidates))


def _find_singletons(
    texts: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    """Find documents with too many unique shingles to reach the similarity threshold `share`.

    Shingles are sampled by hash range, so a sampled shingle is counted in every document that
    contains it. Documents that the sample cannot rule out go on to the join.
    """
    hash_cutoff = int(_PREFIX_PROBE_FACTOR * (1 - share) * (1 << 16))

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        is_sampled = shingles & 0xFFFF < hash_cutoff
        row_indices = parent_indices(offsets)[is_sampled]
        set_sizes = np.diff(offsets)[row_indices]
        return take_columns(batch, DOC_KEY, row_indices) | {
            "n_shingles": set_sizes,
            "shingle": shingles[is_sampled],
        }

    doc_cols = (*DOC_KEY, "n_shingles")
    return (
        map_blocks(
            texts, sample_shingles, f"{DOC_KEY_DDL}, n_shingles bigint, shingle bigint"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"), *(F.max(name).alias(name) for name in doc_cols)
        )
        .filter(col("holders") == 1)
        .groupBy(*doc_cols)
        .count()
        .filter(col("n_shingles") - col("count") < min_overlap(share))
        .select(*doc_cols)
    )


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with `shingles`, `n_shingles` and `set_id`, a hash of the shingle set."""

    def shingle_batch(batch: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(batch, shingle_words)
        set_ids = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        shingle_lists = to_list_array(shingles, offsets)
        return {
            "set_id": set_ids,
            "n_shingles": np.diff(offsets),
            "shingles": shingle_lists,
        }

    schema = "set_id binary, n_shingles bigint, shingles array<bigint>"
    return with_struct_fields(
        texts, apply_arrow_udf(shingle_batch, schema, col("text"))
    ).drop("text")


def _distinct_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets and assign each a `node` id, which is stable only once saved."""
    return (
        documents.filter(col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles")
        .agg(
            first("shingles").alias("shingles"),
            F.min(document_order()).alias("first"),
            count("*").alias("rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _rank_shingles(sets: DataFrame, share: Fraction, save: SaveFn) -> DataFrame:
    """Return candidate sets with their `shared` shingles as rank keys, in the first ordering."""
    exploded = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    frequencies = save(exploded.groupBy("shingle").count().filter(col("count") > 1))
    rank_keys = collect_list(
        prefix_filter.shingle_rank_key(col("shingle"), col("count"))
    )
    return save(
        exploded.join(frequencies, "shingle")
        .groupBy("node", "n_shingles")
        .agg(sort_array(rank_keys).alias("shared"))
        .filter(size("shared") >= min_overlap(share))
    )


def _summarize_components(
    sets: DataFrame, components: DataFrame, save: SaveFn
) -> DataFrame:
    """Map each `set_id` to its component's `first` document and row count (`rows`)."""
    labelled_sets = save(
        sets.join(components, "node", "left").select(
            "set_id", "first", "rows", coalesce("component", "node").alias("component")
        )
    )
    component_stats = labelled_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    return labelled_sets.select("set_id", "component").join(
        save(component_stats), "component"
    )


def query_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and 85% similarity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_similarity_groups(documents, shingle_words=4, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")
