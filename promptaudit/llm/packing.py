"""Pack documents into training sequences using sum-of-squares bin packing.

Based on Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (JACM 2006). Let N(g) be the number of open sequences with room for exactly g more tokens.
Each piece is placed to minimize the sum of N(g)^2. This keeps gaps of every size available, so
later pieces often fit exactly. Wasted space grows much more slowly than the number of pieces, so
large random shards can be packed independently.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    flatten,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from promptaudit.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from promptaudit.llm.blocks import Columns, take_columns, map_blocks
from promptaudit.llm.corpus import select_keyed_texts, read_corpus_table
from promptaudit.llm.tokens import DocumentEncoder, get_vocabulary_path
from promptaudit.llm.workspace import workspace
from promptaudit.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 50_000

_PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def load_word_encoder() -> DocumentEncoder:
    """Load the encoder for the 49k vocabulary with end-of-word markers from TOKENIZER_DIR."""
    return DocumentEncoder(get_vocabulary_path("word_bpe_49k.json"), by_word=True)


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    shard_pieces: int = PIECES_PER_SHARD,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and pack the pieces into sequences.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`
    and `offset`.

    Each document is encoded as its token ids followed by `eos_token_id`. Only documents longer
    than `capacity` are split, into full-length pieces and a remainder; `start` is the piece's token
    offset in its document. `ids_crc32` is the checksum of the piece's ids as little-endian 32-bit
    integers, and `with_ids` adds the `ids` column. Pieces in a sequence are contiguous from offset 0.

    A null or empty text yields one piece containing only `eos_token_id`. All rows are packed,
    including duplicates and rows with a null id. Each task packs about `shard_pieces` pieces,
    using only their lengths.
    """
    if min(capacity, shard_pieces) < 1:
        raise ValueError("capacity and shard_pieces must be at least 1")
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
        token_ids, doc_lengths = (
            np.insert(token_ids, doc_offsets[1:], eos_token_id).astype("<u4"),
            np.diff(doc_offsets) + 1,
        )
        first_piece_indices = lengths_to_offsets(-(-doc_lengths // capacity))
        row_indices = parent_indices(first_piece_indices)
        piece_indices = np.arange(len(row_indices)) - first_piece_indices[row_indices]
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        piece_offsets = lengths_to_offsets(piece_lengths)
        return take_columns(batch, ["doc_id"], row_indices) | {
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(piece_tokens)
                for piece_tokens in np.split(token_ids, piece_offsets[1:-1])
            ],
            "ids": to_list_array(token_ids, piece_offsets),
        }

    schema = f"{_PIECE_DDL}, ids array<int>" if with_ids else _PIECE_DDL
    texts = select_keyed_texts(documents).drop("digest")
    with workspace(spark, "packing") as save:
        piece_id = monotonically_increasing_id()
        pieces = save(
            map_blocks(texts, tokenize_and_split, schema).withColumn("serial", piece_id)
        )
        n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
        assignments = (
            pieces.select(
                "serial", "length", pmod(xxhash64("serial"), n_shards).alias("shard")
            )
            .repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _pack_shard(shard, capacity),
                "serial bigint, sequence_id bigint, offset bigint",
            )
        )
        return materialize(pieces.join(assignments, "serial").drop("serial"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build `input_ids` and `piece_offsets` per `sequence_id` from pieces packed `with_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("input_ids"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, prefer_open_bins: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to bins in input order, returning each item's bin id and offset in that bin.

    A bin's id is the index of its first item. Ties go to the tightest fit, with a new bin ranked
    last. With `prefer_open_bins`, a new bin is opened only when no open bin has room.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    # Change in the sum of squares from removing or adding a bin with a given gap.
    infeasible_cost = np.iinfo(np.int32).max
    remove_cost = np.append(
        np.full(capacity, infeasible_cost),
        infeasible_cost // 2 if prefer_open_bins else 0,
    )
    add_cost = np.append(0, np.ones(capacity, np.int64))

    def update_gap_count(gap: int, delta: int) -> None:
        if 0 < gap < capacity:
            gap_counts[gap] += delta
            remove_cost[gap] = (
                1 - 2 * gap_counts[gap] if gap_counts[gap] else infeasible_cost
            )
            add_cost[gap] = 1 + 2 * gap_counts[gap]

    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths.tolist()):
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = new_gap + length
        bin_ids[item] = bin_id = item if gap == capacity else bins_by_gap[gap].pop()
        offsets[item] = capacity - gap
        bins_by_gap[new_gap].append(bin_id)
        update_gap_count(gap, -1)
        update_gap_count(new_gap, 1)
    return bin_ids, offsets


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack a shard's pieces longest first, so that short pieces fill the remaining gaps.

    The algorithm opens extra bins to keep gaps available for future pieces, which may not pay off
    before the shard ends. It is therefore run with and without `prefer_open_bins`, and the packing
    with fewer bins is kept.
    """
    shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
    lengths = shard["length"].to_numpy()
    packings = (
        place_by_sum_of_squares(lengths, capacity, prefer_open_bins)
        for prefer_open_bins in (False, True)
    )
    bin_ids, offsets = min(
        packings, key=lambda packing: np.count_nonzero(packing[1] == 0)
    )
    piece_ids = shard["serial"]
    return pa.table(
        {"serial": piece_ids, "sequence_id": piece_ids.take(bin_ids), "offset": offsets}
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_word_encoder()
    )
