"""Sequence packing follows the sum-of-squares heuristic, wastes little capacity, and keeps every token."""

import math
import random
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from promptaudit.llm import packing, tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity, vocabulary="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokens.get_vocabulary_path(vocabulary))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), checksum(piece)


def checksum(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("sparing", [False, True])
def test_each_placement_minimizes_sum_of_squares(sparing):
    def sum_of_squares(bin_loads):
        return sum(
            n * n for load, n in Counter(bin_loads.values()).items() if load < 12
        )

    lengths = random.Random(0).choices(range(1, 13), k=300)
    bin_loads = Counter()
    placements = packing.place_by_sum_of_squares(np.array(lengths), 12, sparing)
    for length, chosen_bin, offset in zip(lengths, *placements):
        candidate_bins = [
            bin_id for bin_id in bin_loads if bin_loads[bin_id] + length <= 12
        ]
        candidate_bins += [] if sparing and candidate_bins else ["new"]
        min_cost = min(
            sum_of_squares(bin_loads + Counter({bin_id: length}))
            for bin_id in candidate_bins
        )
        assert offset == bin_loads[chosen_bin] <= 12 - length
        bin_loads[chosen_bin] += length
        assert sum_of_squares(bin_loads) == min_cost


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    pieces = packing.query_packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(read_sample_texts(sample_dir).items(), 2048)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("remembered", [5, 1000])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    rng = random.Random(0)
    parts = [
        *"aeΣİ1.'s \t\n\x1c\x85\0",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "字",
        "🙂",
    ]
    word_encoder = packing.load_word_encoder()
    document_encoder = tokens.DocumentEncoder(
        tokens.get_vocabulary_path("word_bpe_49k.json")
    )
    for _ in range(5):
        texts = pa.array("".join(rng.choices(parts, k=n)) for n in range(60))
        assert all(
            map(
                np.array_equal,
                word_encoder.encode(texts),
                document_encoder.encode(texts),
            )
        )


def test_edge_case_rows_round_trip_across_shards(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "the same row")] * 40,
        (4, generate_text(1, 20_000)),
    ]
    encoder = tokens.DocumentEncoder(tokens.get_vocabulary_path("byte_bpe_50k.json"))
    docs_df = with_conflicting_columns(documents(spark, rows), "piece", "serial")
    packed_df = packing.pack_documents(
        docs_df, encoder, capacity=64, shard_pieces=200, with_ids=True
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [p[:5] for p in pieces], expected_pieces(rows, 64, "byte_bpe_50k.json")
    )
    assert max(sequence_lengths(pieces)) == 64
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id].input_ids[piece.offset :][: piece.length]
        assert checksum(ids) == piece.ids_crc32


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), packing.load_word_encoder()
        ).collect()
        == []
    )
