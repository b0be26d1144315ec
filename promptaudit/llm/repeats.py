"""Deduplicate repeated passages across a corpus using a depth-limited suffix radix sort.

A *window* is the first `window` bytes of a suffix. Suffixes are sorted to that depth, most
significant digit first, and the groups that remain tied are exactly the duplicate windows.

The leading digit is the window's anchor (see `suffix_sort`), and that pass is a Spark shuffle.
Adjacent windows usually share an anchor, so they are shuffled together as one short run of text:

1. Count anchors without shuffling the text. A window whose anchor occurs once is unique.
2. Deduplicate the remaining runs and bucket them by anchor. Oversized buckets are split using
   a longer anchor, and finally the whole window.
3. Sort each bucket's suffixes by their bytes within a task. Hashes only determine partitioning,
   so a hash collision never causes a false match.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
)

from promptaudit.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    parent_indices,
    concat_ranges,
    runs,
)
from promptaudit.llm.blocks import Columns, take_columns, map_blocks, apply_arrow_udf
from promptaudit.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    document_order,
    join_on_doc_key,
    select_keyed_texts,
    read_corpus_table,
)
from promptaudit.llm.expressions import (
    let,
    merge_ranges,
    unique_column_name,
    with_struct_fields,
)
from promptaudit.llm.suffix_sort import find_anchored_runs, mark_duplicate_suffixes
from promptaudit.llm.workspace import SaveFn, workspace
from promptaudit.operators.frames import union_all
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.scratch import materialize

WINDOW_BYTES = 100
WINDOWS_PER_BUCKET = 1 << 16

# Anchor length as a fraction of the window size, for each successive bucketing pass.
ANCHOR_SHARES = (0.4, 0.8, 1.0)

# These steps allocate several 64-bit values per input byte, which should fit in the CPU cache.
_BLOCK_BYTES = 1 << 17
_WINDOWS_PER_PIECE = 1 << 17

_RANGE_DDL = f"{DOC_KEY_DDL}, start int, end int"
_RESULT_DDL = (
    "text string, kept_bytes binary, removed array<struct<start: int, end: int>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_windows: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Remove from each `text` all UTF-8 bytes covered by a duplicate of an earlier window.

    Windows are ordered by `doc_id`, then by offset. They are compared on the original input, may
    overlap, and never span documents. Adds `removed` (the maximal removed byte ranges) and
    `kept_bytes` (all remaining bytes). `text` is replaced with the remaining bytes, dropping any
    partial characters left at the boundaries of a removed range.

    Null texts and texts shorter than a window are unchanged. Duplicate rows are not deduplicated
    against each other; different texts with the same id are ordered by hash.
    `bucket_windows` limits per-task memory use and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    texts = select_keyed_texts(documents)
    with workspace(documents.sparkSession, "repeats") as save:
        unique_ranges = save(
            _collect_first_occurrences(_find_unique_anchor_ranges(texts, window))
        )
        chunks = _pieces(
            join_on_doc_key(texts, unique_ranges),
            col("fresh.start"),
            col("fresh.end"),
            window,
        )
        buckets = _assign_runs_to_buckets(chunks, window, bucket_windows, save)
        ranges = unique_ranges.select(*DOC_KEY, inline("fresh")).unionByName(
            _find_first_occurrences(buckets, window)
        )
        first_occurrences = materialize(_collect_first_occurrences(ranges))

    ranges_col = unique_column_name(documents, "fresh")
    joined = join_on_doc_key(
        documents, first_occurrences.withColumnRenamed("fresh", ranges_col)
    )
    encoded = col("text").cast("string").cast("binary")
    deduplicated = apply_arrow_udf(
        partial(_remove_repeated_bytes, window=window),
        _RESULT_DDL,
        encoded,
        col(ranges_col),
    )
    return with_struct_fields(joined, deduplicated).drop(ranges_col)


def _collect_first_occurrences(ranges: DataFrame) -> DataFrame:
    """Merge each document's first-occurrence window ranges into the array column `fresh`."""
    merged = merge_ranges(collect_list("start"), collect_list("end"))
    return ranges.groupBy(*DOC_KEY).agg(merged.alias("fresh"))


def _extract_runs(block: pa.RecordBatch, window: int, share: float) -> Columns:
    """Split text chunks into runs, each with its window range relative to the document."""
    data, offsets = flatten_strings(block["bytes"])
    window_runs = find_anchored_runs(data, offsets, window, math.ceil(share * window))
    start = (
        block["start"].to_numpy()[window_runs.text]
        + window_runs.position
        - offsets[window_runs.text]
    )
    ranges = {"start": start, "end": start + window_runs.windows}
    return (
        take_columns(block, DOC_KEY, window_runs.text) | window_runs._asdict() | ranges
    )


def _distinct_runs(block: pa.RecordBatch, window: int, share: float) -> Columns:
    """Extract runs with their `bytes`, keeping only the first occurrence of each in the block."""
    block = block.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    run_batch = pa.record_batch(_extract_runs(block, window, share))
    data = flatten_strings(block["bytes"])[0].tobytes()
    first_row_by_bytes = {}
    spans = zip(
        run_batch["position"].to_numpy().tolist(),
        run_batch["windows"].to_numpy().tolist(),
    )
    for row, (position, n_windows) in enumerate(spans):
        first_row_by_bytes.setdefault(
            data[position : position + n_windows + window - 1], row
        )
    rows = np.fromiter(first_row_by_bytes.values(), np.int64)
    return take_columns(run_batch, run_batch.column_names, rows) | {
        "bytes": list(first_row_by_bytes)
    }


def _find_unique_anchor_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the window ranges whose anchor occurs exactly once in the corpus.

    A unique anchor has a single row, so an aggregation suffices and avoids joining on hot keys.
    """
    chunks = _pieces(texts, array(), array(), window)
    extract_runs = partial(_extract_runs, window=window, share=ANCHOR_SHARES[0])
    range_aggs = [F.max(name).alias(name) for name in (*DOC_KEY, "start", "end")]
    return (
        map_blocks(
            chunks,
            extract_runs,
            f"{_RANGE_DDL}, anchor bigint, occurrences int",
            _BLOCK_BYTES,
        )
        .groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), *range_aggs)
        .filter(col("occurrences") == 1)
    )


def _pieces(texts: DataFrame, starts: Column, ends: Column, window: int) -> DataFrame:
    """Return size-limited chunks (`start`, `bytes`) covering all windows outside the given ranges."""
    n_windows = octet_length("text") - window + 1
    gaps = merge_ranges(
        array_append(coalesce(ends, array()).cast("array<int>"), 0),
        array_append(coalesce(starts, array()).cast("array<int>"), n_windows),
    )

    def split_gap(encoded: Column, gap: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            size = least(gap.end - start, lit(_WINDOWS_PER_PIECE)) + window - 1
            text = substring(encoded, start + 1, size)
            return struct(start.alias("start"), text.alias("bytes"))

        return transform(
            sequence(gap.start, gap.end - 1, lit(_WINDOWS_PER_PIECE)), build_chunk
        )

    def split_all_gaps(encoded: Column) -> Column:
        return flatten(transform(gaps, lambda gap: split_gap(encoded, gap)))

    encoded = col("text").cast("binary")
    return texts.filter(n_windows > 0).select(
        *DOC_KEY, inline(let(encoded, split_all_gaps))
    )


def _assign_runs_to_buckets(
    chunks: DataFrame, window: int, bucket_windows: int, save: SaveFn
) -> DataFrame:
    """Bucket the first occurrence of each distinct run by `anchor`, splitting oversized buckets."""
    bucketed_dfs = []
    for share in ANCHOR_SHARES:
        extract_runs = partial(_distinct_runs, window=window, share=share)
        chunks = chunks.select(*DOC_KEY, "start", "bytes")
        distinct_runs = save(
            map_blocks(
                chunks,
                extract_runs,
                f"{_RANGE_DDL}, anchor bigint, bytes binary",
                _BLOCK_BYTES,
            )
            .groupBy("anchor", "bytes")
            .agg(F.min(document_order("start", "end")).alias("first"))
            .select("anchor", "bytes", "first.*")
        )
        if share == 1:
            break
        bucket_sizes = distinct_runs.groupBy("anchor").agg(
            F.sum(col("end") - col("start")).alias("size")
        )
        hot_anchors = broadcast_if_small(
            bucket_sizes.filter(col("size") > bucket_windows)
        )
        if hot_anchors.isEmpty():
            break
        bucketed_dfs.append(distinct_runs.join(hot_anchors, "anchor", "left_anti"))
        chunks = distinct_runs.join(hot_anchors, "anchor", "left_semi")
    return union_all([*bucketed_dfs, distinct_runs])


def _find_first_occurrences(buckets: DataFrame, window: int) -> DataFrame:
    """Return the ranges covering the first occurrence of each distinct window."""

    def deduplicate_windows(block: pa.RecordBatch) -> Columns:
        data, offsets = flatten_strings(block["bytes"])
        window_counts = np.diff(offsets) - window + 1
        rows = parent_indices(lengths_to_offsets(window_counts))
        suffixes = concat_ranges(offsets[:-1], window_counts)
        is_duplicate = mark_duplicate_suffixes(
            data, suffixes, block["anchor"].to_numpy()[rows], window
        )
        run_starts, run_lengths = runs(is_duplicate, rows)
        run_starts, run_lengths = (
            run_starts[~is_duplicate[run_starts]],
            run_lengths[~is_duplicate[run_starts]],
        )
        start = (
            block["start"].to_numpy()[rows[run_starts]]
            + suffixes[run_starts]
            - offsets[rows[run_starts]]
        )
        return take_columns(block, DOC_KEY, rows[run_starts]) | {
            "start": start,
            "end": start + run_lengths,
        }

    sorted_runs = buckets.repartition("anchor").sortWithinPartitions(
        "anchor", "unnamed", *DOC_KEY, "start"
    )
    return map_blocks(
        sorted_runs,
        deduplicate_windows,
        _RANGE_DDL,
        4 * _BLOCK_BYTES,
        together="anchor",
    )


def _remove_repeated_bytes(texts: pa.Array, fresh: pa.Array, window: int) -> Columns:
    columns = {"text": [], "kept_bytes": [], "removed": []}
    for text, first_occurrences in zip(
        texts.fill_null(b"").to_pylist(), fresh.to_pylist()
    ):
        retained_ranges = _compute_retained_ranges(
            len(text), first_occurrences or [], window
        )
        segments = [text[start:end] for start, end in retained_ranges]
        boundaries = [
            0,
            *(offset for span in retained_ranges for offset in span),
            len(text),
        ]
        columns["text"].append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
        columns["kept_bytes"].append(b"".join(segments))
        columns["removed"].append(
            [(a, b) for a, b in zip(boundaries[::2], boundaries[1::2]) if a < b]
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return columns | {"text": pa.array(columns["text"], pa.string(), mask=is_null)}


def _compute_retained_ranges(
    size: int, fresh: list[dict], window: int
) -> list[tuple[int, int]]:
    """Return the byte ranges covered only by first-occurrence (`fresh`) windows."""
    if size < window:
        return [(0, size)]
    retained_ranges = []
    for window_range in fresh:
        start = window_range["start"] + window - 1 if window_range["start"] else 0
        end = size if window_range["end"] == size - window + 1 else window_range["end"]
        if start < end:
            retained_ranges.append((start, end))
    return retained_ranges


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a digest of the retained bytes."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeated_passages(documents).select(
        "doc_id",
        (n_removed + octet_length("kept_bytes")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
