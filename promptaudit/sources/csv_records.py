"""Assemble physical CSV lines into records, handling line breaks inside quoted cells.

Input splits can start at any line feed, so a task cannot tell whether it starts inside a cell.
Lines that open or close a multiline cell are therefore paired into spans within each file. Only
lines in those spans are shuffled together; all others are numbered in their existing partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    struct,
)

from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.operators.running import with_running
from promptaudit.sources.csv_lines import CELL, LINE_ORIGIN, QUOTED_TEXT
from promptaudit.sources.scratch import materialize, materialize_measured

# A larger quoted span is treated as a quoting error, and its lines are validated individually.
MAX_RECORD_BYTES = 64 << 20
# Range join bucket size: a line is compared only with the spans that overlap its bucket.
BUCKET_LINES = 64


def assemble_records(lines: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Assemble lines into records, keeping the `line_id` and `line_no` of each one's first line.

    `lines` has `target_table`, `file_name`, `line_text` (without its line feed) and the two
    `sort_columns` that order lines within a file: a block, and a position that increments by one
    per line in that block. A trailing carriage return is stripped only at the end of a record.
    """
    flagged = materialize(
        lines.withColumn("flips", _toggles_quote_state(col("line_text")))
    )
    numbered = _number_lines(flagged, *sort_columns)
    spans = broadcast_if_small(_quoted_spans(numbered.filter("flips")))
    all_lines = numbered.select(*LINE_ORIGIN, "line_text")
    in_span = [
        _bucket("line_id") == col("bucket"),
        col("line_id").between(col("first_id"), col("last_id")),
    ]

    span_lines = materialize(
        all_lines.join(spans, in_span).select(*all_lines.columns, "first_id")
    )
    oversized_spans = broadcast_if_small(
        span_lines.groupBy("first_id")
        .agg(F.sum(octet_length("line_text") + 1).alias("bytes"))
        .filter(col("bytes") > MAX_RECORD_BYTES)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    multiline_records = materialize(
        span_lines.join(oversized_spans, "first_id", "left_anti")
        .groupBy("target_table", "file_name", col("first_id").alias("line_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    valid_spans = broadcast_if_small(
        spans.join(oversized_spans, "first_id", "left_anti")
    )
    records = all_lines.join(valid_spans, in_span, "left_anti").unionByName(
        multiline_records
    )
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def _number_lines(lines: DataFrame, block: str, position: str) -> DataFrame:
    """Add a global `line_id` and a per-file `line_no` using cumulative block line counts."""
    keys = ["file_name", block]
    sizes = lines.groupBy(*keys).agg(
        F.min(position).alias("start"), count("*").alias("size")
    )
    sizes, (row_count,) = materialize_measured(sizes, count("*"))
    cumulative = with_running(
        sizes, keys, {"before": (F.sum, col("size"))}, row_count=row_count
    )
    file_offset = F.min("before").over(Window.partitionBy("file_name"))
    offsets = cumulative.fillna(0, ["before"]).withColumn("before_file", file_offset)
    return (
        lines.join(broadcast_if_small(offsets.drop("size")), keys)
        .withColumn("line_id", col(position) - col("start") + col("before") + 1)
        .withColumn("line_no", col("line_id") - col("before_file"))
    )


def _quoted_spans(boundaries: DataFrame) -> DataFrame:
    """Return each span's `first_id` and `last_id`, with one row per `bucket` it overlaps.

    Boundary lines toggle the quote state, so within a file they alternately open and close a span.
    """
    boundaries, (row_count,) = materialize_measured(
        boundaries.select("file_name", "line_id"), count("*")
    )
    aggregates = {"flipped": (F.sum, lit(1)), "first_id": (F.max, col("line_id"))}
    return (
        with_running(
            boundaries, ["line_id"], aggregates, per="file_name", row_count=row_count
        )
        .filter(col("flipped") % 2 == 1)
        .select("first_id", col("line_id").alias("last_id"))
        # Each line is at least one byte, so longer spans must exceed the size limit.
        .filter(col("last_id") - col("first_id") < MAX_RECORD_BYTES)
        .withColumn(
            "bucket", explode(sequence(_bucket("first_id"), _bucket("last_id")))
        )
    )


def _bucket(line_id: str) -> Column:
    return call_function("div", col(line_id), lit(BUCKET_LINES))


def _toggles_quote_state(line: Column) -> Column:
    """Check whether the line opens or closes a multiline record. A stray quote does neither."""
    open_pattern = rf'(?:{CELL},)*+"{QUOTED_TEXT}'
    close_pattern = rf'{QUOTED_TEXT}"(?:,{CELL})*+\r?'
    return line.contains('"') & line.rlike(rf"\A(?:{open_pattern}|{close_pattern})\z")
