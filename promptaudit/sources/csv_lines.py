"""Strict parsing of CSV exports stored as a table of lines.

Spark's CSV reader maps cells by position, uses one header for all files and tolerates malformed
quoting. Column order varies between export files and every line must be accounted for, so this
module joins each line to the header of its own file.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from promptaudit.functions.flags import first_matching_flag_name
from promptaudit.functions.money import MONEY_TYPE
from promptaudit.functions.times import parse_time
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.schemas import STAR_TABLES, Table, required_columns

BAD_FILE = "bad_file"
MALFORMED = "malformed"
BAD_CELL = "bad_cell"

# Lineage columns that identify a line's source.
LINE_ORIGIN = ("line_id", "target_table", "file_name", "line_no")

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "line_id": "bigint",
        "target_table": "string",
        "file_name": "string",
        "line_no": "bigint",
        "outcome": "string",
    },
    key=("line_id",),
)

INCOMPLETE_FILES = Table(
    "incomplete_files",
    {
        "file_name": "string",
        "missing_columns": "array<string>",
        "rejected_lines": "bigint",
    },
    key=("file_name",),
)

# Regex patterns for a single RFC 4180 cell.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CELL = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
# Accepted numeric formats. The digit limits prevent overflow of the target type.
_NUMBER_PATTERNS = {
    "bigint": r"\A-?\d{1,18}\z",
    "int": r"\A-?\d{1,9}\z",
    MONEY_TYPE: r"\A-?\d{1,11}(\.\d+)?\z",
}


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, returning null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        inner = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), inner).otherwise(cell)

    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({CELL}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{CELL}(?:,{CELL})*+\z"), transform(quoted_cells, unquote)
    )


def try_cast_cell(cell: Column, dtype: str) -> Column:
    """Cast a cell to `dtype`, returning null if the value is invalid."""
    if dtype == "string":
        return cell
    if dtype == "timestamp_ntz":
        return parse_time(cell)
    return when(cell.rlike(_NUMBER_PATTERNS[dtype]), cell.try_cast(dtype))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each `file_name` with its first line parsed into a `header` array of column names."""
    first_lines = lines.filter(col("line_no") == 1).groupBy("file_name")
    headers = first_lines.agg(min_by("line_text", "line_id").alias("header"))
    return headers.withColumn("header", split_cells(col("header")))


def _resolve_column_positions(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return column indexes and header width for each (file, table) with no missing columns."""
    targets = [
        struct(
            lit(table.name).alias("target_table"), lit([*table.columns]).alias("wanted")
        )
        for table in tables
    ]
    width = size("header")

    def last_index(name: Column) -> Column:
        return (width - array_position(reverse("header"), name)).cast("int")

    return (
        file_headers(lines)
        .select("file_name", "header", inline(array(*targets)))
        .filter(array_size(array_except("wanted", "header")) == 0)
        .select(
            "file_name",
            "target_table",
            width.alias("width"),
            transform("wanted", last_index).alias("indexes"),
        )
    )


def bind_lines(lines: DataFrame, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
    """Split the data lines for `tables` and join the column positions that `get_cell` needs.

    `outcome` is null for a well-formed record, otherwise the file- or line-level rejection reason.
    """
    data_lines = lines.filter(
        (col("line_no") != 1)
        & col("target_table").isin([table.name for table in tables])
    )
    rejection_rules = {
        BAD_FILE: col("width").isNull(),
        MALFORMED: ~array_size("cells").eqNullSafe(col("width")),
    }
    return (
        data_lines.withColumn("cells", split_cells(col("line_text")))
        .join(
            broadcast_if_small(_resolve_column_positions(lines, tables)),
            ["file_name", "target_table"],
            "left",
        )
        .withColumn("outcome", first_matching_flag_name(rejection_rules))
    )


def get_well_formed_records(
    lines: DataFrame, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return the well-formed records from `bind_lines` without validating cell values."""
    return bind_lines(lines, tables).filter(col("outcome").isNull())


def get_cell(column_index: int) -> Column:
    """Return the text of a target table column from `bind_lines` output, or null if empty."""
    return nullif(get("cells", get("indexes", column_index)), lit(""))


def typed_lines(bound_lines: DataFrame, table: Table, strict: bool = True) -> DataFrame:
    """Return one table's lines with lineage columns, typed values and `outcome` (null if valid).

    If `strict` is false, accept any format Spark can cast, over the full range of the type.
    """
    typed_columns = [
        (
            try_cast_cell(get_cell(index), dtype)
            if strict
            else get_cell(index).try_cast(dtype)
        ).alias(name)
        for index, (name, dtype) in enumerate(table.columns.items())
    ]
    missing_required = reduce(or_, map(isnull, required_columns(table)))
    return (
        bound_lines.filter(col("target_table") == table.name)
        .select(*LINE_ORIGIN, "outcome", *typed_columns)
        .withColumn("outcome", coalesce("outcome", when(missing_required, BAD_CELL)))
    )


def incomplete_files(
    lines: DataFrame, rejected_lines: DataFrame, table: Table
) -> DataFrame:
    """Return the table's files with missing or incomplete headers, with rejected line counts."""
    headers = file_headers(lines.filter(col("target_table") == table.name))
    reject_counts = (
        rejected_lines.filter(col("outcome") == BAD_FILE).groupBy("file_name").count()
    )
    missing = array_except(lit([*table.columns]), coalesce("header", array()))
    return (
        headers.join(reject_counts, "file_name", "full")
        .select(
            "file_name",
            missing.alias("missing_columns"),
            zeroifnull("count").alias("rejected_lines"),
        )
        .filter(array_size("missing_columns") > 0)
    )
