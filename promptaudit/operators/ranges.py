"""Range predicates that prune a large, sorted table to the parts affected by a new batch.

A single min-to-max id range would span the full history as soon as one old row is redelivered.
A few narrow ranges avoid this and let Parquet skip the files and pages between them.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from promptaudit.operators.frames import value_range

MAX_RANGES = 64
_BINS = 4096


def compute_covering_ranges(df: DataFrame, value_col: Column) -> list[tuple[int, int]]:
    """Cover the integer values with at most MAX_RANGES inclusive ranges, split at the widest gaps."""
    values_df = df.select(value_col.alias("value")).dropna()
    low, high = value_range(values_df, "value")
    if low is None:
        return []
    bins = values_df.groupBy(expr(f"value div {(high - low) // _BINS + 1}"))
    bin_ranges = sorted(
        tuple(row[1:]) for row in bins.agg(F.min("value"), F.max("value")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bin_ranges)), key=lambda i: bin_ranges[i - 1][1] - bin_ranges[i][0]
    )
    splits = sorted(indices_by_gap[: MAX_RANGES - 1])
    return [
        (bin_ranges[start][0], bin_ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(bin_ranges)])
    ]


def compute_covering_date_ranges(
    df: DataFrame, time_col: str
) -> list[tuple[date, date]]:
    """Cover a timestamp or date column with at most MAX_RANGES inclusive date ranges."""
    epoch = date(1970, 1, 1)
    day_ranges = compute_covering_ranges(df, unix_date(col(time_col).cast("date")))
    return [
        (epoch + timedelta(first), epoch + timedelta(last))
        for first, last in day_ranges
    ]


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with OR. The result is false if there are none."""
    return expr(" or ".join(f"({condition})" for condition in conditions) or "false")


def in_ranges(column: str, ranges: Sequence[tuple[int, int]]) -> Column:
    return any_of(f"{column} >= {low} and {column} <= {high}" for low, high in ranges)
