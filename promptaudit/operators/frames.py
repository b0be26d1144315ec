"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def value_range(df: DataFrame, column: str) -> tuple:
    """Return a column's (min, max), or (None, None) if it has no non-null values."""
    return tuple(df.agg(F.min(column), F.max(column)).collect()[0])


def filter_above_watermark(
    df: DataFrame, column: str, watermark: int | None
) -> DataFrame:
    """Return the rows above the watermark, or all rows if it is None."""
    return df if watermark is None else df.filter(col(column) > watermark)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast columns to double. This loses decimal precision, so use it as a report's last step."""
    return df.withColumns({name: col(name).cast("double") for name in columns})
