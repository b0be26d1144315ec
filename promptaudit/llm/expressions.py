"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    inline,
    sort_array,
    struct,
    transform,
    zip_with,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name = f"_{base_name}"
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` iterates over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    Using a generator stops Spark from recomputing the struct for a downstream filter on a field.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge adjacent ranges into a sorted (`start`, `end`) array.

    The input ranges must be disjoint and half-open.
    """
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
