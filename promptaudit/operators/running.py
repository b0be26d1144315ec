"""Skew-resistant running aggregates and gapless row numbering.

A plain window sends all rows of a key, or of the table, through one task. Here the rows are
range-partitioned into slices of roughly equal size, using sampled split points. Each slice gets
an extra seed row that aggregates the preceding slices, and the window then runs per slice. The
result is exact regardless of which split points are sampled.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from promptaudit.sources.scratch import materialize_measured

SLICE_ROWS_SETTING = "spark.promptaudit.minSliceRows"
DEFAULT_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 1 << 15
SAMPLES_PER_SLICE = 16

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

_SLICE = "_slice"
_SEED = "_seed"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def with_running(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    per: str | None = None,
    backwards: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add a column for each of `totals`, aggregated over the rows strictly before each row.

    Rows are partitioned by `per` and sorted by the `order` columns, descending if `backwards`.
    The first row of each partition gets nulls. The sort key must have no ties and no nulls. `rows`
    is read more than once, so materialize it unless it is a cheap scan. Passing `row_count` saves
    one pass.
    """
    keys = [per] if per else []
    direction = desc if backwards else asc
    sort_keys_df = rows.select(*keys, *order)
    split_points = _compute_split_points(
        sort_keys_df, sort_keys_df.count() if row_count is None else row_count
    )
    sliced_df = _with_slice_id(rows, split_points, sort_keys_df.schema).select(
        "*",
        *(value.alias(name) for name, (_, value) in totals.items()),
        lit(False).alias(_SEED),
    )

    def aggregate_preceding(
        partition_cols: list[str], *sort_cols: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}

    if split_points:
        seeds_df = (
            (
                sliced_df.filter(
                    _is_boundary_key(per, split_points, sort_keys_df.schema)
                )
                if per
                else sliced_df
            )
            .groupBy(_SLICE, *keys)
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
            .withColumns(
                {**aggregate_preceding(keys, direction(_SLICE)), _SEED: lit(True)}
            )
        )
        sliced_df = sliced_df.unionByName(seeds_df, allowMissingColumns=True)
    running_cols = aggregate_preceding(
        [_SLICE, *keys], desc(_SEED), *map(direction, order)
    )
    return sliced_df.withColumns(running_cols).filter(~col(_SEED)).drop(_SLICE, _SEED)


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, after: Column | int = 0
) -> DataFrame:
    """Add gapless row numbers in `order`, starting at `after` + 1. `rows` is materialized first."""
    rows, (row_count,) = materialize_measured(rows, count("*"))
    counted_df = with_running(
        rows, order, {output_col: (F.sum, lit(1))}, row_count=row_count
    )
    return counted_df.withColumn(output_col, zeroifnull(output_col) + after + 1)


def _compute_split_points(sort_keys_df: DataFrame, row_count: int) -> list[str]:
    """Return up to roughly MAX_SLICES slice lower bounds as JSON strings, in ascending order."""
    spark = sort_keys_df.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        math.ceil(row_count / slice_rows),
        SLICES_PER_PARTITION * num_partitions,
        MAX_SLICES,
    )
    if num_slices <= 1:
        return []
    sample_df = sort_keys_df.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    split_points = F.filter(
        sort_array(collect_list(struct("*"))),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    return sample_df.agg(
        transform(split_points, lambda point: to_json(point, _JSON_OPTIONS))
    ).collect()[0][0]


def _split_points_literal(
    split_points: Sequence[str], key_schema: StructType
) -> Column:
    return from_json(
        lit(f"[{','.join(split_points)}]"), ArrayType(key_schema), _JSON_OPTIONS
    )


def _with_slice_id(
    rows: DataFrame, split_points: Sequence[str], key_schema: StructType
) -> DataFrame:
    """Add the slice id: the number of split points at or before each row, found by binary search.

    Each step is a projection that determines one bit, which keeps the search in generated code.
    The final explode stops Spark from inlining all steps into a downstream filter.
    """
    rows = rows.withColumn(_SLICE, lit(0))
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints = _split_points_literal(
            split_points[2**bit - 1 :: 2 ** (bit + 1)], key_schema
        )
        in_upper_half = get(midpoints, col(_SLICE)) <= struct(*key_schema.names)
        rows = rows.withColumn(
            _SLICE, col(_SLICE) * 2 + when(in_upper_half, 1).otherwise(0)
        )
    return rows.withColumn(_SLICE, explode(array(_SLICE)))


def _is_boundary_key(
    key_col: str, split_points: Sequence[str], key_schema: StructType
) -> Column:
    """Check whether the row's key is on a slice boundary. Only these keys, two per slice, need seeds."""
    boundary_keys = _split_points_literal(split_points, key_schema)[key_col]
    return col(key_col).isin(
        get(boundary_keys, col(_SLICE) - 1), get(boundary_keys, col(_SLICE))
    )
