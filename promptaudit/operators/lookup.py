"""Helpers for joining a large table to a computed DataFrame of unknown size.

The library never hints joins to stored tables, because Spark picks a strategy from their file
sizes. Spark cannot estimate the size of an aggregate, though, and would shuffle the whole fact
table before finding that the other side is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from promptaudit.sources.scratch import materialize_measured

BROADCAST_LIMIT_SETTING = "spark.promptaudit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)) or not isinstance(
            data_type, AtomicType
        ):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return row_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size is within the limit.

    Above the limit, Spark uses a shuffle join. Both sides then come directly from a shuffle,
    which is the plan shape adaptive query execution needs to split a skewed key across tasks.
    """
    materialized_df, is_small = _materialize_and_check_size(df)
    return broadcast(materialized_df) if is_small else materialized_df


def prefilter_for_join(
    lookup_df: DataFrame, wide_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return `lookup_df` materialized, and `wide_df` prefiltered to its join keys when that is cheap.

    If `lookup_df` is small, a broadcast semi join drops unmatched rows at the scan, before any
    expensive processing. Otherwise `wide_df` is returned unfiltered, because shuffling it would
    cost more than that processing.
    """
    materialized_df, is_small = _materialize_and_check_size(lookup_df)
    return materialized_df, (
        wide_df.join(broadcast(materialized_df), join_key, "left_semi")
        if is_small
        else wide_df
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    materialized_df, (size_bytes,) = materialize_measured(
        df, zeroifnull(F.sum(_estimate_row_bytes(df.schema)))
    )
    return materialized_df, size_bytes <= int(limit)
