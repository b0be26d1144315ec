"""Pass Arrow data to NumPy code in size-limited blocks.

A block holds at most `block_bytes` or a single row, so task memory scales with the longest text
rather than the partition size.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

# Output columns by name, each an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def block_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about one block for actions run in this context.

    Spark's default batches hold tens of megabytes of text. The JVM keeps several off-heap copies
    of each, and the Python worker keeps additional ones.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def _add_package_to_worker_path() -> None:
    """Add the package root to the workers' PYTHONPATH so it runs without being installed."""
    environment = SparkContext.getOrCreate().environment
    root_dir = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root_dir]))


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > block_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), block_bytes)
        yield from _split_batch(batch.slice(midpoint), block_bytes)
    elif batch.num_rows:
        yield batch


def _iter_task_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _split_batch(batch, block_bytes)
    # Workers are reused across tasks, so release unused Arrow memory that the JVM may need.
    pa.default_memory_pool().release_unused()


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def apply_arrow_udf(func: Callable[..., Columns], ddl: str, *inputs: Column) -> Column:
    """Apply `func` to one Arrow array per input and return a struct column with schema `ddl`."""
    _add_package_to_worker_path()
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_task_blocks(
            map(pa.RecordBatch.from_struct_array, batches), BLOCK_BYTES
        ):
            yield _to_record_batch(func(*block.columns), schema).to_struct_array()

    return compute(
        struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
    together: str | None = None,
) -> DataFrame:
    """Apply `func` to each block, producing any number of rows with schema `ddl`.

    `together` names an integer grouping key by which each partition is already sorted. Rows with
    the same key stay in one block, so the caller must limit the group size.
    """
    _add_package_to_worker_path()
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_task_blocks(batches, block_bytes)
        for block in _align_batches_to_groups(blocks, together) if together else blocks:
            yield _to_record_batch(func(block), schema)

    return df.mapInArrow(compute, ddl)


def iter_group_ranges(block: pa.RecordBatch, key: str) -> Iterator[range]:
    """Iterate over the row index range of each group in a block sorted by `key`."""
    keys = block[key].to_numpy()
    offsets = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (range(start, end) for start, end in pairwise(offsets))


def take_columns(
    block: pa.RecordBatch, names: Iterable[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Select the named columns at the given row indices, to pass through to output rows."""
    return {name: block[name].take(indices) for name in names}
