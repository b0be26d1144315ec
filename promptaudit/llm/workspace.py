"""Intermediate tables for multi-step operators, stored in the cluster's shared scratch folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from promptaudit.sources.scratch import temporary_folder

# Writes a DataFrame as a table and reads it back, which truncates its lineage.
SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a function that saves temporary tables. Checkpoint results that must outlive the block.

    Saved tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    Disk usage therefore scales with the largest step rather than the sum of all steps.
    """
    step_counter = count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with temporary_folder(spark, purpose) as folder:

        def save(df: DataFrame) -> DataFrame:
            path = f"{folder}/step-{next(step_counter)}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield save
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
