"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from promptaudit.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="promptaudit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return files.own_folder(spark, shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_measured(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize the DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    named_metrics = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    checkpointed = materialize(
        df.observe(
            observation, *(named_metrics[name].alias(name) for name in named_metrics)
        )
    )
    return checkpointed, [observation.get[name] for name in named_metrics]
