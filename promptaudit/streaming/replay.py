"""Backfill a streaming job by replaying stored tables in id order."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from promptaudit.operators.frames import value_range
from promptaudit.session import run_concurrently
from promptaudit.sources.schemas import Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import read_table

DELIVERIES_SETTING = "spark.promptaudit.replayDeliveries"
DEFAULT_DELIVERIES = 2

# A job returns its running query, or None if it has already processed all available data.
StreamingJob = Callable[[SparkSession, str, str], StreamingQuery | None]


def split_by_id_range(rows: DataFrame, key: str, num_chunks: int) -> list[DataFrame]:
    """Split the rows into `num_chunks` consecutive id ranges of equal width."""
    min_id, max_id = value_range(rows, key)
    if min_id is None:
        return [rows] * num_chunks
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_chunks for i in range(num_chunks + 1)
    ]
    return [
        rows.filter(col(key).between(start, end - 1)) for start, end in pairwise(bounds)
    ]


def deliver(rows: DataFrame, feed_dir: str, table: Table) -> None:
    rows.write.mode("append").parquet(f"{feed_dir}/{table.name}.parquet")


def replay(
    spark: SparkSession, data_dir: str, job: StreamingJob, *tables: Table
) -> str:
    """Replay the tables through the job in chunks and return the new output directory.

    The job terminates after processing each chunk and resumes from its checkpoint for the next.
    """
    num_chunks = int(spark.conf.get(DELIVERIES_SETTING, str(DEFAULT_DELIVERIES)))
    feed_dir = new_folder(spark, "feed")
    out_dir = new_folder(spark, "stream")
    splits = [
        split_by_id_range(read_table(spark, data_dir, t), t.id_column, num_chunks)
        for t in tables
    ]
    for chunks in zip(*splits):
        run_concurrently(
            spark, [partial(deliver, c, feed_dir, t) for c, t in zip(chunks, tables)]
        )
        if query := job(spark, feed_dir, out_dir):
            query.awaitTermination()
    return out_dir
