"""An incrementally synced copy of the raw log, partitioned by day.

    <archive>/request_logs.parquet/log_day=2026-07-01/sync_run=3/

Each run writes its own subpartition under the days it has rows for, so late-arriving rows never
overwrite existing data. A run commits its planned id and load watermarks before writing. An
interrupted run is retried with the same run number and rows, so it overwrites exactly its own
partial output. Between runs the archive is an ordinary table folder that any job reading a raw
log can use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, zeroifnull

from promptaudit.operators.frames import value_range
from promptaudit.rawlog.rows import parse_log_timestamp
from promptaudit.sources.following import (
    HIGHEST_ID,
    advance_watermarks,
    is_unprocessed,
    advance_id_watermark,
)
from promptaudit.sources.schemas import REQUEST_LOGS, Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import LOAD_NO, Store, read_table

ARCHIVED_LOG = Table(
    REQUEST_LOGS.name,
    {**REQUEST_LOGS.columns, LOAD_NO: "int", "log_day": "string", "sync_run": "int"},
    key=("id",),
)
INVALID_DAY_PARTITION = "unreadable"


def log_day() -> Column:
    return coalesce(
        parse_log_timestamp().cast("date").cast("string"), lit(INVALID_DAY_PARTITION)
    )


def read_archive(archive_store: Store) -> DataFrame:
    """Read the rows of all completed runs, including `log_day` and `sync_run`."""
    return archive_store.read(
        ARCHIVED_LOG, where=col("sync_run") <= archive_store.marks.get("runs", 0)
    )


def overwrite_days(df: DataFrame, archive_dir: str) -> None:
    """Overwrite only the (`log_day`, `sync_run`) partitions present in `df`.

    Rebalancing evens out file sizes: it splits high-volume days and coalesces late-arriving rows.
    """
    (
        df.hint("rebalance", "log_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_day", "sync_run")
        .parquet(f"{archive_dir}/{ARCHIVED_LOG.name}.parquet")
    )


def sync_raw_log(
    spark: SparkSession, log_dir: str, archive_dir: str, up_to_id: int | None = None
) -> None:
    """Copy new log rows to the archive; `up_to_id` limits a backfill step.

    A row is new if its id is above the watermark or a job has logged it since the last sync.
    """
    log_store = Store(spark, log_dir)
    archive_store = Store(spark, archive_dir)
    if "planned" in archive_store.marks:
        _copy_planned_rows(log_store, archive_store)
    new_df = log_store.require(
        REQUEST_LOGS, is_unprocessed(log_store, REQUEST_LOGS, archive_store.marks)
    )
    if up_to_id is not None:
        new_df = new_df.filter(
            col("id") <= advance_id_watermark(archive_store.marks, up_to_id)[HIGHEST_ID]
        )
    _, highest_id = value_range(new_df, "id")
    if highest_id is not None:
        archive_store.marks["planned"] = advance_watermarks(
            log_store, archive_store.marks, highest_id
        )
        archive_store.commit()
        _copy_planned_rows(log_store, archive_store)


def _copy_planned_rows(log_store: Store, archive_store: Store) -> None:
    run_no = archive_store.marks.get("runs", 0) + 1
    planned_watermarks = archive_store.marks.pop("planned")
    batch_df = log_store.require(
        REQUEST_LOGS,
        is_unprocessed(log_store, REQUEST_LOGS, archive_store.marks)
        & (col("id") <= planned_watermarks[HIGHEST_ID])
        & (zeroifnull(LOAD_NO) <= planned_watermarks.get(log_store.follower_mark, 0)),
    )
    # Tag each row with its commit's load number, so the archive can be read incrementally like the log.
    metadata_cols = {
        "log_day": log_day(),
        "sync_run": lit(run_no),
        LOAD_NO: lit(archive_store.load_no),
    }
    overwrite_days(batch_df.withColumns(metadata_cols), archive_store.folder)
    archive_store.marks.update(planned_watermarks, runs=run_no)
    archive_store.commit()


def archived_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the row count, id range and total prompt length for each archived day."""
    return (
        read_archive(Store(spark, archive_dir))
        .groupBy("log_day")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            zeroifnull(F.sum(length("original_input"))).alias("prompt_chars"),
        )
    )


def query_raw_log_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new archive in two runs, the second resuming after the first."""
    archive_dir = new_folder(spark, "archive")
    min_id, max_id = value_range(read_table(spark, data_dir, REQUEST_LOGS), "id")
    if min_id is not None:
        sync_raw_log(spark, data_dir, archive_dir, up_to_id=(min_id + max_id) // 2)
    sync_raw_log(spark, data_dir, archive_dir)
    return archived_days(spark, archive_dir)
