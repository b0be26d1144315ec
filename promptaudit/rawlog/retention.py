"""Text retention: null out expired prompts and responses in the archive while keeping every row.

Affected day partitions are overwritten in place, so that no copy of the erased text remains. Their
new content is written to a journal first: if the job fails during the overwrite, the next run
replays the journal. The journal holds only text that had not expired when it was written, and is
overwritten by the run that expires that text.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from promptaudit.functions.times import interval
from promptaudit.rawlog.archive import (
    ARCHIVED_LOG,
    INVALID_DAY_PARTITION,
    overwrite_days,
    read_archive,
    sync_raw_log,
)
from promptaudit.rawlog.rows import parse_log_timestamp
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store

RETENTION_DAYS = 30
TEXT_COLUMNS = ("original_input", "ai_response")


def is_expired(cutoff: str | None) -> Column:
    """Check whether a row is older than `cutoff` or its age cannot be determined."""
    return ~coalesce(
        parse_log_timestamp() >= lit(cutoff).cast("timestamp_ntz"), lit(False)
    )


def erase_expired_text(log: DataFrame, cutoff: str | None) -> DataFrame:
    is_retained = ~is_expired(cutoff)
    return log.withColumns(
        {name: when(is_retained, col(name)) for name in TEXT_COLUMNS}
    )


def apply_retention(
    spark: SparkSession, archive_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Null out the text columns of rows more than `days` older than the latest row.

    Returns the updated archive with an `expired` column. Only day partitions that still contain
    expired text are rewritten, so a second run writes nothing.
    """
    store = Store(spark, archive_dir)
    if store.marks.get("journal_pending"):
        _apply_journal(store)

    log = read_archive(store)
    cutoff_expr = F.max(parse_log_timestamp()) - interval(timedelta(days=days))
    cutoff = log.agg(cutoff_expr.cast("string")).collect()[0][0]
    affected_days = _days_with_expired_text(log, cutoff)
    if affected_days:
        erased_df = erase_expired_text(
            log.filter(col("log_day").isin(affected_days)), cutoff
        )
        erased_df.write.mode("overwrite").parquet(_journal_path(store))
        store.marks["journal_pending"] = True
        store.commit()
        _apply_journal(store)
    return read_archive(store).withColumn("expired", is_expired(cutoff))


def _days_with_expired_text(log: DataFrame, cutoff: str | None) -> list[str]:
    day = col("log_day")
    partition_filter = (day == INVALID_DAY_PARTITION) | (day <= lit(cutoff))
    expired_df = log.filter(partition_filter & is_expired(cutoff)).dropna(
        "all", subset=TEXT_COLUMNS
    )
    return [row.log_day for row in expired_df.select("log_day").distinct().collect()]


def _journal_path(store: Store) -> str:
    return f"{store.folder}/_retention_journal"


def _apply_journal(store: Store) -> None:
    overwrite_days(
        store.spark.read.schema(ARCHIVED_LOG.ddl).parquet(_journal_path(store)),
        store.folder,
    )
    store.marks["journal_pending"] = False
    store.commit()


def query_log_text_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log in a new folder, apply the retention period and return the stored rows."""
    archive_dir = new_folder(spark, "retention")
    sync_raw_log(spark, data_dir, archive_dir)
    archive_df = apply_retention(spark, archive_dir)
    return archive_df.select(
        "id", "log_timestamp", *TEXT_COLUMNS, "cost_usd", "expired"
    )
