"""Maintain a daily usage summary incrementally, without recomputing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from promptaudit.functions.events import sum_columns
from promptaudit.functions.money import MONEY_TOTAL_TYPE
from promptaudit.operators.frames import cast_to_double, value_range
from promptaudit.rawlog.rows import get_valid_rows
from promptaudit.reports.usage import daily_totals
from promptaudit.sources.following import (
    advance_watermarks,
    is_unprocessed,
    advance_id_watermark,
)
from promptaudit.sources.schemas import AUDIT_EVENTS, REQUEST_LOGS, Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store

MEASURES = ("total_requests", "total_tokens", "total_cost")

# `first_load` is the load that inserted the day's row; `last_load` is the last one to update it.
USAGE_SUMMARY = Table(
    "usage_summary",
    {
        "event_date": "date",
        "total_requests": "bigint",
        "total_tokens": "bigint",
        "total_cost": MONEY_TOTAL_TYPE,
        "first_load": "int",
        "last_load": "int",
    },
    key=("event_date",),
    upserted=True,
)


def add_to_summary(store: Store, events: DataFrame) -> None:
    """Add events to their date's totals, however late they arrive, upserting only changed days."""
    current_load = lit(store.load_no)
    new_totals = daily_totals(events).withColumns(
        {"first_load": current_load, "last_load": current_load}
    )
    merged_totals = (
        new_totals.unionByName(store.read(USAGE_SUMMARY))
        .groupBy("event_date")
        .agg(
            *sum_columns(*MEASURES),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    store.upsert(USAGE_SUMMARY, merged_totals.filter(col("last_load") == current_load))


def start_usage_summary(spark: SparkSession, star_dir: str, summary_dir: str) -> None:
    """Initialize the summary from the star schema's events, overwriting any existing summary.

    Later merges resume reading the raw log from the star schema's watermarks.
    """
    star = Store(spark, star_dir)
    store = Store(spark, summary_dir)
    events = star.require(AUDIT_EVENTS)
    store.start_over(USAGE_SUMMARY)
    add_to_summary(store, events)
    store.marks = star.marks | advance_id_watermark(
        star.marks, value_range(events, "event_id")[1]
    )
    store.commit()


def merge_usage_summary(
    spark: SparkSession, log_dir: str, summary_dir: str
) -> DataFrame:
    """Merge the valid log rows that are above the id watermark or were added since the last run.

    Returns the full summary, with `merge_result` showing how this run affected each day.
    """
    log = Store(spark, log_dir)
    store = Store(spark, summary_dir)
    current_load = store.load_no
    new_rows = log.require(REQUEST_LOGS, is_unprocessed(log, REQUEST_LOGS, store.marks))
    _, max_id = value_range(new_rows, "id")
    if max_id is not None:
        add_to_summary(store, get_valid_rows(new_rows))
        store.marks |= advance_watermarks(log, store.marks, max_id)
        store.commit()
    merge_result = (
        when(col("first_load") == current_load, "inserted")
        .when(col("last_load") == current_load, "updated")
        .otherwise("unchanged")
    )
    summary = store.read(USAGE_SUMMARY).select(
        "event_date", *MEASURES, merge_result.alias("merge_result")
    )
    return cast_to_double(summary, "total_cost")


def query_daily_usage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a summary from the star schema in `data_dir`, then merge in its raw log."""
    summary_dir = new_folder(spark, "usage-summary")
    start_usage_summary(spark, data_dir, summary_dir)
    return merge_usage_summary(spark, data_dir, summary_dir)
