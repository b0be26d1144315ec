"""Alert as soon as a user exceeds the blocked request limit in a sliding seven-day window."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.events import event_date, is_blocked
from promptaudit.operators.ranges import any_of, compute_covering_date_ranges
from promptaudit.reports.blocks import OFFENDER_PERIOD, MAX_ALLOWED_BLOCKS
from promptaudit.reports.dimensions import join_dimensions
from promptaudit.sources.following import append_unseen_rows
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, USERS, Table
from promptaudit.sources.store import Store, read_tables
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream

COUNTED_BLOCKS = AUDIT_EVENTS.narrowed(
    "counted_blocks", "event_timestamp", "user_id", "department_id"
)
WINDOW_COUNTS = Table(
    "window_counts",
    {
        "window_start": "date",
        "window_end": "date",
        "username": "string",
        "department_name": "string",
        "blocked_count": "bigint",
    },
    key=("window_start", "username", "department_name"),
    upserted=True,
    sorted_by="window_start",
)
OFFENDER_ALERTS = replace(WINDOW_COUNTS, name="offender_alerts")


def start_repeat_offenders(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    star_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `offender_alerts` over sliding windows that start daily at midnight.

    An alert is emitted by the batch that exceeds the limit, without waiting for the window to end.
    Users and departments are looked up in `star_dir`.
    """
    count_batch = partial(_count_batch, star_dir=star_dir)
    events = AUDIT_EVENTS.only(*COUNTED_BLOCKS.columns, "routing_decision")
    return start_incremental_stream(
        spark, feed_dir, [events], out_dir, count_batch, every
    )


def _count_batch(store: Store, batch: DataFrame, star_dir: str) -> None:
    blocks = append_unseen_rows(store, COUNTED_BLOCKS, batch.filter(is_blocked()))
    date_ranges = compute_covering_date_ranges(blocks, "event_timestamp")
    if not date_ranges:
        return
    daily_counts = blocks.groupBy("user_id", "department_id", event_date()).count()
    day_start = col("event_date").cast("timestamp_ntz")
    sliding_window = window(day_start, f"{OFFENDER_PERIOD.days} days", "1 day")
    batch_counts = (
        join_dimensions(
            daily_counts, *read_tables(store.spark, star_dir, USERS, DEPARTMENTS)
        )
        .groupBy(sliding_window, "username", "department_name")
        .agg(F.sum("count").alias("added"))
        .withColumn("window_start", col("window.start").cast("date"))
    )
    window_filter = any_of(
        f"window_start >= '{first - OFFENDER_PERIOD}' and window_start <= '{last}'"
        for first, last in date_ranges
    )
    totals = batch_counts.join(
        store.read(WINDOW_COUNTS, where=window_filter), list(WINDOW_COUNTS.key), "left"
    ).withColumns(
        {
            "window_end": col("window.end").cast("date"),
            "blocked_count": zeroifnull("blocked_count") + col("added"),
        }
    )
    upserted = store.upsert(WINDOW_COUNTS, totals)
    store.upsert(
        OFFENDER_ALERTS, upserted.filter(col("blocked_count") > MAX_ALLOWED_BLOCKS)
    )


def query_stream_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events as a stream and return the repeat offender alerts."""
    job = partial(start_repeat_offenders, star_dir=data_dir)
    return Store(spark, replay(spark, data_dir, job, AUDIT_EVENTS)).read(
        OFFENDER_ALERTS
    )
