"""Streaming usage aggregates: exact daily totals, and hourly counts with a 24-hour watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    timestamp_add,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.events import blocked_count, is_cleared, sum_columns
from promptaudit.functions.times import to_utc_instant, to_wall_clock
from promptaudit.reports.usage import format_daily_totals
from promptaudit.sources.following import append_unseen_rows
from promptaudit.sources.schemas import AUDIT_EVENTS, Table
from promptaudit.sources.store import Store
from promptaudit.star.usage_summary import USAGE_SUMMARY, add_to_summary
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import (
    start_incremental_stream,
    is_job_output,
    start_aggregate_upsert,
    read_feed,
)

HOURLY_WATERMARK_DELAY = "24 hours"

COUNTED_EVENTS = AUDIT_EVENTS.narrowed(
    "counted_events", "event_timestamp", "prompt_tokens", "response_tokens", "cost_usd"
)
COUNTED_DECISIONS = AUDIT_EVENTS.narrowed(
    "counted_decisions", "event_timestamp", "routing_decision"
)
HOURLY_DECISIONS = Table(
    "hourly_decisions",
    {
        "hour_start": "timestamp_ntz",
        "total_requests": "bigint",
        "blocked_count": "bigint",
        "cleared_count": "bigint",
    },
    key=("hour_start",),
    upserted=True,
)


def start_daily_usage(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `usage_summary`. Late events update their day's totals; duplicates are ignored."""
    events = AUDIT_EVENTS.only(*COUNTED_EVENTS.columns)
    return start_incremental_stream(
        spark, feed_dir, [events], out_dir, _count_batch, every
    )


def _count_batch(store: Store, batch: DataFrame) -> None:
    add_to_summary(store, append_unseen_rows(store, COUNTED_EVENTS, batch))


def start_hourly_decisions(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_decisions`, including windows that are still open.

    The watermark closes each window a day after it ends, which bounds the state to about 25 rows.
    Later events are dropped here but still counted in the daily summary. Batches are aggregated
    to hourly counts as they are read, so they need no size limit.

    If the feed is a star schema written by another job, its committed loads are consumed instead.
    Those rows have no arrival order to base a watermark on, so windows never close and each event
    is counted exactly once, however late it arrives.
    """
    if is_job_output(spark, feed_dir, [AUDIT_EVENTS]):
        events = AUDIT_EVENTS.only(*COUNTED_DECISIONS.columns)
        return start_incremental_stream(
            spark, feed_dir, [events], out_dir, _update_hourly_counts, every
        )
    hourly_counts = (
        read_feed(spark, feed_dir, AUDIT_EVENTS)
        .select(
            to_utc_instant(col("event_timestamp")).alias("instant"), "routing_decision"
        )
        .withWatermark("instant", HOURLY_WATERMARK_DELAY)
        .groupBy(window("instant", "1 hour"))
        .agg(*_decision_counts())
        .withColumn("hour_start", to_wall_clock(col("window.start")))
    )
    return start_aggregate_upsert(hourly_counts, out_dir, HOURLY_DECISIONS, every)


def _decision_counts() -> list[Column]:
    cleared_count = count_if(is_cleared()).alias("cleared_count")
    return [count("*").alias("total_requests"), blocked_count(), cleared_count]


def _update_hourly_counts(store: Store, batch: DataFrame) -> None:
    """Add unseen events to the hourly counts and upsert only the hours that changed."""
    event_ts = col("event_timestamp")
    hour = timestamp_add(
        "hour", F.hour(event_ts), event_ts.cast("date").cast("timestamp_ntz")
    )
    events = append_unseen_rows(store, COUNTED_DECISIONS, batch).filter(
        event_ts.isNotNull()
    )
    batch_counts = events.groupBy(hour.alias("hour_start")).agg(*_decision_counts())
    hourly_counts = (
        batch_counts.withColumn("changed", lit(True))
        .unionByName(store.read(HOURLY_DECISIONS), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            *sum_columns(*batch_counts.columns[1:]), bool_or("changed").alias("changed")
        )
    )
    store.upsert(HOURLY_DECISIONS, hourly_counts.filter("changed"))


def query_stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events as a stream and return the daily usage totals."""
    out_dir = replay(spark, data_dir, start_daily_usage, AUDIT_EVENTS)
    return format_daily_totals(Store(spark, out_dir).read(USAGE_SUMMARY))


def query_stream_hourly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events as a stream and return the hourly decision counts."""
    out_dir = replay(spark, data_dir, start_hourly_decisions, AUDIT_EVENTS)
    return Store(spark, out_dir).read(HOURLY_DECISIONS)
