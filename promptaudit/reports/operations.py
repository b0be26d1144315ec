"""Reports for pipeline operators and auditors: late-arriving events and audit sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    sha2,
)

from promptaudit.functions.events import event_date, total_events
from promptaudit.functions.times import duration_seconds, interval
from promptaudit.operators.running import with_running
from promptaudit.sources.schemas import AUDIT_EVENTS
from promptaudit.sources.store import read_table


def late_arrivals(events: DataFrame) -> DataFrame:
    """Summarize daily event lateness relative to the maximum timestamp of earlier arrivals.

    Events arrive in `event_id` order. Use the results to set the watermark delay for incremental
    jobs.
    """
    event_time = col("event_timestamp")
    arrivals = with_running(
        events.select("event_id", event_time),
        ["event_id"],
        {"latest_seen": (F.max, event_time)},
    )
    lateness = greatest("latest_seen", event_time) - event_time

    def count_late_events(hours: int) -> Column:
        return count_if(lateness > interval(timedelta(hours=hours))).alias(
            f"late_over_{hours}h"
        )

    return arrivals.groupBy(event_date()).agg(
        total_events(),
        count_late_events(1),
        count_late_events(24),
        duration_seconds(F.max(lateness)).alias("max_lateness_seconds"),
    )


def audit_sample(
    events: DataFrame, seed: str = "audit", per_stratum: int = 20
) -> DataFrame:
    """Return a weighted sample for manual review, stratified by department and routing decision.

    Selects the events with the smallest SHA-256 of '<seed>:<event_id>', so an external auditor
    can reproduce the sample with any tool. Each task shuffles only its local top-k rows.
    """
    stratum_cols = ["department_id", "routing_decision"]
    sample_hash = sha2(concat(lit(f"{seed}:"), col("event_id").cast("string")), 256)
    stratum_sizes = events.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        events.withColumn(
            "place",
            row_number().over(Window.partitionBy(stratum_cols).orderBy(sample_hash)),
        )
        .filter(col("place") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(
            "event_id", *stratum_cols, "stratum_size", weight.alias("sample_weight")
        )
    )


def query_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving event counts and the maximum lateness per day."""
    return late_arrivals(read_table(spark, data_dir, AUDIT_EVENTS))


def query_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of events for manual review."""
    return audit_sample(read_table(spark, data_dir, AUDIT_EVENTS))
