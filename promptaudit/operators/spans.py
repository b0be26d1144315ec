"""Sessionization of events into activity spans, such as sessions and bursts.

Time slots are one gap wide, so a key's events in the same slot always belong to the same span.
Pre-aggregating by slot leaves at most one row per key and slot, regardless of event volume, and
only those rows reach the window function.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    when,
    zeroifnull,
)

from promptaudit.functions.times import interval, slot


def aggregate_spans_by_slot(
    events: DataFrame,
    per: str,
    time_col: str,
    gap: timedelta,
    measures: Sequence[Column],
) -> DataFrame:
    """Return one span (`started_at`, `ended_at`, measures) per key and non-empty time slot."""
    return (
        events.groupBy(per, slot(col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *measures,
        )
        .drop("slot")
    )


def sessionize_spans(spans: DataFrame, per: str, gap: timedelta) -> DataFrame:
    """Add `span_no`, 1-based per key and shared by spans that overlap or are at most `gap` apart."""
    window = _span_window(per)
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("started_at") <= previous_max_end + interval(gap)
    return spans.withColumn(
        "span_no", when(is_continuation, 0).otherwise(1)
    ).withColumn("span_no", F.sum("span_no").over(window))


def merge_spans(spans: DataFrame, per: str, gap: timedelta) -> DataFrame:
    """Merge spans that share a `span_no` and sum their measures, which must be integers or decimals.

    Sessionization has already sorted the spans, so each sum is the difference between the running
    totals at the ends of consecutive merged spans. A groupBy would hold a task's results in memory
    twice.
    """
    measures = [
        name for name in spans.columns if name not in (per, "started_at", "ended_at")
    ]
    window = _span_window(per)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_df = sessionize_spans(spans, per, gap).withColumns(
        {
            "is_end": ~lead("span_no").over(window).eqNullSafe(col("span_no")),
            "first_start": first("started_at").over(running_window),
            "next_start": lead("started_at").over(window),
            "reach": F.max("ended_at").over(running_window),
            **{f"{name}_sum": F.sum(name).over(running_window) for name in measures},
            **{f"{name}_filled": count(name).over(running_window) for name in measures},
        }
    )

    def lag_diff(total_col: str) -> Column:
        return col(total_col) - zeroifnull(lag(total_col).over(window))

    return running_df.filter("is_end").select(
        per,
        "span_no",
        coalesce(lag("next_start").over(window), "first_start").alias("started_at"),
        col("reach").alias("ended_at"),
        # As with SQL SUM, the result is null if all inputs are null.
        *(
            when(lag_diff(f"{name}_filled") > 0, lag_diff(f"{name}_sum")).alias(name)
            for name in measures
        ),
    )


def _span_window(per: str) -> WindowSpec:
    return Window.partitionBy(per).orderBy("started_at", "ended_at")
