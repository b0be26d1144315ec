"""Period-over-period compliance metrics, reading only the date partitions of the two periods."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from promptaudit.functions.events import (
    blocked_count,
    event_date,
    total_cost,
    total_events,
)
from promptaudit.operators.frames import cast_to_double
from promptaudit.reports.blocks import MAX_ALLOWED_BLOCKS
from promptaudit.reports.dimensions import read_events_between, latest_event_date
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store, copy_tables, publish


def period_compliance(
    events: DataFrame, departments: DataFrame, start_date: date
) -> DataFrame:
    """Compute department metrics for the current period (from `start_date`) and the prior one."""
    is_current = col("is_current")

    def sum_if(col_name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(col_name))))

    is_repeat_offender = is_current & (col("blocked_count") > MAX_ALLOWED_BLOCKS)
    metrics = (
        events.groupBy(
            "department_id", "user_id", (event_date() >= start_date).alias("is_current")
        )
        .agg(
            total_events(),
            blocked_count(),
            F.sum("pii_detected").alias("flagged"),
            total_cost(),
        )
        .groupBy("department_id")
        .agg(
            sum_if("total_events", is_current).alias("total_events"),
            sum_if("blocked_count", is_current).alias("blocked_count"),
            sum_if("flagged", is_current).alias("pii_events"),
            count_if(is_repeat_offender).alias("repeat_offenders"),
            sum_if("total_cost", is_current).alias("total_cost"),
            sum_if("total_events", ~is_current).alias("prev_events"),
            sum_if("blocked_count", ~is_current).alias("prev_blocked"),
            sum_if("total_cost", ~is_current).alias("prev_cost"),
        )
    )
    report = metrics.join(departments, "department_id", "left").select(
        lit(start_date).alias("period_start"),
        "department_id",
        "department_name",
        *metrics.columns[1:],
    )
    return cast_to_double(report, "total_cost", "prev_cost")


def publish_period_report(
    spark: SparkSession,
    star_dir: str,
    out_dir: str,
    last_date: date | None = None,
    length: int = 7,
) -> DataFrame:
    """Publish the report for the `length` days ending on `last_date` (default: latest event date).

    Each period is written to its own partition, so a rerun overwrites only that period's report.
    """
    if length < 1:
        raise ValueError("a period has at least one day")
    store = Store(spark, star_dir)
    duration = timedelta(days=length)
    last_date = last_date or latest_event_date(store) or date.today()
    start_date = last_date - duration + timedelta(days=1)
    events = read_events_between(store, start_date - duration, last_date)
    report = period_compliance(events, store.require(DEPARTMENTS), start_date)
    return publish(
        report, f"{out_dir}/period_reports.parquet/period={start_date}_{last_date}"
    )


def query_period_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events partitioned by date, then compare the latest week with the previous week."""
    star_dir = new_folder(spark, "star")
    copy_tables(spark, data_dir, star_dir, (DEPARTMENTS, AUDIT_EVENTS))
    return publish_period_report(spark, star_dir, new_folder(spark, "period-report"))
