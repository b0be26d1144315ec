"""Blocked request reports: top departments, repeat offenders and block rate alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from promptaudit.functions.events import (
    blocked_count,
    event_date,
    is_blocked,
    sum_columns,
    total_events,
)
from promptaudit.functions.money import exact_product, percent, safe_divide
from promptaudit.functions.times import interval, time_literal
from promptaudit.operators.running import with_running
from promptaudit.reports.dimensions import read_recent_events, join_dimensions
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, USERS, Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store, read_table, read_tables

# A repeat offender has more than this many blocked requests within this period.
MAX_ALLOWED_BLOCKS = 3
OFFENDER_PERIOD = timedelta(days=7)

BASELINE_DAYS = 28
SPIKE_FACTOR = 2

BLOCK_RATE_ALERTS = Table(
    "block_rate_alerts",
    {
        "department_id": "bigint",
        "event_date": "date",
        "total_events": "bigint",
        "blocked_count": "bigint",
        "block_rate": "double",
        "baseline_rate": "double",
    },
    key=("department_id", "event_date"),
)


def top_blocked_departments(
    events: DataFrame, departments: DataFrame, top: int = 5
) -> DataFrame:
    """Return the departments with the most blocked requests, with their block rates."""
    return (
        events.groupBy("department_id")
        .agg(total_events(), blocked_count())
        .join(departments, "department_id")
        .groupBy("department_name")
        .agg(*sum_columns("total_events", "blocked_count"))
        .withColumn(
            "block_rate_pct", percent(col("blocked_count"), col("total_events"))
        )
        .orderBy(desc("blocked_count"), "department_name")
        .limit(top)
    )


def repeat_offenders(
    events: DataFrame,
    users: DataFrame,
    departments: DataFrame,
    as_of: datetime | None = None,
    period: timedelta = OFFENDER_PERIOD,
    tolerated: int = MAX_ALLOWED_BLOCKS,
) -> DataFrame:
    """Return users blocked more than `tolerated` times in the period ending at `as_of`.

    Both bounds are inclusive. `as_of` defaults to the latest event timestamp, so the report does
    not depend on when it is run.
    """
    event_time = col("event_timestamp")
    if as_of:
        in_period = event_time.between(
            time_literal(as_of - period), time_literal(as_of)
        )
    else:
        in_period = (
            event_time >= events.agg(F.max(event_time) - interval(period)).scalar()
        )
    block_counts = (
        events.filter(is_blocked() & in_period)
        .groupBy("user_id", "department_id")
        .count()
    )
    return (
        join_dimensions(block_counts, users, departments)
        .groupBy("username", "department_name")
        .agg(F.sum("count").alias("blocked_count"))
        .filter(col("blocked_count") > tolerated)
        .orderBy(desc("blocked_count"), "username", "department_name")
    )


def repeat_offender_history(
    events: DataFrame,
    period: timedelta = OFFENDER_PERIOD,
    tolerated: int = MAX_ALLOWED_BLOCKS,
) -> DataFrame:
    """Return every user ever flagged, with first and last flag times and peak rolling block count.

    Each block emits a +1 delta at its timestamp and a -1 delta one period later. A running sum
    of the deltas per user gives the rolling count at every block without a self-join.
    """
    event_time = col("event_timestamp")

    def make_boundary(timestamp: Column, is_expiry: bool) -> Column:
        return struct(timestamp.alias("moment"), lit(is_expiry).alias("leaves"))

    boundaries = events.filter(is_blocked()).select(
        "user_id",
        "event_id",
        inline(
            array(
                make_boundary(event_time, False),
                make_boundary(event_time + interval(period), True),
            )
        ),
    )
    delta = when(col("leaves"), -1).otherwise(1)
    running_counts = with_running(
        boundaries,
        ["moment", "leaves", "event_id"],
        {"before": (F.sum, delta)},
        per="user_id",
    )
    # Blocks with the same timestamp fall in each other's window, so all take the last one's count.
    rolling_counts = (
        running_counts.filter(~col("leaves"))
        .groupBy("user_id", "moment")
        .agg(
            count("*").alias("blocks"),
            (zeroifnull(F.max("before")) + 1).alias("week_count"),
        )
    )
    return (
        rolling_counts.filter(col("week_count") > tolerated)
        .groupBy("user_id")
        .agg(
            F.sum("blocks").alias("flagged_events"),
            F.min("moment").alias("first_flagged_at"),
            F.max("moment").alias("last_flagged_at"),
            F.max("week_count").alias("peak_count"),
            min_by("moment", struct(-col("week_count"), "moment")).alias("peak_at"),
        )
    )


def block_rate_alerts(
    events: DataFrame, baseline_days: int = BASELINE_DAYS, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return days when a department's block rate exceeds `factor` times its trailing baseline."""
    baseline_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total = col("total_events")
    blocked = col("blocked_count")
    past_total = col("past_total")
    past_blocked = col("past_blocked")
    is_spike = (
        exact_product(blocked, past_total) > exact_product(past_blocked, total) * factor
    )
    return (
        events.groupBy("department_id", event_date())
        .agg(total_events(), blocked_count())
        .withColumns(
            {
                "past_total": F.sum(total).over(baseline_window),
                "past_blocked": F.sum(blocked).over(baseline_window),
            }
        )
        .filter((blocked > MAX_ALLOWED_BLOCKS) & is_spike)
        .select(
            "department_id",
            "event_date",
            total,
            blocked,
            safe_divide(blocked, total).alias("block_rate"),
            safe_divide(past_blocked, past_total).alias("baseline_rate"),
        )
    )


def raise_block_rate_alerts(
    spark: SparkSession, star_dir: str, alerts_dir: str
) -> DataFrame:
    """Append alerts that are not already stored and return only the new rows."""
    store = Store(spark, alerts_dir)
    alerts = block_rate_alerts(read_table(spark, star_dir, AUDIT_EVENTS))
    new_alerts = alerts.join(
        store.read(BLOCK_RATE_ALERTS), list(BLOCK_RATE_ALERTS.key), "left_anti"
    )
    appended_alerts = store.append(BLOCK_RATE_ALERTS, new_alerts)
    store.commit()
    return appended_alerts


def query_top_blocked_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five departments with the most blocked requests."""
    return top_blocked_departments(
        *read_tables(spark, data_dir, AUDIT_EVENTS, DEPARTMENTS)
    )


def query_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users blocked more than three times in the latest week of data."""
    store = Store(spark, data_dir)
    recent_events = read_recent_events(store, OFFENDER_PERIOD)
    return repeat_offenders(
        recent_events, store.require(USERS), store.require(DEPARTMENTS)
    )


def query_repeat_offender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all past and current repeat offenders with their peak seven-day block counts."""
    return repeat_offender_history(read_table(spark, data_dir, AUDIT_EVENTS))


def query_block_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for days when a department's block rate spiked."""
    return raise_block_rate_alerts(spark, data_dir, new_folder(spark, "alerts"))
