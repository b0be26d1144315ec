"""Model usage reports by day, department, role and use case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    when,
    zeroifnull,
)

from promptaudit.functions.events import (
    blocked_count,
    event_date,
    event_month,
    is_cleared,
    sum_columns,
    total_cost,
    total_events,
    total_tokens,
)
from promptaudit.functions.money import percent
from promptaudit.functions.text import strip
from promptaudit.functions.times import format_month
from promptaudit.operators.frames import cast_to_double
from promptaudit.reports.dimensions import read_events_and_dimensions, join_dimensions
from promptaudit.sources.schemas import AUDIT_EVENTS, REQUEST_LOGS, USERS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import publish, read_table, read_tables

# The model's configured output token limit.
RESPONSE_CAP = 256


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate requests, tokens and exact cost by day. Totals are additive across batches."""
    return events.groupBy(event_date()).agg(
        count("*").alias("total_requests"), total_tokens(), total_cost()
    )


def format_daily_totals(totals: DataFrame) -> DataFrame:
    """Format daily totals for display: newest first, with cost rounded to cents."""
    cost = F.round("total_cost", 2).cast("double").alias("total_cost")
    formatted = totals.select("event_date", "total_requests", "total_tokens", cost)
    return formatted.orderBy(desc("event_date"))


def daily_usage(events: DataFrame) -> DataFrame:
    """Return requests, tokens and spend per day."""
    return format_daily_totals(daily_totals(events))


def decision_ratio(events: DataFrame) -> DataFrame:
    """Return blocked and cleared counts and percentages per day and overall (period 'ALL')."""
    count_columns = ("total_events", "blocked_count", "cleared_count")
    total, blocked, cleared = map(col, count_columns)
    return (
        events.groupBy(event_date())
        .agg(
            total_events(),
            blocked_count(),
            count_if(is_cleared()).alias("cleared_count"),
        )
        .rollup("event_date")
        .agg(*sum_columns(*count_columns))
        .filter(total > 0)
        .select(
            coalesce(col("event_date").cast("string"), lit("ALL")).alias("period"),
            *count_columns,
            (total - blocked - cleared).alias("other_count"),
            percent(blocked, total).alias("blocked_pct"),
            percent(cleared, total).alias("cleared_pct"),
        )
    )


def usage_rollup(
    events: DataFrame, users: DataFrame, departments: DataFrame
) -> DataFrame:
    """Cube usage by month, department and role. Rolled-up dimensions are null in subtotal rows.

    The cube expands each input row into eight, so events are pre-aggregated per user.
    """
    user_totals = events.groupBy(event_month(), "department_id", "user_id").agg(
        total_events(), blocked_count(), total_tokens(), total_cost()
    )
    cube = (
        join_dimensions(user_totals, users, departments)
        .withColumn("month", format_month(col("month")))
        .cube("month", "department_name", "user_role")
        .agg(
            *sum_columns("total_events", "blocked_count"),
            count_distinct("user_id").alias("active_users"),
            *sum_columns("total_tokens", "total_cost"),
        )
    )
    return cast_to_double(cube.filter(col("total_events") > 0), "total_cost")


def publish_usage_rollup(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Refresh the dashboard table in `out_dir`."""
    rollup = usage_rollup(*read_events_and_dimensions(spark, star_dir))
    return publish(rollup, f"{out_dir}/usage_rollup.parquet")


def cross_department_usage(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate requests and spend billed to a department other than the user's home department."""
    event_department = col("department_id").alias("event_department_id")
    user_totals = events.groupBy("user_id", event_department).agg(
        total_events(),
        total_cost(),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    home_departments = users.select(
        "user_id", col("department_id").alias("home_department_id")
    )
    usage = (
        user_totals.join(home_departments, "user_id")
        .filter(col("home_department_id") != col("event_department_id"))
        .groupBy("home_department_id", "event_department_id")
        .agg(
            *sum_columns("total_events"),
            count("*").alias("user_count"),
            *sum_columns("total_cost"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return cast_to_double(usage, "total_cost")


def use_case_risk(request_logs: DataFrame) -> DataFrame:
    """Return block rate and spend per use case. Only the raw request log records the use case."""
    normalized = lower(strip(col("use_case")))
    use_case = when(normalized != "", normalized).otherwise("unspecified")
    partial_totals = request_logs.groupBy("use_case", "user_id").agg(
        count("*").alias("total_requests"),
        blocked_count("log_action"),
        total_cost(),
        count_if(col("output_tokens") >= RESPONSE_CAP).alias("capped_replies"),
    )
    return partial_totals.groupBy(use_case.alias("use_case")).agg(
        *sum_columns("total_requests", "blocked_count"),
        percent(F.sum("blocked_count"), F.sum("total_requests")).alias(
            "block_rate_pct"
        ),
        count_distinct("user_id").alias("distinct_users"),
        zeroifnull(F.sum("total_cost")).cast("double").alias("total_cost"),
        *sum_columns("capped_replies"),
    )


def query_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily model usage and cost."""
    return daily_usage(read_table(spark, data_dir, AUDIT_EVENTS))


def query_decision_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of requests blocked and cleared, per day and overall."""
    return decision_ratio(read_table(spark, data_dir, AUDIT_EVENTS))


def query_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table, including all subtotals."""
    return publish_usage_rollup(spark, data_dir, new_folder(spark, "dashboard"))


def query_cross_department_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage billed to each department by users from other departments."""
    return cross_department_usage(*read_tables(spark, data_dir, AUDIT_EVENTS, USERS))


def query_use_case_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return block rate and spend per use case."""
    return use_case_risk(read_table(spark, data_dir, REQUEST_LOGS))
