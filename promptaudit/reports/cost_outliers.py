"""Request cost outliers and cost percentiles per department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when, zeroifnull

from promptaudit.functions.events import is_cleared, total_cost, total_events
from promptaudit.functions.money import safe_divide, rounded_ratio
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.operators.running import with_running
from promptaudit.reports.dimensions import read_events_and_dimensions, join_dimensions
from promptaudit.sources.schemas import AUDIT_EVENTS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table

OUTLIER_FACTOR = 2
PERCENTILES = (50, 90, 99)


def exceeds_mean(
    cost_sum: Column, count: Column, factor: int = OUTLIER_FACTOR
) -> Column:
    """Check whether `cost_usd` exceeds `factor` times the mean, without using division."""
    return col("cost_usd") * count > cost_sum * factor


def _find_outliers(events: DataFrame, factor: int) -> DataFrame:
    """Find outliers by joining department totals, avoiding a window shuffle on skewed keys."""
    totals = broadcast_if_small(
        events.groupBy("department_id").agg(total_events(), total_cost())
    )
    return events.join(totals, "department_id").filter(
        exceeds_mean(col("total_cost"), col("total_events"), factor)
    )


def cost_outlier_events(events: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return every request that costs more than `factor` times its department's mean."""
    mean = safe_divide(col("total_cost"), col("total_events"))
    return _find_outliers(events, factor).select(
        "event_id", "department_id", "cost_usd", mean.alias("dept_avg_cost")
    )


def cost_outliers(
    events: DataFrame,
    users: DataFrame,
    departments: DataFrame,
    factor: int = OUTLIER_FACTOR,
    top: int = 20,
) -> DataFrame:
    """Return the top outliers by ratio to their department's mean cost, with usernames.

    Events from unknown users count toward the mean but are excluded from the result.
    """
    cost = col("cost_usd")
    total = col("total_cost")
    count = col("total_events")
    return (
        join_dimensions(_find_outliers(events, factor), users, departments)
        .select(
            "department_name",
            "username",
            "event_id",
            F.round(cost, 4).cast("double").alias("cost_usd"),
            rounded_ratio(total, count, 4).alias("dept_avg_cost"),
            rounded_ratio(cost * count, total, 2).alias("multiple_of_avg"),
        )
        .orderBy(
            desc_nulls_last("multiple_of_avg"),
            "department_name",
            "username",
            "event_id",
        )
        .limit(top)
    )


def cost_histogram(events: DataFrame) -> DataFrame:
    """Count events per department and cost, and materialize the result for reuse."""
    counts = events.groupBy("department_id", "cost_usd").agg(
        F.count("*").alias("events")
    )
    return materialize(counts)


def cost_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank cost percentiles of cleared requests per department.

    Spark's exact percentile collects a group's values in one task. A cumulative count over the
    histogram finds the same ranks in parallel.
    """
    histogram = cost_histogram(events.filter(is_cleared()))
    department_counts = histogram.groupBy("department_id").agg(
        F.sum("events").alias("cleared_events")
    )
    cumulative = with_running(
        histogram,
        ["cost_usd"],
        {"cheaper": (F.sum, col("events"))},
        per="department_id",
    )
    cumulative_count = zeroifnull("cheaper") + col("events")

    def percentile(p: int) -> Column:
        reaches_rank = cumulative_count * 100 >= col("cleared_events") * p
        return F.min(when(reaches_rank, col("cost_usd"))).alias(f"p{p}_cost")

    return (
        cumulative.join(broadcast_if_small(department_counts), "department_id")
        .groupBy("department_id", "cleared_events")
        .agg(*map(percentile, PERCENTILES), F.max("cost_usd").alias("max_cost"))
    )


def query_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 outliers by ratio to their department's mean cost."""
    return cost_outliers(*read_events_and_dimensions(spark, data_dir))


def query_cost_outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests above twice their department's mean cost, for review."""
    return cost_outlier_events(read_table(spark, data_dir, AUDIT_EVENTS))


def query_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90, p99 and maximum cost of cleared requests per department."""
    return cost_percentiles(read_table(spark, data_dir, AUDIT_EVENTS))
