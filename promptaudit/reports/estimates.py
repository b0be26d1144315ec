"""Approximate aggregates that use bounded-size sketches to avoid shuffling every event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from promptaudit.functions.events import (
    event_date,
    event_month,
    event_tokens,
    is_cleared,
    sum_columns,
    total_events,
)
from promptaudit.functions.times import format_month
from promptaudit.sources.schemas import AUDIT_EVENTS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import publish, read_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
TOKEN_QUANTILES = {"p50_tokens": 0.5, "p90_tokens": 0.9, "p99_tokens": 0.99}


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user IDs per day and department."""
    return events.groupBy(event_date(), "department_id").agg(
        total_events(), hll_sketch_agg("user_id", SKETCH_BITS).alias("user_sketch")
    )


def publish_user_sketches(
    spark: SparkSession, star_dir: str, out_dir: str
) -> DataFrame:
    """Refresh the stored daily sketches in `out_dir`."""
    sketches = daily_user_sketches(read_table(spark, star_dir, AUDIT_EVENTS))
    return publish(sketches, f"{out_dir}/daily_user_sketches.parquet")


def active_users(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct users per department and `period`, any expression over `event_date`."""
    estimate = hll_sketch_estimate(hll_union_agg("user_sketch"))
    return sketches.groupBy(period, "department_id").agg(
        *sum_columns("total_events"), estimate.alias("active_users")
    )


def token_quantiles(events: DataFrame) -> DataFrame:
    """Estimate token count quantiles of cleared requests per month and department."""
    quantiles = percentile_approx(
        event_tokens(), [*TOKEN_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        events.filter(is_cleared())
        .groupBy(event_month(), "department_id")
        .agg(
            count("*").alias("cleared_events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TOKEN_QUANTILES)
            ),
        )
        .withColumn("month", format_month(col("month")))
    )


def query_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and merge them into monthly user counts without rereading events."""
    sketches = publish_user_sketches(spark, data_dir, new_folder(spark, "sketches"))
    return active_users(sketches, format_month(col("event_date")).alias("month"))


def query_approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly token quantiles of cleared requests per department, for setting limits."""
    return token_quantiles(read_table(spark, data_dir, AUDIT_EVENTS))
