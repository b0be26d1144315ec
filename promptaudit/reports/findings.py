"""PII detection reports: rates, breakdowns by type and monthly trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    upper,
    zeroifnull,
)

from promptaudit.functions.events import event_month, is_blocked, total_events
from promptaudit.functions.money import percent, safe_divide, rounded_ratio
from promptaudit.functions.times import format_month
from promptaudit.sources.schemas import AUDIT_EVENTS, PII_EVENTS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table, read_tables


def pii_rate(events: DataFrame) -> DataFrame:
    """Return the fraction of each department's requests that contain PII, highest first."""
    return (
        events.groupBy("department_id")
        .agg(total_events(), F.sum("pii_detected").alias("pii_events"))
        .withColumn(
            "pii_rate", rounded_ratio(col("pii_events"), col("total_events"), 3)
        )
        .orderBy(desc("pii_rate"), "department_id")
    )


def pii_rate_mom_trend(events: DataFrame) -> DataFrame:
    """Return the monthly PII rate in percent and its change from the previous month with events."""
    rate = percent(F.sum("pii_detected"), count("*"))
    # An unpartitioned window is safe here because there is only one row per month.
    previous_rate = lag("pii_rate_pct").over(Window.orderBy("month"))
    return (
        events.groupBy(event_month())
        .agg(total_events(), rate.alias("pii_rate_pct"))
        .withColumn("prev_month_rate", previous_rate)
        .withColumn("delta", F.round(col("pii_rate_pct") - col("prev_month_rate"), 2))
        .orderBy("month")
        .withColumn("month", format_month(col("month")))
    )


def block_ratio_by_pii_type(findings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the block rate of findings per PII type; below 100% means inconsistent enforcement."""
    decisions = events.select("event_id", is_blocked().alias("blocked"))
    return (
        findings.join(decisions, "event_id")
        .groupBy("pii_type")
        .agg(
            count("*").alias("total_matches"),
            count_if("blocked").alias("blocked_matches"),
        )
        .withColumn("block_pct", percent(col("blocked_matches"), col("total_matches")))
        .orderBy(desc("block_pct"), "pii_type")
    )


def pii_type_trend(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the monthly percentage of events with each uppercased PII type, and its change."""
    event_months = events.select("event_id", event_month())
    # The array and each type's map have at most one entry per month, so both stay small.
    monthly_totals = event_months.groupBy("month").agg(total_events())
    calendar = monthly_totals.agg(
        collect_list(struct("month", "total_events"))
    ).scalar()
    type_counts = (
        findings.select("event_id", upper("pii_type").alias("pii_type"))
        .distinct()
        .join(event_months, "event_id")
        .groupBy("pii_type", "month")
        .count()
        .groupBy("pii_type")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("by_month"))
    )
    previous_rate = lag("rate_pct").over(
        Window.partitionBy("pii_type").orderBy("month")
    )
    return (
        type_counts.withColumn("calendar", calendar)
        .select("pii_type", "by_month", inline("calendar"))
        .withColumn("events_with_type", zeroifnull(try_element_at("by_month", "month")))
        .withColumn(
            "rate_pct", safe_divide(col("events_with_type") * 100, col("total_events"))
        )
        .withColumn("delta", col("rate_pct") - previous_rate)
        .withColumn("month", format_month(col("month")))
        .select(
            "month", "pii_type", "total_events", "events_with_type", "rate_pct", "delta"
        )
    )


def pii_type_cooccurrence(findings: DataFrame) -> DataFrame:
    """Return co-occurring PII type pairs, with the Jaccard index of their events as `overlap`.

    To avoid a self-join on findings, events are counted by their set of types, which has low
    cardinality. Pairs are then generated once per distinct set.
    """
    type_sets = materialize(
        findings.groupBy("event_id")
        .agg(sort_array(collect_set("pii_type")).alias("types"))
        .groupBy("types")
        .count()
    )
    type_counts = (
        type_sets.select(explode("types"), "count").groupBy("col").sum("count")
    )
    remaining_types = F.slice("types", col("place") + 2, array_size("types"))
    union_count = col("events_a") + col("events_b") - col("events_both")
    return (
        type_sets.select("*", posexplode("types").alias("place", "type_a"))
        .select("type_a", explode(remaining_types).alias("type_b"), "count")
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("events_both"))
        .join(type_counts.toDF("type_a", "events_a"), "type_a")
        .join(type_counts.toDF("type_b", "events_b"), "type_b")
        .select("type_a", "type_b", "events_both", "events_a", "events_b")
        .withColumn("overlap", safe_divide(col("events_both"), union_count))
    )


def query_pii_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by the fraction of their requests that contain PII."""
    return pii_rate(read_table(spark, data_dir, AUDIT_EVENTS))


def query_pii_rate_mom_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in the PII rate."""
    return pii_rate_mom_trend(read_table(spark, data_dir, AUDIT_EVENTS))


def query_block_ratio_by_pii_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block rate for each PII type."""
    return block_ratio_by_pii_type(
        *read_tables(spark, data_dir, PII_EVENTS, AUDIT_EVENTS)
    )


def query_pii_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend for each PII type."""
    return pii_type_trend(*read_tables(spark, data_dir, AUDIT_EVENTS, PII_EVENTS))


def query_pii_type_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of PII types that occur in the same request."""
    return pii_type_cooccurrence(read_table(spark, data_dir, PII_EVENTS))
