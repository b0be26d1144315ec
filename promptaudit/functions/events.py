"""Fact table constants and expressions: routing decisions, date keys and common measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from promptaudit.functions.times import month_start

BLOCKED = "BLOCKED"
CLEARED = "CLEARED"
# Placeholder stored in the raw log when there is no response.
BLOCKED_RESPONSE = "BLOCKED — not sent to AI"


def decision_from_hits(hits: Column) -> Column:
    """Return BLOCKED if any PII rule matched, CLEARED if none did, or null if `hits` is null."""
    return when(hits != 0, BLOCKED).when(hits == 0, CLEARED)


def is_blocked(decision_column: str = "routing_decision") -> Column:
    """Check for BLOCKED by exact match: 'blocked' is neither blocked nor cleared."""
    return col(decision_column) == BLOCKED


def is_cleared(decision_column: str = "routing_decision") -> Column:
    return col(decision_column) == CLEARED


def event_date() -> Column:
    return col("event_timestamp").cast("date").alias("event_date")


def event_month() -> Column:
    """Return the first day of the event's month; apply `format_month` after aggregating."""
    return month_start(col("event_timestamp")).alias("month")


def event_tokens() -> Column:
    return col("prompt_tokens") + col("response_tokens")


def total_events() -> Column:
    return count("*").alias("total_events")


def blocked_count(decision_column: str = "routing_decision") -> Column:
    return count_if(is_blocked(decision_column)).alias("blocked_count")


def total_tokens() -> Column:
    return F.sum(event_tokens()).alias("total_tokens")


def total_cost() -> Column:
    """Sum costs as decimals so the total does not depend on partitioning."""
    return F.sum("cost_usd").alias("total_cost")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll measures up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]
