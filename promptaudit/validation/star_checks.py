"""Star schema checks: referential integrity, invalid states and incorrect costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from promptaudit.functions.events import is_blocked, is_cleared
from promptaudit.functions.flags import first_matching_flag_name
from promptaudit.functions.money import (
    LIST_PRICES,
    MONEY_TYPE,
    TokenPrices,
    compute_cost,
)
from promptaudit.operators.frames import union_all
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, PII_EVENTS, USERS
from promptaudit.sources.store import read_table, read_tables

USAGE_COLUMNS = ("prompt_tokens", "response_tokens", "cost_usd")


def is_impossible_block() -> Column:
    return is_blocked() & (col("pii_detected") == 0)


def is_cleared_without_cost() -> Column:
    return is_cleared() & (col("cost_usd") <= 0)


def is_blocked_with_usage() -> Column:
    prompt_tokens, response_tokens, cost = map(col, USAGE_COLUMNS)
    return is_blocked() & ((prompt_tokens > 0) | (response_tokens > 0) | (cost > 0))


def orphan_check(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return events that reference a missing user."""
    return events.join(users, "user_id", "left_anti").select(*AUDIT_EVENTS.columns)


def orphan_departments(
    events: DataFrame, users: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return events and users that directly reference a missing department."""
    child_rows = union_all(
        df.select(
            lit(table.name).alias("source_table"),
            col(table.id_column).alias("row_id"),
            "department_id",
        )
        for table, df in ((AUDIT_EVENTS, events), (USERS, users))
    )
    return child_rows.join(departments, "department_id", "left_anti").select(
        *child_rows.columns
    )


def orphan_pii_events(findings: DataFrame, events: DataFrame) -> DataFrame:
    """Return PII findings that reference a missing event."""
    return findings.join(events, "event_id", "left_anti").select(*PII_EVENTS.columns)


def impossible_blocks(events: DataFrame) -> DataFrame:
    """Return requests that were blocked although no PII was detected."""
    violations = events.filter(is_impossible_block())
    return violations.select("event_id", "routing_decision", "pii_detected")


def cost_sanity(events: DataFrame) -> DataFrame:
    """Return cleared requests with a zero or negative cost; every model call incurs a charge."""
    return events.filter(is_cleared_without_cost()).select(
        "event_id", "routing_decision", *USAGE_COLUMNS
    )


def blocked_with_usage(events: DataFrame) -> DataFrame:
    """Return blocked requests with token usage or cost, which may have reached the model."""
    violations = events.filter(is_blocked_with_usage())
    return violations.select("event_id", "user_id", "department_id", *USAGE_COLUMNS)


def pii_flag_mismatches(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Return events whose PII flag, findings and decision conflict, with the first failed check."""
    finding_counts = findings.groupBy("event_id").agg(count("*").alias("finding_count"))
    is_flagged = col("pii_detected") != 0
    has_findings = isnotnull("finding_count")
    mismatch_flags = {
        "flag_without_findings": is_flagged & ~has_findings,
        "findings_without_flag": ~is_flagged & has_findings,
        "cleared_with_pii": is_flagged & is_cleared(),
    }
    return (
        events.join(finding_counts, "event_id", "left")
        .select(
            "event_id",
            "pii_detected",
            "routing_decision",
            zeroifnull("finding_count").alias("finding_count"),
            first_matching_flag_name(mismatch_flags).alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def cost_recompute_audit(
    events: DataFrame, prices: TokenPrices = LIST_PRICES
) -> DataFrame:
    """Return events whose stored cost differs from the cost recomputed from token counts."""
    expected_cost = compute_cost(col("prompt_tokens"), col("response_tokens"), prices)
    return events.filter(col("cost_usd") != expected_cost).select(
        "event_id",
        "department_id",
        "cost_usd",
        expected_cost.alias("expected_cost"),
        (col("cost_usd") - expected_cost).cast(MONEY_TYPE).alias("difference"),
    )


def query_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that reference a missing user."""
    return orphan_check(*read_tables(spark, data_dir, AUDIT_EVENTS, USERS))


def query_orphan_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events and users that reference a missing department."""
    return orphan_departments(
        *read_tables(spark, data_dir, AUDIT_EVENTS, USERS, DEPARTMENTS)
    )


def query_orphan_pii_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII findings that reference a missing event."""
    return orphan_pii_events(*read_tables(spark, data_dir, PII_EVENTS, AUDIT_EVENTS))


def query_impossible_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests that were blocked although no PII was detected."""
    return impossible_blocks(read_table(spark, data_dir, AUDIT_EVENTS))


def query_cost_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleared requests with a zero or negative cost."""
    return cost_sanity(read_table(spark, data_dir, AUDIT_EVENTS))


def query_blocked_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocked requests whose usage suggests that they reached the model."""
    return blocked_with_usage(read_table(spark, data_dir, AUDIT_EVENTS))


def query_pii_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events whose PII flag, findings and routing decision are inconsistent."""
    return pii_flag_mismatches(*read_tables(spark, data_dir, AUDIT_EVENTS, PII_EVENTS))


def query_cost_recompute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events whose stored cost differs from the list price of their tokens."""
    return cost_recompute_audit(read_table(spark, data_dir, AUDIT_EVENTS))
