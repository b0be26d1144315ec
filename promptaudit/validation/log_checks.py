"""Raw log checks: internal consistency, PII label drift and star schema reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from promptaudit.functions import pii
from promptaudit.functions.events import (
    BLOCKED,
    CLEARED,
    BLOCKED_RESPONSE,
    decision_from_hits,
    is_blocked,
    is_cleared,
)
from promptaudit.functions.flags import first_matching_flag_name, matching_flag_names
from promptaudit.rawlog.rows import map_to_star_columns
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, REQUEST_LOGS, USERS
from promptaudit.sources.store import read_table, read_tables

RECONCILED_FIELDS = (
    "event_timestamp",
    "username",
    "department_name",
    "pii_detected",
    "routing_decision",
    "prompt_tokens",
    "response_tokens",
    "cost_usd",
)


def raw_log_consistency(log: DataFrame) -> DataFrame:
    """Return one row per log row and violated rule, for fields not loaded into the star schema.

    A rule is skipped if a numeric field or action that it depends on is null.
    """
    pii_count = col("pii_count")
    expected_action = when(pii_count > 0, BLOCKED).when(pii_count <= 0, CLEARED)
    has_response = coalesce(~col("ai_response").isin("", BLOCKED_RESPONSE), lit(False))
    violation_flags = {
        "count_mismatch": pii_count
        != array_size(pii.parse_labels(col("pii_detected"))),
        "action_mismatch": col("log_action") != expected_action,
        "total_mismatch": col("total_tokens")
        != col("input_tokens") + col("output_tokens"),
        "blocked_with_response": is_blocked("log_action") & has_response,
        "cleared_without_response": is_cleared("log_action") & ~has_response,
    }
    return log.select(
        "id", explode(matching_flag_names(violation_flags)).alias("rule_name")
    )


def rescan_drift(log: DataFrame) -> DataFrame:
    """Return logged prompts that the current PII rules label differently.

    `leaked` flags prompts that were sent to the model but would now be blocked.
    """
    prompts = log.filter(isnotnull("original_input"))
    logged_labels = pii.parse_labels(col("pii_detected"))
    current_labels = pii.labels(col("hits"))
    return (
        pii.with_pii_hits(prompts, "original_input")
        .select(
            "id",
            sort_array(array_except(current_labels, logged_labels)).alias(
                "added_labels"
            ),
            sort_array(array_except(logged_labels, current_labels)).alias(
                "dropped_labels"
            ),
            "log_action",
            decision_from_hits(col("hits")).alias("new_action"),
            (col("log_action").eqNullSafe(CLEARED) & (col("hits") != 0)).alias(
                "leaked"
            ),
        )
        .filter(array_size("added_labels") + array_size("dropped_labels") > 0)
    )


def log_star_reconciliation(
    log: DataFrame, events: DataFrame, users: DataFrame, departments: DataFrame
) -> DataFrame:
    """Reconcile the log and star schema field by field, from the min log id to the max event id.

    Both bounds are pushed down to the Parquet scans, so only the overlapping range is shuffled.
    """
    min_log_id = log.agg(F.min("id")).scalar()
    max_event_id = events.agg(F.max("event_id")).scalar()
    fields = struct(*RECONCILED_FIELDS)
    log_records = map_to_star_columns(log.filter(col("id") <= max_event_id)).select(
        "event_id", fields.alias("log")
    )
    star_records = (
        events.filter(col("event_id") >= min_log_id)
        .join(users.select("user_id", "username"), "user_id", "left")
        .join(departments, "department_id", "left")
        .select("event_id", fields.alias("star"))
    )
    in_both = isnotnull("log") & isnotnull("star")
    mismatch_flags = {
        name: in_both & coalesce(col("log")[name] != col("star")[name], lit(True))
        for name in RECONCILED_FIELDS
    }
    statuses = {
        "missing_in_star": isnull("star"),
        "missing_in_log": isnull("log"),
        "different": array_size("differing_fields") > 0,
        "equal": lit(True),
    }
    return (
        log_records.join(star_records, "event_id", "full")
        .withColumn("differing_fields", matching_flag_names(mismatch_flags))
        .select(
            "event_id",
            first_matching_flag_name(statuses).alias("status"),
            "differing_fields",
        )
    )


def query_raw_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report internally inconsistent log rows and the rules they violate."""
    return raw_log_consistency(read_table(spark, data_dir, REQUEST_LOGS))


def query_rescan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged prompts that the current PII rules label differently."""
    return rescan_drift(read_table(spark, data_dir, REQUEST_LOGS))


def query_log_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the star schema against its source log."""
    tables = read_tables(
        spark, data_dir, REQUEST_LOGS, AUDIT_EVENTS, USERS, DEPARTMENTS
    )
    return log_star_reconciliation(*tables)
