"""Build the four star schema tables from valid raw log rows.

Surrogate keys for new rows continue from the highest existing key. A full load is the special case
with no existing rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    lit,
    min_by,
    posexplode,
    zeroifnull,
)

from promptaudit.functions import pii
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.operators.running import with_running, with_row_number
from promptaudit.rawlog.rows import get_valid_rows
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, REQUEST_LOGS, USERS
from promptaudit.sources.scratch import materialize, materialize_measured
from promptaudit.sources.store import read_table

# Placeholders for cost centers and roles, which the raw log does not contain.
COST_CENTER_PREFIX = "CC"
COST_CENTER_BASE = 1000
UNKNOWN_ROLE = "Unknown"


def get_first_occurrences(rows: DataFrame) -> DataFrame:
    """Return the `first_id` per user and department, computed once for both dimensions."""
    grouped = rows.groupBy("username", "department_name")
    return materialize(grouped.agg(F.min("event_id").alias("first_id")))


def build_new_departments(occurrences: DataFrame, existing: DataFrame) -> DataFrame:
    """Build dimension rows for names not in `existing`, assigning ids in code point order."""
    names = occurrences.select("department_name").distinct()
    new_names = names.join(existing, "department_name", "left_anti")
    max_id = _max_key(existing, "department_id")
    cost_center_number = (col("department_id") + COST_CENTER_BASE).cast("string")
    return with_row_number(
        new_names, ["department_name"], "department_id", max_id
    ).select(
        "department_id",
        "department_name",
        concat(lit(COST_CENTER_PREFIX), cost_center_number).alias("cost_center"),
    )


def assign_new_user_ids(occurrences: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign ids to users not in `existing`, in code point order of username.

    A user's home department is taken from their event with the lowest id.
    """
    home_departments = occurrences.groupBy("username").agg(
        min_by("department_name", "first_id").alias("department_name")
    )
    new_users = home_departments.join(existing, "username", "left_anti")
    return with_row_number(
        new_users, ["username"], "user_id", _max_key(existing, "user_id")
    )


def build_new_users(new_users: DataFrame, department_lookup: DataFrame) -> DataFrame:
    """Build dimension rows from `assign_new_user_ids` output, looking up home department keys."""
    return new_users.join(department_lookup, "department_name").select(
        "user_id", "username", "department_id", lit(UNKNOWN_ROLE).alias("user_role")
    )


def build_department_lookup(departments: DataFrame) -> DataFrame:
    return _build_key_lookup(departments, "department_name", "department_id")


def build_user_lookup(users: DataFrame) -> DataFrame:
    return _build_key_lookup(users, "username", "user_id")


def build_events(
    rows: DataFrame, user_lookup: DataFrame, department_lookup: DataFrame
) -> DataFrame:
    """Build fact rows. Each event keeps its logged department, which may differ from its user's."""
    with_keys = rows.join(department_lookup, "department_name").join(
        user_lookup, "username"
    )
    return AUDIT_EVENTS.conform(with_keys)


def build_findings(rows: DataFrame, after_id: int = 0) -> DataFrame:
    """Build one finding per logged PII label, assigning ids by event id and then label position."""
    event_labels = rows.select(
        "event_id", pii.parse_labels(col("label_text")).alias("labels")
    )
    has_labels = array_size("labels") > 0
    flagged, (row_count,) = materialize_measured(
        event_labels.filter(has_labels), count("*")
    )
    running_aggs = {"earlier": (F.sum, array_size("labels"))}
    with_offsets = with_running(
        flagged, ["event_id"], running_aggs, row_count=row_count
    )
    finding_id = zeroifnull("earlier") + col("place") + after_id + 1
    return with_offsets.select(
        "*", posexplode("labels").alias("place", "pii_type")
    ).select(
        finding_id.alias("pii_event_id"),
        "event_id",
        "pii_type",
        lit(pii.REDACTED).alias("matched_text"),
    )


def _max_key(dimension: DataFrame, key_col: str) -> Column:
    return zeroifnull(dimension.agg(F.max(key_col)).scalar())


def _build_key_lookup(dimension: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Build a lookup from name to surrogate key, using the lowest key for duplicate names."""
    return broadcast_if_small(
        dimension.groupBy(name_col).agg(F.min(key_col).alias(key_col))
    )


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(read_table(spark, data_dir, REQUEST_LOGS))


def _build_initial_users(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the user dimension and department lookup for a full load of these rows."""
    spark = rows.sparkSession
    occurrences = get_first_occurrences(rows)
    department_lookup = build_department_lookup(
        build_new_departments(occurrences, DEPARTMENTS.empty(spark))
    )
    new_users = assign_new_user_ids(occurrences, USERS.empty(spark))
    return build_new_users(new_users, department_lookup), department_lookup


def query_build_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments that a full load of the log in `data_dir` would write."""
    return build_new_departments(
        _read_valid_rows(spark, data_dir), DEPARTMENTS.empty(spark)
    )


def query_build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that a full load of the log in `data_dir` would write."""
    users, _ = _build_initial_users(_read_valid_rows(spark, data_dir))
    return users


def query_build_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a full load of the log in `data_dir` would write."""
    rows = _read_valid_rows(spark, data_dir)
    users, department_lookup = _build_initial_users(rows)
    return build_events(rows, build_user_lookup(users), department_lookup)


def query_build_pii_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that a full load of the log in `data_dir` would write."""
    return build_findings(_read_valid_rows(spark, data_dir))
