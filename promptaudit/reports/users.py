"""Reports on user activity over time.

Events are skewed by user: a single service account can make a third of all requests. These reports
therefore avoid putting all of a user's events in one window partition.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from promptaudit.functions.events import (
    blocked_count,
    is_blocked,
    is_cleared,
    sum_columns,
    total_cost,
    total_events,
)
from promptaudit.functions.money import MONEY_FRACTION_TYPE
from promptaudit.functions.times import duration_seconds, interval
from promptaudit.operators.frames import cast_to_double
from promptaudit.operators.running import with_running
from promptaudit.operators.spans import merge_spans, aggregate_spans_by_slot
from promptaudit.sources.schemas import AUDIT_EVENTS, PII_EVENTS, USERS
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import publish, read_table, read_tables

SESSION_GAP = timedelta(minutes=30)
RETRY_PERIOD = timedelta(minutes=10)


def user_risk_profile(
    users: DataFrame, events: DataFrame, findings: DataFrame
) -> DataFrame:
    """Build one compliance record per user with activity, blocks, spend and PII findings."""
    activity = events.groupBy("user_id").agg(
        total_events(),
        blocked_count(),
        total_cost(),
        F.max(when(is_blocked(), col("event_timestamp"))).alias("last_blocked_at"),
    )
    pii_summary = (
        findings.join(events.select("event_id", "user_id"), "event_id")
        .groupBy("user_id", "pii_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("finding_count"),
            min_by("pii_type", struct(-col("count"), "pii_type")).alias("top_pii_type"),
        )
    )
    metric_columns = ("total_events", "blocked_count", "total_cost", "finding_count")
    profiles = (
        users.join(activity, "user_id", "left")
        .join(pii_summary, "user_id", "left")
        .withColumns({name: zeroifnull(name) for name in metric_columns})
        .select(
            "user_id", "username", *metric_columns, "last_blocked_at", "top_pii_type"
        )
    )
    return cast_to_double(profiles, "total_cost")


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events. Inactivity longer than `gap` starts a new session.

    Summing the full cost needs a decimal precision above 18, which Spark shuffles as a 24-byte
    field. Summing whole and fractional dollars separately is still exact and takes 8 bytes each.
    """
    dollars = col("cost_usd").cast("bigint")
    fraction = (col("cost_usd") - dollars).cast(MONEY_FRACTION_TYPE)
    split_costs = events.withColumns({"cost_usd": fraction, "dollars": dollars})
    measures = [total_events(), blocked_count(), total_cost(), *sum_columns("dollars")]
    slots = aggregate_spans_by_slot(
        split_costs, "user_id", "event_timestamp", gap, measures
    )
    sessions = merge_spans(slots, "user_id", gap).withColumnRenamed(
        "span_no", "session_no"
    )
    sessions = sessions.withColumn("total_cost", col("total_cost") + col("dollars"))
    return cast_to_double(sessions.drop("dollars"), "total_cost")


def cleared_after_block(
    events: DataFrame, max_gap: timedelta = RETRY_PERIOD
) -> DataFrame:
    """Find blocked requests followed within `max_gap` by a cleared request from the same user.

    This pattern suggests a reworded prompt. The forward as-of join is implemented as a running
    minimum over each user's events in reverse order. Cleared events sort first on timestamp ties,
    so they never count as following a block with the same timestamp.
    """
    decisions = events.filter(is_blocked() | is_cleared()).select(
        "user_id", "event_timestamp", is_blocked().alias("blocked"), "event_id"
    )
    cleared_event = when(~col("blocked"), struct("event_timestamp", "event_id"))
    paired = with_running(
        decisions,
        ["event_timestamp", "blocked", "event_id"],
        {"follower": (F.min, cleared_event)},
        per="user_id",
        backwards=True,
    )
    blocked_at = col("event_timestamp")
    cleared_at = col("follower.event_timestamp")
    return paired.filter(
        col("blocked") & (cleared_at <= blocked_at + interval(max_gap))
    ).select(
        col("event_id").alias("blocked_event_id"),
        "user_id",
        col("follower.event_id").alias("cleared_event_id"),
        duration_seconds(cleared_at - blocked_at).alias("gap_seconds"),
    )


def user_department_history(events: DataFrame) -> DataFrame:
    """Collapse each user's consecutive events in a department into validity periods (SCD type 2).

    The first pass finds the events that start a period and their row offsets. The second pass ends
    each period at the start of the next, with one sentinel row per user for the last period.
    """
    sort_columns = ["event_timestamp", "event_id"]
    with_previous = with_running(
        events.select("user_id", "department_id", *sort_columns),
        sort_columns,
        {
            "previous": (F.max, struct(*sort_columns, "department_id")),
            "offset": (F.sum, lit(1)),
        },
        per="user_id",
    )
    period_starts = with_previous.filter(
        ~col("department_id").eqNullSafe(col("previous.department_id"))
    ).select(
        "user_id",
        zeroifnull("offset").alias("offset"),
        "department_id",
        "event_timestamp",
    )
    sentinels = events.groupBy("user_id").agg(count("*").alias("offset"))
    period_ends = with_running(
        materialize(period_starts.unionByName(sentinels, allowMissingColumns=True)),
        ["offset"],
        {
            "period": (F.max, struct("offset", "department_id", "event_timestamp")),
            "period_no": (F.sum, lit(1)),
        },
        per="user_id",
    )
    return period_ends.filter(isnotnull("period")).select(
        "user_id",
        "period_no",
        "period.department_id",
        col("period.event_timestamp").alias("valid_from"),
        col("event_timestamp").alias("valid_to"),
        (col("offset") - col("period.offset")).alias("event_count"),
    )


def publish_department_history(
    spark: SparkSession, star_dir: str, out_dir: str
) -> DataFrame:
    """Refresh the history table in `out_dir`."""
    history = user_department_history(read_table(spark, star_dir, AUDIT_EVENTS))
    return publish(history, f"{out_dir}/user_department_history.parquet")


def query_user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one compliance risk profile per user."""
    return user_risk_profile(
        *read_tables(spark, data_dir, USERS, AUDIT_EVENTS, PII_EVENTS)
    )


def query_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with event count, blocked count and cost."""
    return user_sessions(read_table(spark, data_dir, AUDIT_EVENTS))


def query_cleared_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked requests followed by a cleared request within the retry period."""
    return cleared_after_block(read_table(spark, data_dir, AUDIT_EVENTS))


def query_user_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's department history."""
    return publish_department_history(spark, data_dir, new_folder(spark, "history"))
