"""Star schema helpers for reports: date-range reads and dimension joins."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promptaudit.operators.frames import value_range
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, USERS
from promptaudit.sources.store import DAY, Store, read_tables


def join_dimensions(
    df: DataFrame, users: DataFrame, departments: DataFrame
) -> DataFrame:
    """Inner-join the user and department dimensions, using each row's own `department_id`.

    Reports aggregate by key before calling this to avoid join skew: a service account then
    contributes one row instead of a third of the input.
    """
    return df.join(users.drop("department_id"), "user_id").join(
        departments, "department_id"
    )


def read_events_and_dimensions(spark: SparkSession, star_dir: str) -> list[DataFrame]:
    return read_tables(spark, star_dir, AUDIT_EVENTS, USERS, DEPARTMENTS)


def read_events_between(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Read events in an inclusive date range, pruning all other date partitions."""
    return store.require(AUDIT_EVENTS, col(DAY).between(start_date, end_date))


def latest_event_date(store: Store) -> date | None:
    """Return the latest event date, scanning only unpartitioned files and the latest partition."""
    latest_partition = store.last_day(AUDIT_EVENTS)
    recent_events = store.require(
        AUDIT_EVENTS, col(DAY) >= latest_partition if latest_partition else None
    )
    _, max_timestamp = value_range(recent_events, "event_timestamp")
    return max_timestamp and max_timestamp.date()


def read_recent_events(store: Store, period: timedelta) -> DataFrame:
    """Read events for every date that overlaps the `period` ending at the latest event."""
    end_date = latest_event_date(store) or date.today()
    return read_events_between(store, end_date - period, end_date)
