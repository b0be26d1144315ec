"""Backfill the star schema up to its watermark from the raw log it was loaded from."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from promptaudit.operators.frames import value_range
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.rawlog.rows import QUARANTINE, parse_log_rows
from promptaudit.session import run_concurrently
from promptaudit.sources.following import deduplicate_batch
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    PII_EVENTS,
    REQUEST_LOGS,
    STAR_TABLES,
)
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import Store, copy_tables, read_table
from promptaudit.star.load import add_dimensions, add_findings, highest_finding_id
from promptaudit.validation.log_checks import log_star_reconciliation


def backfill_star(spark: SparkSession, log_dir: str, star_dir: str) -> DataFrame:
    """Insert events missing from the star schema and correct those that differ from the log.

    Their findings are replaced, and invalid log rows are quarantined once. Everything else is
    preserved, including events absent from the log. Returns every event with its `finding_count`
    and `merge_result`.
    """
    star = Store(spark, star_dir)
    log = read_table(spark, log_dir, REQUEST_LOGS)
    departments, users, events, _ = map(star.require, STAR_TABLES)
    _, max_id = value_range(events, "event_id")
    mismatches = log_star_reconciliation(log, events, users, departments).filter(
        "status != 'equal'"
    )
    parsed = materialize(
        parse_log_rows(log.filter(col("id") <= max_id)).join(mismatches, "event_id")
    )
    valid_rows = parsed.filter(isnull("rejected"))
    merge_result = when(col("status") == "different", "updated").otherwise("inserted")
    repairs = broadcast_if_small(
        valid_rows.select(
            "event_id", "differing_fields", merge_result.alias("merge_result")
        )
    )

    def repair_events() -> None:
        existing = events.join(repairs, "event_id")
        corrected = _preserve_matching_keys(add_dimensions(star, valid_rows), existing)
        star.remove(AUDIT_EVENTS, repairs.select("event_id"))
        star.append(AUDIT_EVENTS, corrected)

    def repair_findings() -> None:
        after_id = highest_finding_id(star)
        star.remove(PII_EVENTS, repairs.select("event_id"))
        add_findings(star, valid_rows, after_id)

    rejects = parsed.filter(isnotnull("rejected")).select("rejected.*")
    new_rejects = deduplicate_batch(star, rejects, "id", [QUARANTINE])
    run_concurrently(
        spark,
        [repair_events, repair_findings, partial(star.append, QUARANTINE, new_rejects)],
    )
    star.commit()

    return (
        star.read(AUDIT_EVENTS)
        .join(star.read(PII_EVENTS).groupBy("event_id").count(), "event_id", "left")
        .join(repairs, "event_id", "left")
        .select(
            *AUDIT_EVENTS.columns,
            zeroifnull("count").alias("finding_count"),
            coalesce("merge_result", lit("unchanged")).alias("merge_result"),
        )
    )


def _preserve_matching_keys(corrected: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep each existing foreign key whose user or department name already matches the log.

    This stops a repair from reassigning an event to another dimension row with the same name.
    """
    old_keys = existing.select(
        "event_id", struct("user_id", "department_id", "differing_fields")
    )

    def resolve_key(key_col: str, name_col: str) -> Column:
        name_matches = ~array_contains("old.differing_fields", name_col)
        return when(name_matches, col(f"old.{key_col}")).otherwise(col(key_col))

    return corrected.join(
        old_keys.toDF("event_id", "old"), "event_id", "left"
    ).withColumns(
        {
            "user_id": resolve_key("user_id", "username"),
            "department_id": resolve_key("department_id", "department_name"),
        }
    )


def query_star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the star schema in `data_dir` from its log and report the changes."""
    star_dir = new_folder(spark, "star")
    copy_tables(spark, data_dir, star_dir, STAR_TABLES)
    return backfill_star(spark, data_dir, star_dir)
