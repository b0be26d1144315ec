"""Load the raw log into the star schema, as a full refresh or incrementally.

A load's tables, quarantined rows and watermark become visible in a single atomic commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit

from promptaudit.operators.frames import union_all, value_range
from promptaudit.rawlog.rows import QUARANTINE, parse_log_rows
from promptaudit.session import run_concurrently
from promptaudit.sources.following import (
    HIGHEST_ID,
    advance_watermarks,
    deduplicate_batch,
    is_unprocessed,
)
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    PII_EVENTS,
    REQUEST_LOGS,
    STAR_TABLES,
    USERS,
    Table,
)
from promptaudit.sources.scratch import materialize_measured, new_folder
from promptaudit.sources.store import Store, copy_tables, read_tables
from promptaudit.star import build
from promptaudit.validation.constraints import verify_star

# Tracking the max finding id avoids scanning all existing findings on each incremental load.
FINDING_WATERMARK = "highest_finding_id"


def parse_new_rows(star: Store, log: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the parsed log rows not yet loaded or quarantined, along with their max id."""
    return _materialize_parsed_rows(
        deduplicate_batch(
            star, parse_log_rows(log), "event_id", [AUDIT_EVENTS, QUARANTINE]
        )
    )


def _materialize_parsed_rows(parsed: DataFrame) -> tuple[DataFrame, int | None]:
    """Checkpoint the parsed rows and return them with their max id.

    All tables derive from these rows, which omit the raw text, so the log is read and parsed once.
    """
    rows, (max_id,) = materialize_measured(parsed, F.max("event_id"))
    return rows, max_id


def add_dimensions(star: Store, valid_rows: DataFrame) -> DataFrame:
    """Append new departments and users from `valid_rows`, and return the rows as fact rows."""
    occurrences = build.get_first_occurrences(valid_rows)

    def add_departments() -> DataFrame:
        star.append(
            DEPARTMENTS,
            build.build_new_departments(occurrences, star.read(DEPARTMENTS)),
        )
        return build.build_department_lookup(star.read(DEPARTMENTS))

    department_lookup, new_users = run_concurrently(
        star.spark,
        [
            add_departments,
            lambda: build.assign_new_user_ids(occurrences, star.read(USERS)),
        ],
    )
    star.append(USERS, build.build_new_users(new_users, department_lookup))
    return build.build_events(
        valid_rows, build.build_user_lookup(star.read(USERS)), department_lookup
    )


def highest_finding_id(star: Store) -> int:
    if FINDING_WATERMARK in star.marks:
        return star.marks[FINDING_WATERMARK]
    return value_range(star.read(PII_EVENTS), "pii_event_id")[1] or 0


def add_findings(star: Store, valid_rows: DataFrame, after_id: int) -> None:
    new_findings = star.append(PII_EVENTS, build.build_findings(valid_rows, after_id))
    star.marks[FINDING_WATERMARK] = after_id + new_findings.count()


def extend_star(star: Store, parsed: DataFrame) -> DataFrame:
    """Append parsed log rows without committing, and return the new events as stored.

    New departments and users are written before the events that reference their keys. Findings and
    rejected rows depend on neither and are written concurrently.
    """
    valid_rows = parsed.filter(isnull("rejected")).drop("rejected")
    rejects = parsed.filter(isnotnull("rejected")).select("rejected.*")
    events, _, _ = run_concurrently(
        star.spark,
        [
            lambda: star.append(AUDIT_EVENTS, add_dimensions(star, valid_rows)),
            lambda: add_findings(star, valid_rows, highest_finding_id(star)),
            lambda: star.append(QUARANTINE, rejects),
        ],
    )
    return events


def load_star(spark: SparkSession, log_dir: str, star_dir: str) -> None:
    """Rebuild the star schema from the entire raw log.

    Readers see the previous version until the new one is complete and has passed validation.
    """
    log = Store(spark, log_dir)
    star = Store(spark, star_dir)
    parsed, max_id = _materialize_parsed_rows(parse_log_rows(log.require(REQUEST_LOGS)))
    star.start_over(*STAR_TABLES, QUARANTINE)
    extend_star(star, parsed)
    verify_star(star)
    star.marks |= advance_watermarks(log, star.marks, max_id)
    star.commit()


def load_star_increment(spark: SparkSession, log_dir: str, star_dir: str) -> DataFrame:
    """Append the log rows past the star schema's watermark and return the appended events.

    If the log is written by numbered loads, rows added since the last run are also included,
    regardless of id. Existing rows and keys never change. A missing watermark defaults to the max
    event id.
    """
    log = Store(spark, log_dir)
    star = Store(spark, star_dir)
    if star.marks.get(HIGHEST_ID) is None:
        _, star.marks[HIGHEST_ID] = value_range(star.read(AUDIT_EVENTS), "event_id")
    new_rows = log.require(REQUEST_LOGS, is_unprocessed(log, REQUEST_LOGS, star.marks))
    parsed, max_id = parse_new_rows(star, new_rows)
    if max_id is None:
        return AUDIT_EVENTS.empty(spark)
    events = extend_star(star, parsed)
    star.marks |= advance_watermarks(log, star.marks, max_id)
    star.commit()
    return events


def row_counts(
    spark: SparkSession, star_dir: str, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return the row count of each stored table."""
    return union_all(
        df.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in zip(tables, read_tables(spark, star_dir, *tables))
    )


def query_star_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into a new star schema and return row counts, including the quarantine."""
    star_dir = new_folder(spark, "star")
    load_star(spark, data_dir, star_dir)
    return row_counts(spark, star_dir, (*STAR_TABLES, QUARANTINE))


def query_star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a copy of the star schema in `data_dir` and return the appended events."""
    star_dir = new_folder(spark, "star")
    copy_tables(spark, data_dir, star_dir, STAR_TABLES)
    return load_star_increment(spark, data_dir, star_dir)


def query_star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each star schema table."""
    return row_counts(spark, data_dir)
