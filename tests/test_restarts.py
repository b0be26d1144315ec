"""Batch jobs recover from failures and can be rerun without losing or duplicating rows.

All prompts and identifiers here are synthetic test data.
"""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from promptaudit.intake.request_log import (
    AWAITING_REPLY,
    QUARANTINED_REQUESTS,
    run_intake,
)
from promptaudit.plans.end_to_end import run_end_to_end
from promptaudit.rawlog import archive, retention
from promptaudit.rawlog.rows import QUARANTINE
from promptaudit.reports import blocks, spend
from promptaudit.sources import store
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    MODEL_REPLIES,
    PII_EVENTS,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
    STAR_TABLES,
    USERS,
    Table,
)
from promptaudit.sources.store import Store, read_table
from promptaudit.star import backfill, load, usage_summary, users_upsert
from promptaudit.validation import constraints
from tests.building import (
    NOON,
    department,
    event,
    finding,
    create_dataframe,
    log_row,
    reply,
    request,
    stopped_at_commit,
    user,
    write_tables,
)
from tests.comparing import assert_same_rows


def column(spark, data_dir, table, column_name):
    return sorted(
        row[column_name] for row in read_table(spark, data_dir, table).collect()
    )


def star_rows(spark, star_dir):
    return [
        sorted(read_table(spark, star_dir, table).collect()) for table in STAR_TABLES
    ]


def get_file_mtimes(base_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(base_dir).rglob("*")
        if path.is_file()
    }


def test_intake_logs_each_request_once_and_waits_for_replies(spark, tmp_path):
    requests = [
        request(1),
        request(1),
        request(2),
        request(3, None),
        request(4, "123-45-6789"),
    ]
    first_dir = write_tables(
        tmp_path / "a", {PROMPT_REQUESTS: requests, MODEL_REPLIES: [reply(9, 1)]}
    )
    log_dir = str(tmp_path / "log")
    with stopped_at_commit():
        run_intake(spark, first_dir, log_dir)
    run_intake(spark, first_dir, log_dir)
    run_intake(spark, first_dir, log_dir)
    assert column(spark, log_dir, REQUEST_LOGS, "id") == [1, 4]
    assert column(spark, log_dir, AWAITING_REPLY, "request_id") == [2]

    second_dir = write_tables(
        tmp_path / "b", {PROMPT_REQUESTS: [], MODEL_REPLIES: [reply(10, 2)]}
    )
    run_intake(spark, second_dir, log_dir)
    assert column(spark, log_dir, REQUEST_LOGS, "id") == [1, 2, 4]
    assert column(spark, log_dir, AWAITING_REPLY, "request_id") == []
    assert column(spark, log_dir, QUARANTINED_REQUESTS, "request_id") == [3]


def test_full_load_replaces_star_schema_atomically(spark, tmp_path):
    old_log_dir = write_tables(
        tmp_path / "old", {REQUEST_LOGS: [log_row(1, pii_detected="SSN")]}
    )
    new_log_dir = write_tables(
        tmp_path / "new", {REQUEST_LOGS: [log_row(2, user_id="u2")]}
    )
    star_dir = str(tmp_path / "star")
    load.load_star(spark, old_log_dir, star_dir)
    rows_before = star_rows(spark, star_dir)
    with stopped_at_commit():
        load.load_star(spark, new_log_dir, star_dir)
    assert star_rows(spark, star_dir) == rows_before

    load.load_star(spark, new_log_dir, star_dir)
    departments, users, events, findings = star_rows(spark, star_dir)
    assert (departments, users) == ([(1, "Legal", "CC1001")], [(1, "u2", 1, "Unknown")])
    assert [row.event_id for row in events] == [2] and not findings


def test_incremental_load_continues_surrogate_keys_and_is_idempotent(spark, tmp_path):
    star_tables = {
        DEPARTMENTS: [department(7)],
        USERS: [user(40, "u1", 7)],
        AUDIT_EVENTS: [event(5, user_id=40, department_id=7)],
        PII_EVENTS: [finding(90, 5)],
    }
    log_rows = [
        log_row(5),
        log_row(6, user_id="a", department="Audit", pii_detected="SSN, Email"),
        log_row(7, log_timestamp="n/a"),
    ]
    star_dir = write_tables(tmp_path / "star", star_tables)
    log_dir = write_tables(tmp_path / "log", {REQUEST_LOGS: log_rows})
    with stopped_at_commit():
        load.load_star_increment(spark, log_dir, star_dir)
    assert load.load_star_increment(spark, log_dir, star_dir).count() == 1
    assert load.load_star_increment(spark, log_dir, star_dir).count() == 0

    departments, users, events, findings = star_rows(spark, star_dir)
    assert departments == [(7, "Legal", "CC1"), (8, "Audit", "CC1008")]
    assert users == [(40, "u1", 7, "Clerk"), (41, "a", 8, "Unknown")]
    assert [(row.event_id, row.user_id) for row in events] == [(5, 40), (6, 41)]
    assert [row[:3] for row in findings] == [
        (90, 5, "SSN"),
        (91, 6, "SSN"),
        (92, 6, "Email"),
    ]
    assert column(spark, star_dir, QUARANTINE, "reasons") == [["bad_timestamp"]]


def test_backfill_is_idempotent_and_preserves_unaffected_rows(spark, tmp_path):
    star_tables = {
        DEPARTMENTS: [department(1)],
        USERS: [user(1), user(2, "u1")],
        AUDIT_EVENTS: [event(1, cost="9", user_id=2), event(4), event(5)],
        PII_EVENTS: [finding(7, 4), finding(8, 1)],
    }
    missing_row = log_row(2, user_id="new", pii_detected="Email")
    log_rows = [
        log_row(1),
        missing_row,
        log_row(3, user_id=None),
        log_row(5),
        log_row(6),
    ]
    star_dir = write_tables(tmp_path / "star", star_tables)
    log_dir = write_tables(tmp_path / "log", {REQUEST_LOGS: log_rows})
    with stopped_at_commit():
        backfill.backfill_star(spark, log_dir, star_dir)
    for expected_changes in ([(1, "updated"), (2, "inserted")], []):
        events = backfill.backfill_star(spark, log_dir, star_dir)
        changed_events = events.filter("merge_result != 'unchanged'")
        assert_same_rows(
            changed_events.select("event_id", "merge_result"), expected_changes
        )

    _, _, events, findings = star_rows(spark, star_dir)
    assert [(row.event_id, row.user_id) for row in events] == [
        (1, 2),
        (2, 3),
        (4, 1),
        (5, 1),
    ]
    assert [row[:3] for row in findings] == [(7, 4, "SSN"), (9, 2, "Email")]
    assert column(spark, star_dir, QUARANTINE, "id") == [3]


def test_all_constraint_violation_types_are_reported(spark, tmp_path):
    star_tables = {
        DEPARTMENTS: [department(1), department(2)],
        USERS: [user(1, role=None), user(2, department_id=9)],
        AUDIT_EVENTS: [
            event(1),
            event(1),
            event(1),
            event(2, user_id=9),
            event(3, user_id=None),
        ],
        PII_EVENTS: [finding(1, 1), finding(2, 9), finding(3, 9)],
    }
    star_dir = write_tables(tmp_path, star_tables)
    expected = [
        ("departments", "unique", "department_name", 2),
        ("users", "not_null", "user_role", 1),
        ("users", "foreign_key", "department_id", 1),
        ("audit_events", "unique", "event_id", 3),
        ("audit_events", "foreign_key", "user_id", 1),
        ("audit_events", "not_null", "user_id", 1),
        ("pii_events", "foreign_key", "event_id", 2),
    ]
    check_results = constraints.query_star_constraints(spark, star_dir).collect()
    assert len(check_results) == 28
    assert_same_rows([row for row in check_results if row.violations], expected)
    with pytest.raises(
        constraints.ConstraintError, match="unique on audit_events.event_id"
    ):
        constraints.verify_star(Store(spark, star_dir))


def test_pipeline_resumes_between_stages_and_accounts_for_every_request(
    spark, tmp_path
):
    requests = [request(1), request(2), request(3, None), request(4, user_id=None)]
    feed_tables = {PROMPT_REQUESTS: requests, MODEL_REPLIES: [reply(1, 1), reply(2, 4)]}
    feed_dir = write_tables(tmp_path / "feed", feed_tables)
    out_dir = str(tmp_path / "out")
    with mock.patch("promptaudit.plans.end_to_end.load_star", side_effect=OSError):
        with pytest.raises(OSError):
            run_end_to_end(spark, feed_dir, out_dir)
    report = run_end_to_end(spark, feed_dir, out_dir)
    assert_same_rows(report, [(NOON.date(), "Legal", 1, 0, 1, 0, 30, 0.00033)])
    excluded = spark.read.parquet(f"{out_dir}/report/requests_left_out.parquet")
    assert_same_rows(
        excluded, [(2, ["no_reply"]), (3, ["null_message"]), (4, ["null_user"])]
    )


def test_archive_sync_resumes_and_adds_late_rows_to_their_partition(spark, tmp_path):
    log_dir = write_tables(tmp_path / "log", {REQUEST_LOGS: [log_row(1)]})
    archive_dir = str(tmp_path / "archive")
    archive.sync_raw_log(spark, log_dir, archive_dir)
    write_tables(log_dir, {REQUEST_LOGS: [log_row(2), log_row(3, log_timestamp=None)]})
    with stopped_at_commit(2):
        archive.sync_raw_log(spark, log_dir, archive_dir)
    assert archive.read_archive(Store(spark, archive_dir)).count() == 1

    archive.sync_raw_log(spark, log_dir, archive_dir, up_to_id=2)
    archive.sync_raw_log(spark, log_dir, archive_dir)
    daily_stats = archive.archived_days(spark, archive_dir).drop("prompt_chars")
    assert_same_rows(daily_stats, [("2026-03-02", 2, 1, 2), ("unreadable", 1, 3, 3)])
    mtimes_before = get_file_mtimes(archive_dir)
    archive.sync_raw_log(spark, log_dir, archive_dir)
    assert get_file_mtimes(archive_dir) == mtimes_before


def test_retention_resumes_after_failure_and_purges_expired_text(spark, tmp_path):
    cutoff = NOON - timedelta(days=30)
    log_rows = [
        log_row(
            1,
            log_timestamp=str(cutoff - timedelta(seconds=1)),
            original_input="old secret",
        ),
        log_row(2, log_timestamp=str(cutoff)),
        log_row(3),
    ]
    log_dir = write_tables(tmp_path / "log", {REQUEST_LOGS: log_rows})
    archive_dir = str(tmp_path / "a")
    archive.sync_raw_log(spark, log_dir, archive_dir)
    with mock.patch.object(retention, "overwrite_days", side_effect=OSError):
        with pytest.raises(OSError):
            retention.apply_retention(spark, archive_dir)

    result = retention.apply_retention(spark, archive_dir)
    assert_same_rows(
        result.select("id", "expired"), [(1, True), (2, False), (3, False)]
    )
    mtimes_before = get_file_mtimes(archive_dir)
    data_files = [path for path in mtimes_before if path.suffix == ".parquet"]
    stored_rows = [pq.ParquetFile(path).read().to_pylist() for path in data_files]
    assert stored_rows and "old secret" not in str(stored_rows)
    retention.apply_retention(spark, archive_dir)
    assert get_file_mtimes(archive_dir) == mtimes_before


def test_retention_after_failed_sync_does_not_duplicate_rows(spark, tmp_path):
    log_rows = [log_row(1, log_timestamp="2025-01-01 00:00:00"), log_row(2), log_row(3)]
    log_dir = write_tables(tmp_path / "log", {REQUEST_LOGS: log_rows})
    archive_dir = str(tmp_path / "a")
    archive.sync_raw_log(spark, log_dir, archive_dir, up_to_id=2)
    with stopped_at_commit(2):
        archive.sync_raw_log(spark, log_dir, archive_dir)
    retention.apply_retention(spark, archive_dir)
    archive.sync_raw_log(spark, log_dir, archive_dir)
    assert column(spark, archive_dir, REQUEST_LOGS, "id") == [1, 2, 3]


def test_usage_summary_does_not_double_count_rows(spark, tmp_path):
    tables = {AUDIT_EVENTS: [event(1)], REQUEST_LOGS: [log_row(1), log_row(2)]}
    data_dir = write_tables(tmp_path / "data", tables)
    summary_dir = str(tmp_path / "summary")
    usage_summary.start_usage_summary(spark, data_dir, summary_dir)
    with stopped_at_commit():
        usage_summary.merge_usage_summary(spark, data_dir, summary_dir)
    for expected_result in ("updated", "unchanged"):
        merged = usage_summary.merge_usage_summary(spark, data_dir, summary_dir)
        assert_same_rows(merged, [(NOON.date(), 2, 60, 0.00066, expected_result)])


def test_user_upsert_is_atomic_and_idempotent(spark, tmp_path):
    star_dir = write_tables(
        tmp_path / "star", {DEPARTMENTS: [department(1)], USERS: [user(1)]}
    )
    csv_text = "user_id,username,department_id,user_role\n1,u1,1,Lead\n2,u2,1,Intern\n3,u3,9,Lead\n"
    Path(tmp_path, "users.csv").write_text(csv_text)
    with stopped_at_commit():
        users_upsert.upsert_users(spark, str(tmp_path), star_dir)
    assert column(spark, star_dir, USERS, "user_role") == ["Clerk"]
    for expected_results in (["updated", "inserted"], ["unchanged", "unchanged"]):
        merged = users_upsert.upsert_users(spark, str(tmp_path), star_dir)
        assert_same_rows(
            merged.select("user_id", "merge_result"), enumerate(expected_results, 1)
        )
    assert column(spark, star_dir, USERS, "user_role") == ["Intern", "Lead"]
    assert column(spark, star_dir, users_upsert.REJECTED_USER_LINES, "outcome") == [
        "orphan"
    ]


def test_rerun_does_not_duplicate_block_rate_alerts(spark, tmp_path):
    events = [
        event(0, NOON - timedelta(days=1)),
        *(event(n, NOON, "BLOCKED") for n in range(1, 5)),
    ]
    star_dir = write_tables(tmp_path / "star", {AUDIT_EVENTS: events})
    out_dir = str(tmp_path / "o")
    alert_counts = [
        blocks.raise_block_rate_alerts(spark, star_dir, out_dir).count()
        for _ in range(2)
    ]
    assert alert_counts == [1, 0]
    assert column(spark, out_dir, blocks.BLOCK_RATE_ALERTS, "blocked_count") == [4]


def test_chargeback_rerun_overwrites_only_requested_month(spark, tmp_path):
    april = datetime(2026, 4, 1)
    star_tables = {
        DEPARTMENTS: [department(1)],
        AUDIT_EVENTS: [event(1), event(2, april)],
    }
    star_dir = write_tables(tmp_path / "star", star_tables)
    out_dir = str(tmp_path / "out")
    spend.publish_chargeback(spark, star_dir, out_dir)
    write_tables(star_dir, {AUDIT_EVENTS: [event(3), event(4, april)]})
    statements = spend.publish_chargeback(spark, star_dir, out_dir, month="2026-03")
    assert_same_rows(
        statements.select("month", "total_events"), [("2026-03", 2), ("2026-04", 1)]
    )


@pytest.mark.parametrize("upserted", [False, True])
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, upserted):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    table = Table(
        "counts", {"name": "string", "n": "bigint"}, key=("name",), upserted=upserted
    )
    written = []
    for n, name in enumerate("abacaabca"):
        table_store = Store(spark, str(tmp_path))
        table_store.append(
            table, create_dataframe(spark, table, [{"name": name, "n": n}])
        )
        table_store.commit()
        written.append((name, n))
        assert_same_rows(
            table_store.read(table), dict(written).items() if upserted else written
        )
    assert len(table_store.parts(table)) == 2
