"""Streaming jobs recover from failures and handle late and duplicate rows."""

import shutil
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest

from promptaudit.crosscheck import load_crosscheck_sql
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    MODEL_REPLIES,
    PII_EVENTS,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
    USERS,
)
from promptaudit.sources.store import read_table
from promptaudit.star.load import load_star_increment
from promptaudit.star.usage_summary import USAGE_SUMMARY
from promptaudit.streaming import (
    block_bursts,
    cost_alerts,
    live_usage,
    offender_alerts,
    reply_matching,
    scan_route,
    star_load,
)
from tests.building import (
    NOON,
    department,
    event,
    log_row,
    reply,
    request,
    stopped_at_commit,
    read_stored_rows,
    user,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a helper that runs a job on two batches, failing and restarting it on the second."""

    def run_with_restart(start_job, first_batch, second_batch):
        feed_dir = write_tables(tmp_path / "feed", first_batch)
        out_dir = str(tmp_path / "out")
        start_job(spark, feed_dir, out_dir).awaitTermination()
        write_tables(feed_dir, second_batch)
        with stopped_at_commit():
            start_job(spark, feed_dir, out_dir).awaitTermination()
        start_job(spark, feed_dir, out_dir).awaitTermination()
        return out_dir

    return run_with_restart


def test_requests_are_routed_exactly_once(spark, interrupted):
    # The SSN is synthetic test data.
    requests = [request(1), request(2, "123-45-6789"), request(3, None)]
    batches = {PROMPT_REQUESTS: requests}, {PROMPT_REQUESTS: [*requests, request(0)]}
    out_dir = interrupted(scan_route.start_scan_route, *batches)
    routed = scan_route.routed_requests(spark, out_dir).select(
        "request_id", "log_action"
    )
    assert_same_rows(routed, [(0, "CLEARED"), (1, "CLEARED"), (2, "BLOCKED")])
    assert read_table(spark, out_dir, scan_route.QUARANTINED_REQUESTS).count() == 1


def test_replies_match_requests_regardless_of_arrival_order(spark, interrupted):
    out_dir = interrupted(
        reply_matching.start_reply_matching,
        {
            PROMPT_REQUESTS: [request(1), request(2)],
            MODEL_REPLIES: [reply(8, 1), reply(9, 3)],
        },
        {
            PROMPT_REQUESTS: [request(3)],
            MODEL_REPLIES: [
                reply(7, 1),
                reply(6, 2, replied_at=minutes_after_noon(11)),
            ],
        },
    )
    outcomes = read_table(spark, out_dir, reply_matching.REQUEST_OUTCOMES)
    expected = [(1, "answered", 7), (2, "timed_out", None), (3, "answered", 9)]
    assert_same_rows(outcomes.select("request_id", "status", "reply_id"), expected)


def test_streaming_star_load_keeps_surrogate_keys_stable(spark, interrupted):
    first_rows = [log_row(1, user_id="z", pii_detected="SSN")]
    second_rows = [
        *first_rows,
        log_row(2, user_id="a"),
        log_row(3, user_id="z", department="Audit"),
    ]
    out_dir = interrupted(
        star_load.start_star_load,
        {REQUEST_LOGS: first_rows},
        {REQUEST_LOGS: second_rows},
    )
    events = star_load.loaded_events(spark, out_dir).drop("event_timestamp", "cost_usd")
    expected = [
        (1, 1, "z", 1, "Legal", "Legal", 1),
        (2, 2, "a", 1, "Legal", "Legal", 0),
        (3, 1, "z", 2, "Audit", "Legal", 0),
    ]
    assert_same_rows(events, expected)


def test_batch_load_skips_rows_loaded_by_stream(spark, tmp_path):
    log_dir = write_tables(
        tmp_path / "log", {REQUEST_LOGS: [log_row(1, pii_detected="SSN")]}
    )
    star_dir = str(tmp_path / "star")
    load_star_increment(spark, log_dir, star_dir)
    write_tables(log_dir, {REQUEST_LOGS: [log_row(2)]})
    star_load.start_star_load(spark, log_dir, star_dir).awaitTermination()
    write_tables(log_dir, {REQUEST_LOGS: [log_row(3, pii_detected="Email")]})
    assert_same_rows(
        load_star_increment(spark, log_dir, star_dir).select("event_id"), [(3,)]
    )
    findings = read_table(spark, star_dir, PII_EVENTS).select(
        "pii_event_id", "event_id"
    )
    assert_same_rows(findings, [(1, 1), (2, 3)])


def test_tables_restored_without_their_checkpoint_catch_up(spark, tmp_path):
    feed_dir = write_tables(tmp_path / "feed", {AUDIT_EVENTS: [event(1)]})
    out_dir = str(tmp_path / "out")
    restored_dir = str(tmp_path / "restored")
    live_usage.start_daily_usage(spark, feed_dir, out_dir).awaitTermination()
    shutil.copytree(out_dir, restored_dir, ignore=shutil.ignore_patterns("_stream"))
    write_tables(feed_dir, {AUDIT_EVENTS: [event(2)]})
    live_usage.start_daily_usage(spark, feed_dir, restored_dir).awaitTermination()
    assert read_table(spark, restored_dir, USAGE_SUMMARY).first().total_requests == 2


def test_daily_usage_counts_late_events_and_ignores_duplicates(spark, interrupted):
    later_ts = NOON + timedelta(days=90)
    batches = {AUDIT_EVENTS: [event(1), event(2, later_ts)]}, {
        AUDIT_EVENTS: [event(1), event(3)]
    }
    summary = read_table(
        spark, interrupted(live_usage.start_daily_usage, *batches), USAGE_SUMMARY
    )
    expected = [(NOON.date(), 2), (later_ts.date(), 1)]
    assert_same_rows(summary.select("event_date", "total_requests"), expected)


def test_hourly_state_persists_across_restarts(spark, interrupted):
    batches = {AUDIT_EVENTS: [event(1)]}, {
        AUDIT_EVENTS: [event(2, minutes_after_noon(59), "BLOCKED")]
    }
    out_dir = interrupted(live_usage.start_hourly_decisions, *batches)
    assert_same_rows(
        read_table(spark, out_dir, live_usage.HOURLY_DECISIONS), [(NOON, 2, 1, 1)]
    )


def test_fourth_blocked_event_raises_alert_in_seven_sliding_windows(
    spark, interrupted, tmp_path
):
    star_dir = write_tables(
        tmp_path / "star", {USERS: [user(1)], DEPARTMENTS: [department(1)]}
    )
    events = [event(event_id, NOON, "BLOCKED") for event_id in range(4)]
    start_job = partial(offender_alerts.start_repeat_offenders, star_dir=star_dir)
    out_dir = interrupted(
        start_job, {AUDIT_EVENTS: events[:3]}, {AUDIT_EVENTS: events[2:]}
    )
    alerts = read_table(spark, out_dir, offender_alerts.OFFENDER_ALERTS)
    expected = [(NOON.date() - timedelta(days=days_ago), 4) for days_ago in range(7)]
    assert_same_rows(alerts.select("window_start", "blocked_count"), expected)


def test_department_history_persists_across_restarts(spark, interrupted):
    first_rows = [event(1, cost="1"), event(2, cost="2")]
    second_rows = [
        first_rows[1],
        event(3, cost="3"),
        event(4, cost="4.000001"),
        event(4, cost="4.000001"),
    ]
    batches = {AUDIT_EVENTS: first_rows}, {AUDIT_EVENTS: second_rows}
    out_dir = interrupted(cost_alerts.start_cost_outliers, *batches)
    alerts = read_table(spark, out_dir, cost_alerts.COST_ALERTS)
    assert_same_rows(
        alerts.select("event_id", "prior_events", "prior_avg_cost"), [(4, 3, 2.0)]
    )
    assert (
        read_table(spark, out_dir, cost_alerts.DEPARTMENT_HISTORY).first().events == 4
    )


def test_late_blocked_event_merges_two_bursts(spark, interrupted):
    events = [
        event(n, minutes_after_noon(n), "BLOCKED") for n in (0, 1, 2, 3, 23, 24, 25, 26)
    ]
    late_events = [event(99, minutes_after_noon(13), "BLOCKED"), events[0]]
    batches = {AUDIT_EVENTS: events}, {AUDIT_EVENTS: late_events}
    out_dir = interrupted(block_bursts.start_block_bursts, *batches)
    assert_same_rows(
        block_bursts.current_bursts(spark, out_dir),
        [(1, NOON, minutes_after_noon(26), 9)],
    )


def test_streaming_star_load_includes_all_valid_rows(spark, any_dir):
    events = star_load.query_stream_star_load(spark, any_dir)
    events_without_keys = events.drop("user_id", "department_id")
    assert_matches_sql(
        events_without_keys, load_crosscheck_sql("loaded_events"), any_dir
    )
    rows = events.collect()
    for key, name in (("user_id", "username"), ("department_id", "department_name")):
        pairs = {(row[key], row[name]) for row in rows}
        assert (
            len(pairs)
            == len({row[key] for row in rows})
            == len({row[name] for row in rows})
        )


def test_hourly_counts_include_all_events_within_watermark(spark, any_dir):
    on_time_counts = Counter()
    total_counts = Counter()
    max_event_ts = datetime.min
    for row in sorted(
        read_stored_rows(any_dir, AUDIT_EVENTS), key=lambda row: row["event_id"]
    ):
        event_ts = row["event_timestamp"]
        hour = event_ts.replace(minute=0, second=0, microsecond=0)
        group_keys = [(hour, None), (hour, row["routing_decision"])]
        total_counts.update(group_keys)
        on_time_counts.update(
            group_keys if max_event_ts - event_ts < timedelta(hours=24) else []
        )
        max_event_ts = max(max_event_ts, event_ts)

    hourly_rows = live_usage.query_stream_hourly_decisions(spark, any_dir).collect()
    hour_starts = {row.hour_start for row in hourly_rows}
    assert len(hour_starts) == len(hourly_rows)
    assert (
        {hour for hour, _ in on_time_counts}
        <= hour_starts
        <= {hour for hour, _ in total_counts}
    )
    for hour, *counts in hourly_rows:
        for decision, count in zip((None, "BLOCKED", "CLEARED"), counts):
            assert (
                on_time_counts[hour, decision] <= count <= total_counts[hour, decision]
            )
