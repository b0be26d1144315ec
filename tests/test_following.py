"""Verify that incremental and streaming jobs lose no rows, regardless of batch boundaries."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest

from promptaudit.crosscheck import load_crosscheck_sql
from promptaudit.intake.request_log import run_intake
from promptaudit.rawlog.archive import sync_raw_log
from promptaudit.rawlog.rows import QUARANTINE
from promptaudit.reports.usage import format_daily_totals, query_daily_usage
from promptaudit.sources import store
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    MODEL_REPLIES,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
)
from promptaudit.sources.store import Store, read_table
from promptaudit.star.load import load_star, load_star_increment
from promptaudit.star.usage_summary import (
    USAGE_SUMMARY,
    merge_usage_summary,
    start_usage_summary,
)
from promptaudit.streaming import (
    block_bursts,
    cost_alerts,
    live_flow,
    live_usage,
    offender_alerts,
    reply_matching,
    scan_route,
    star_load,
)
from promptaudit.streaming.runner import BATCH_BYTES_SETTING
from tests.building import (
    NOON,
    event,
    log_row,
    reply,
    request,
    settings,
    stopped_at_commit,
    read_stored_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

# The reply to request 2 does not arrive until the second batch.
LATE_REPLY = [
    {
        PROMPT_REQUESTS: [*map(request, (1, 2, 3))],
        MODEL_REPLIES: [reply(1, 1), reply(2, 3)],
    },
    {PROMPT_REQUESTS: [request(4)], MODEL_REPLIES: [reply(3, 2), reply(4, 4)]},
]


def ids(spark, data_dir, table):
    return sorted(
        row[table.id_column] for row in read_table(spark, data_dir, table).collect()
    )


def folders(tmp_path, names):
    return [str(tmp_path / name) for name in names.split()]


def table_reader(table):
    return lambda spark, data_dir: read_table(spark, data_dir, table)


@pytest.mark.parametrize("merging", [False, True])
def test_late_logged_request_reaches_all_downstream_jobs(
    spark, tmp_path, monkeypatch, merging
):
    log_dir, star_dir, archive_dir, summary_dir, archive_summary_dir = folders(
        tmp_path, "log star archive summary second"
    )
    downstream_jobs = [
        partial(load_star_increment, spark, log_dir, star_dir),
        partial(sync_raw_log, spark, log_dir, archive_dir),
        partial(merge_usage_summary, spark, log_dir, summary_dir),
        partial(merge_usage_summary, spark, archive_dir, archive_summary_dir),
    ]
    run_intake(spark, write_tables(tmp_path / "a", LATE_REPLY[0]), log_dir)
    for job in downstream_jobs:
        job()
    run_intake(spark, write_tables(tmp_path / "b", LATE_REPLY[1]), log_dir)
    if merging:
        monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
        run_intake(spark, str(tmp_path / "b"), log_dir)
        assert "merged" in Store(spark, log_dir).parts(REQUEST_LOGS)[0]
    for job, commit_number in zip(downstream_jobs, (1, 2, 1, 1)):
        with stopped_at_commit(commit_number):
            job()
        job()
        job()
    assert (
        ids(spark, star_dir, AUDIT_EVENTS)
        == ids(spark, archive_dir, REQUEST_LOGS)
        == [1, 2, 3, 4]
    )
    for out_dir in (summary_dir, archive_summary_dir):
        assert read_table(spark, out_dir, USAGE_SUMMARY).first().total_requests == 4


def test_usage_summary_resumes_from_star_load_position(spark, tmp_path):
    log_dir, star_dir, summary_dir = folders(tmp_path, "log star summary")
    run_intake(spark, write_tables(tmp_path / "a", LATE_REPLY[0]), log_dir)
    load_star(spark, log_dir, star_dir)
    start_usage_summary(spark, star_dir, summary_dir)
    run_intake(spark, write_tables(tmp_path / "b", LATE_REPLY[1]), log_dir)
    assert merge_usage_summary(spark, log_dir, summary_dir).first().total_requests == 4


def test_streams_downstream_of_intake_match_batch_report(spark, tmp_path):
    log_dir, star_dir, usage_dir = folders(tmp_path, "log star usage")
    for batch_id, batch in enumerate(LATE_REPLY):
        run_intake(spark, write_tables(tmp_path / str(batch_id), batch), log_dir)
        star_load.start_star_load(spark, log_dir, star_dir).awaitTermination()
        live_usage.start_daily_usage(spark, star_dir, usage_dir).awaitTermination()
    assert load_star_increment(spark, log_dir, star_dir).isEmpty()
    assert ids(spark, star_dir, AUDIT_EVENTS) == [1, 2, 3, 4]
    report_df = format_daily_totals(read_table(spark, usage_dir, USAGE_SUMMARY))
    assert_same_rows(report_df, query_daily_usage(spark, star_dir))


@pytest.mark.parametrize("stage", [1, 2, 3])
def test_live_flow_buffers_early_replies_and_resumes_from_any_stage(
    spark, tmp_path, stage
):
    feed_dir, out_dir = folders(tmp_path, "feed out")
    write_tables(
        feed_dir, {PROMPT_REQUESTS: [request(1)], MODEL_REPLIES: [reply(1, 2)]}
    )
    live_flow.run_live_flow(spark, feed_dir, out_dir)
    write_tables(
        feed_dir,
        {PROMPT_REQUESTS: map(request, (1, 2, 3)), MODEL_REPLIES: [reply(2, 1)]},
    )
    with stopped_at_commit(stage):
        live_flow.run_live_flow(spark, feed_dir, out_dir)
    live_flow.run_live_flow(spark, feed_dir, out_dir)
    statuses_df = live_flow.request_statuses(spark, out_dir).select(
        "request_id", "status"
    )
    assert_same_rows(statuses_df, [(1, "loaded"), (2, "loaded"), (3, "awaiting_reply")])
    assert (
        read_table(spark, f"{out_dir}/usage", USAGE_SUMMARY).first().total_requests == 2
    )


def test_live_flow_stages_run_concurrently_until_one_is_stopped(spark, tmp_path):
    feed_dir = write_tables(tmp_path / "feed", LATE_REPLY[0])
    out_dir = str(tmp_path / "out")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_flow.run_live_flow, spark, feed_dir, out_dir, every="1 second"
        )
        for _ in range(120):
            time.sleep(1)
            usage_rows = Store(spark, f"{out_dir}/usage").read(USAGE_SUMMARY).collect()
            if usage_rows or future.done():
                break
        for query in spark.streams.active[:1]:
            query.stop()
        future.result()
    assert [row.total_requests for row in usage_rows] == [
        2
    ] and not spark.streams.active


def test_incremental_load_skips_rows_already_quarantined_by_stream(spark, tmp_path):
    log_dir = write_tables(
        tmp_path / "log", {REQUEST_LOGS: [log_row(1), log_row(3, user_id=None)]}
    )
    star_dir = str(tmp_path / "star")
    star_load.start_star_load(spark, log_dir, star_dir).awaitTermination()
    load_star_increment(spark, log_dir, star_dir)
    assert ids(spark, star_dir, QUARANTINE) == [3]


STREAMS = {
    "routed_requests": (scan_route.start_scan_route, scan_route.routed_requests),
    "request_outcomes": (
        reply_matching.start_reply_matching,
        table_reader(reply_matching.REQUEST_OUTCOMES),
    ),
    "loaded_events": (
        star_load.start_star_load,
        lambda *args: star_load.loaded_events(*args).drop("user_id", "department_id"),
    ),
    "daily_usage": (
        live_usage.start_daily_usage,
        lambda *args: format_daily_totals(table_reader(USAGE_SUMMARY)(*args)),
    ),
    "offender_alerts": (
        offender_alerts.start_repeat_offenders,
        table_reader(offender_alerts.OFFENDER_ALERTS),
    ),
    "cost_alerts": (
        cost_alerts.start_cost_outliers,
        table_reader(cost_alerts.COST_ALERTS),
    ),
    "block_bursts": (block_bursts.start_block_bursts, block_bursts.current_bursts),
}


@pytest.fixture(scope="module")
def shuffled_dir(sample_dir, tmp_path_factory):
    """Return a directory with each sample source table split randomly across three files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for table in (PROMPT_REQUESTS, MODEL_REPLIES, REQUEST_LOGS, AUDIT_EVENTS):
        rows = read_stored_rows(sample_dir, table)
        random.Random(0).shuffle(rows)
        for file_index in range(3):
            write_tables(data_dir, {table: rows[file_index::3]})
    return str(data_dir)


@pytest.mark.parametrize("result", STREAMS)
def test_batch_size_limit_preserves_results(
    spark, sample_dir, shuffled_dir, tmp_path, result
):
    start_stream, read_output = STREAMS[result]
    dimension_args = [sample_dir] if result == "offender_alerts" else []
    with settings(spark, {BATCH_BYTES_SETTING: "100000"}):
        start_stream(
            spark, shuffled_dir, str(tmp_path), *dimension_args
        ).awaitTermination()
    assert Store(spark, str(tmp_path)).load_no > 2
    assert_matches_sql(
        read_output(spark, str(tmp_path)), load_crosscheck_sql(result), sample_dir
    )


def test_batch_size_limit_does_not_close_hourly_windows_early(spark, tmp_path):
    feed_dir, out_dir = folders(tmp_path, "feed out")
    for day in (9, 6, 3, 0):
        write_tables(feed_dir, {AUDIT_EVENTS: [event(day, NOON + timedelta(days=day))]})
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        live_usage.start_hourly_decisions(spark, feed_dir, out_dir).awaitTermination()
    assert read_table(spark, out_dir, live_usage.HOURLY_DECISIONS).count() == 4


def test_hourly_counts_reflect_full_and_incremental_star_loads(
    spark, as_if_huge, tmp_path
):
    log_dir, star_dir, out_dir = folders(tmp_path, "log star out")
    # The first timestamp falls in a daylight saving time gap in the session time zone.
    initial_rows = [
        log_row(1, log_timestamp="2026-03-08 02:30:00", log_action="BLOCKED"),
        log_row(2, log_timestamp="2026-03-20 00:00:00", log_action="CLEARED"),
    ]
    late_rows = [log_row(3, log_timestamp="2026-03-08 02:59:59", log_action="CLEARED")]
    for rows, load in (
        (initial_rows, load_star),
        (late_rows, load_star_increment),
        ([], load_star),
    ):
        load(spark, write_tables(log_dir, {REQUEST_LOGS: rows}), star_dir)
        live_usage.start_hourly_decisions(spark, star_dir, out_dir).awaitTermination()
    expected = [(datetime(2026, 3, 8, 2), 2, 1, 1), (datetime(2026, 3, 20), 1, 0, 1)]
    assert_same_rows(read_table(spark, out_dir, live_usage.HOURLY_DECISIONS), expected)


def test_mid_batch_restart_processes_rows_exactly_once(
    spark, sample_dir, shuffled_dir, tmp_path
):
    start_stream = partial(
        cost_alerts.start_cost_outliers, spark, shuffled_dir, str(tmp_path)
    )
    with settings(spark, {BATCH_BYTES_SETTING: "100000"}), stopped_at_commit(2):
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    alerts_df = read_table(spark, str(tmp_path), cost_alerts.COST_ALERTS)
    assert_matches_sql(alerts_df, load_crosscheck_sql("cost_alerts"), sample_dir)


def test_new_out_of_order_event_is_evaluated_and_recorded(spark, tmp_path):
    feed_dir, out_dir = folders(tmp_path, "feed out")
    for batch in (
        [event(1, cost="1"), event(5, cost="1")],
        [event(3, cost="9"), event(1)],
    ):
        write_tables(feed_dir, {AUDIT_EVENTS: batch})
        cost_alerts.start_cost_outliers(spark, feed_dir, out_dir).awaitTermination()
    assert ids(spark, out_dir, cost_alerts.COST_ALERTS) == [3]
    assert ids(spark, out_dir, cost_alerts.OUT_OF_ORDER_EVENTS) == [3]
    assert (
        read_table(spark, out_dir, cost_alerts.DEPARTMENT_HISTORY).first().events == 3
    )
