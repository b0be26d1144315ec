"""Period reports and small incremental loads prune unrelated historical data.

The tests corrupt the files that should be pruned, so reading their rows would raise an error.
"""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from promptaudit.intake.request_log import AWAITING_REPLY, run_intake
from promptaudit.operators import ranges
from promptaudit.plans.report_library import run_reports
from promptaudit.reports import blocks, periods, spend
from promptaudit.sources import files
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    MODEL_REPLIES,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
    USERS,
)
from promptaudit.sources.store import Store, read_table
from promptaudit.star.load import load_star
from promptaudit.streaming import (
    block_bursts,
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
    user,
    write_tables,
)
from tests.comparing import assert_same_rows


def corrupt_parquet_files(base_dir, pattern, keep_statistics=False):
    """Overwrite the matching Parquet files with zeros, optionally preserving their footers."""
    paths = list(Path(base_dir).glob(f"{pattern}/**/*.parquet"))
    assert paths
    for path in paths:
        content = path.read_bytes()
        footer_size = (
            8 + int.from_bytes(content[-8:-4], "little") if keep_statistics else 0
        )
        path.write_bytes(
            content[len(content) - footer_size :].rjust(len(content), b"\0")
        )
        path.with_name(f".{path.name}.crc").unlink()


def test_period_reports_prune_partitions_outside_date_range(
    spark, as_if_huge, tmp_path
):
    log_rows = [
        log_row(n, log_timestamp=str(NOON + timedelta(days=days)), log_action="BLOCKED")
        for n, days in enumerate([-40, -2, 8, 13, 18, 19, 20])
    ]
    star_dir = str(tmp_path / "star")
    out_dir = str(tmp_path / "out")
    load_star(spark, write_tables(tmp_path / "log", {REQUEST_LOGS: log_rows}), star_dir)
    corrupt_parquet_files(star_dir, "audit_events/*/day=2026-0[12]-*")
    with pytest.raises(Exception, match="day=2026-0[12]"):
        read_table(spark, star_dir, AUDIT_EVENTS).collect()

    assert blocks.query_repeat_offenders(spark, star_dir).collect() == [
        ("u1", "Legal", 4)
    ]
    assert (
        run_reports(spark, star_dir, out_dir, ["repeat_offenders_7d"]).first().row_count
        == 1
    )
    statements = spend.publish_chargeback(spark, star_dir, out_dir, month="2026-03")
    assert statements.first().total_events == 5
    for last_date in (None, date(2026, 3, 15), None):
        periods.publish_period_report(spark, star_dir, out_dir, last_date)
    reports = spark.read.parquet(f"{out_dir}/period_reports.parquet")
    expected = [(date(2026, 3, 9), 2, 0), (date(2026, 3, 16), 3, 2)]
    assert_same_rows(
        reports.select("period_start", "total_events", "prev_events"), expected
    )


def make_batch(*ids):
    """Build a request, reply, log row and event per ID, using the ID as the event's day offset."""
    timestamps = {row_id: NOON + timedelta(days=row_id) for row_id in ids}
    return {
        PROMPT_REQUESTS: map(request, ids),
        MODEL_REPLIES: map(reply, ids, ids),
        REQUEST_LOGS: map(log_row, ids),
        AUDIT_EVENTS: [
            event(row_id, ts, "BLOCKED") for row_id, ts in timestamps.items()
        ],
    }


def test_intake_prunes_history_despite_old_pending_request(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    feed_dir = write_tables(tmp_path / "a", {PROMPT_REQUESTS: [request(0)]})
    run_intake(spark, write_tables(feed_dir, make_batch(1)), log_dir)
    run_intake(spark, write_tables(tmp_path / "b", make_batch(500)), log_dir)
    corrupt_parquet_files(log_dir, "request_logs/load=*2", keep_statistics=True)
    run_intake(spark, write_tables(tmp_path / "c", make_batch(1, 1000)), log_dir)
    assert spark.read.parquet(f"{log_dir}/request_logs/load=*3").first().id == 1000
    assert spark.read.parquet(f"{log_dir}/awaiting_reply/load=*3").isEmpty()
    assert read_table(spark, log_dir, AWAITING_REPLY).first().request_id == 0


@pytest.mark.parametrize(
    "start, state",
    [
        (scan_route.start_scan_route, ["cleared_requests"]),
        (reply_matching.start_reply_matching, ["arrivals"]),
        (star_load.start_star_load, ["audit_events"]),
        (live_usage.start_daily_usage, ["counted_events"]),
        (offender_alerts.start_repeat_offenders, ["counted_blocks", "window_counts"]),
        (block_bursts.start_block_bursts, ["merged_blocks", "block_runs"]),
    ],
)
def test_stream_prunes_state_between_late_and_new_rows(spark, tmp_path, start, state):
    feed_dir = str(tmp_path / "feed")
    out_dir = str(tmp_path / "out")
    write_tables(feed_dir, {USERS: [user(1)], DEPARTMENTS: [department(1)]})
    if start is offender_alerts.start_repeat_offenders:
        start = partial(start, star_dir=feed_dir)
    for row_id in (1, 500):
        start(
            spark, write_tables(feed_dir, make_batch(row_id)), out_dir
        ).awaitTermination()
    for table in state:
        corrupt_parquet_files(out_dir, f"{table}/load=*2", keep_statistics=True)
    start(
        spark, write_tables(feed_dir, make_batch(1, 2, 1000)), out_dir
    ).awaitTermination()
    assert Store(spark, out_dir).load_no == 4


def test_covering_ranges_exclude_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    df = spark.createDataFrame([[v] for v in (-90, -1, 0, 4, None, 50, 60)], "v bigint")
    assert ranges.compute_covering_ranges(df, df.v) == [(-90, -90), (-1, 4), (50, 60)]
    assert ranges.compute_covering_ranges(df.limit(0), df.v) == []


def test_store_init_does_not_list_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for _ in range(100):
        store.commit()
    with mock.patch.object(files, "last_match", side_effect=AssertionError):
        with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
            assert Store(spark, str(tmp_path)).load_no == 101
    assert exists_spy.call_count < 16
