"""Test the standard reports against hand-computed boundary cases."""

from datetime import datetime, timedelta
from unittest import mock

import pytest

from promptaudit.reports import blocks, cost_outliers, findings, spend, usage, users
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, PII_EVENTS, USERS
from tests.building import NOON, department, event, finding, create_dataframe, user

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def dimensions(spark):
    """Return the user and department dimensions. Users 1 and 2 share a username."""
    user_rows = [user(1, "ann"), user(2, "ann"), user(3, "bob"), user(4, "cy")]
    return create_dataframe(spark, USERS, user_rows), create_dataframe(
        spark, DEPARTMENTS, [department(1)]
    )


def test_daily_usage_rounds_half_away_from_zero_and_sorts_by_date_desc(spark):
    events = [event(1, cost="1.005"), event(2, NOON + timedelta(days=1), cost="-0.285")]
    daily_rows = usage.daily_usage(
        create_dataframe(spark, AUDIT_EVENTS, events)
    ).collect()
    assert [row.total_cost for row in daily_rows] == [-0.29, 1.01]


def test_cost_ranking_groups_by_username_keeps_ties_and_averages_all_users(
    spark, dimensions
):
    costs = {1: "2", 2: "3", 3: "5", 4: "1", 99: "100"}
    events = create_dataframe(
        spark, AUDIT_EVENTS, [event(n, cost=c, user_id=n) for n, c in costs.items()]
    )
    top_users = spend.cost_per_user_ranked(events, *dimensions, top=2).collect()
    assert top_users == [
        ("ann", "Legal", 5.0, 1, 3.6667),
        ("bob", "Legal", 5.0, 1, 3.6667),
    ]


@pytest.mark.parametrize(
    "as_of, offenders",
    [(None, 1), (NOON, 1), (NOON + MICROSECOND, 0), (NOON - MICROSECOND, 0)],
)
def test_repeat_offender_window_bounds_are_inclusive(
    spark, dimensions, as_of, offenders
):
    rows = [event(n, NOON - timedelta(days=n), "BLOCKED") for n in (0, 1, 2, 7)]
    result = blocks.repeat_offenders(
        create_dataframe(spark, AUDIT_EVENTS, rows), *dimensions, as_of=as_of
    )
    assert result.collect() == [("ann", "Legal", 4)] * offenders


@pytest.mark.parametrize("cost, outliers", [("4", 0), ("4.000001", 1)])
def test_cost_outlier_must_exceed_twice_the_mean(spark, dimensions, cost, outliers):
    rows = [event(1, cost="1"), event(2, cost="1", user_id=99), event(3, cost=cost)]
    result = cost_outliers.cost_outliers(
        create_dataframe(spark, AUDIT_EVENTS, rows), *dimensions
    )
    assert result.collect() == [("Legal", "ann", 3, 4.0, 2.0, 2.0)] * outliers


def test_pii_rate_trend_skips_empty_months(spark):
    january_rows = [
        event(n, datetime(2026, 1, 31), pii_detected=int(n == 0)) for n in range(3)
    ]
    events = create_dataframe(
        spark, AUDIT_EVENTS, [*january_rows, event(3, NOON, "BLOCKED")]
    )
    assert findings.pii_rate_mom_trend(events).collect() == [
        ("2026-01", 3, 33.33, None, None),
        ("2026-03", 1, 100.0, 33.33, 66.67),
    ]


def test_sessions_split_only_on_gaps_over_30_minutes(spark):
    timestamps = [
        NOON,
        NOON + timedelta(minutes=30),
        NOON + timedelta(minutes=60) + MICROSECOND,
    ]
    events = create_dataframe(
        spark, AUDIT_EVENTS, [event(*entry) for entry in enumerate(timestamps)]
    )
    sessions = users.user_sessions(events).select("session_no", "total_events")
    assert sorted(sessions.collect()) == [(1, 2), (2, 1)]


def test_sessions_preaggregate_events_to_one_compact_row_per_time_bucket(spark):
    rows = [event(n, NOON + timedelta(seconds=n)) for n in range(3600)]
    with mock.patch.object(users, "merge_spans", wraps=users.merge_spans) as merge_spy:
        users.user_sessions(create_dataframe(spark, AUDIT_EVENTS, rows))
    buckets = merge_spy.call_args.args[0]
    assert buckets.count() == 2
    assert all(
        getattr(field.dataType, "precision", 0) <= 18 for field in buckets.schema
    )


def test_session_costs_are_exact_for_refunds_carries_and_max_amounts(spark):
    costs = {
        1: ["0.1", "0.2"],
        2: ["1.999999", "0.999999", "0.000002"],
        3: ["-1.25", "-0.000001", "2"],
        4: ["999999999999.999999"] * 20,
        5: ["999999999999.999999", "-999999999999.999998"],
    }
    rows = [
        event(1, cost=cost, user_id=user_id)
        for user_id in costs
        for cost in costs[user_id]
    ]
    sessions = users.user_sessions(create_dataframe(spark, AUDIT_EVENTS, rows))
    totals = dict(sessions.select("user_id", "total_cost").collect())
    assert totals == {1: 0.3, 2: 3.0, 3: 0.749999, 4: 19999999999999.99998, 5: 0.000001}


def test_sessions_keep_events_with_nulls_and_duplicates(spark):
    rows = [
        event(1, cost_usd=None),
        event(2, None, cost="1.5"),
        event(3, decision=None, cost="2.5", user_id=None),
        event(4, cost_usd=None, user_id=None),
        *[event(5, decision="BLOCKED", cost="0.75", user_id=2)] * 2,
    ]
    assert set(
        users.user_sessions(create_dataframe(spark, AUDIT_EVENTS, rows)).collect()
    ) == {
        (1, 1, None, None, 1, 0, 1.5),
        (1, 2, NOON, NOON, 1, 0, None),
        (None, 1, NOON, NOON, 2, 0, 2.5),
        (2, 1, NOON, NOON, 2, 2, 1.5),
    }


@pytest.fixture
def three_departments(spark):
    """Return events where departments 1, 2 and 3 have block rates of 1/4, 2/2 and 1/2."""
    decisions = {1: "BCCC", 2: "BB", 3: "BC"}
    rows = [
        event(
            10 * key + n,
            decision="BLOCKED" if code == "B" else "CLEARED",
            department_id=key,
        )
        for key, codes in decisions.items()
        for n, code in enumerate(codes)
    ]
    return create_dataframe(spark, AUDIT_EVENTS, rows)


def test_departments_are_sorted_by_blocked_count_then_name(spark, three_departments):
    departments = create_dataframe(
        spark, DEPARTMENTS, map(department, (1, 2, 3), ("Sales", "Tax", "Audit"))
    )
    result = blocks.top_blocked_departments(three_departments, departments).collect()
    assert result == [
        ("Tax", 2, 2, 100.0),
        ("Audit", 2, 1, 50.0),
        ("Sales", 4, 1, 25.0),
    ]


def test_pii_rates_are_sorted_desc(three_departments):
    result = findings.pii_rate(three_departments).collect()
    assert result == [(2, 2, 2, 1.0), (3, 2, 1, 0.5), (1, 4, 1, 0.25)]


def test_pii_types_are_sorted_by_block_ratio_desc(spark, three_departments):
    detections = [
        (11, "Email"),
        (12, "Email"),
        (13, "Email"),
        (10, "SSN"),
        (30, "Phone"),
        (31, "Phone"),
    ]
    pii_events = create_dataframe(
        spark, PII_EVENTS, [finding(n, *entry) for n, entry in enumerate(detections)]
    )
    result = findings.block_ratio_by_pii_type(pii_events, three_departments).collect()
    assert result == [("SSN", 1, 1, 100.0), ("Phone", 2, 1, 50.0), ("Email", 3, 0, 0.0)]


def test_offenders_are_sorted_by_blocked_count_then_name(spark, dimensions):
    blocked_user_ids = [3] * 4 + [4] * 5 + [1] * 4
    rows = [
        event(n, decision="BLOCKED", user_id=key)
        for n, key in enumerate(blocked_user_ids)
    ]
    result = blocks.repeat_offenders(
        create_dataframe(spark, AUDIT_EVENTS, rows), *dimensions
    ).collect()
    assert result == [("cy", "Legal", 5), ("ann", "Legal", 4), ("bob", "Legal", 4)]


def test_cost_outliers_are_sorted_by_multiple_of_avg_desc(spark, dimensions):
    costs = ["3", "4", "3", *"0" * 7]
    events = create_dataframe(
        spark, AUDIT_EVENTS, [event(n, cost=cost) for n, cost in enumerate(costs)]
    )
    result = cost_outliers.cost_outliers(events, *dimensions).collect()
    assert [(row.event_id, row.multiple_of_avg) for row in result] == [
        (1, 4),
        (0, 3),
        (2, 3),
    ]
