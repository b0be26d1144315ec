"""Estimates stay within their error bounds, and the robust baseline matches a Python reference."""

from collections import defaultdict
from fractions import Fraction
from math import sqrt

from promptaudit.reports import cost_baseline, estimates
from promptaudit.sources.schemas import AUDIT_EVENTS
from tests.building import event, create_dataframe, read_stored_rows
from tests.comparing import assert_same_rows


def group_by_month_and_department(events):
    groups = defaultdict(list)
    for row in events:
        groups[f"{row['event_timestamp']:%Y-%m}", row["department_id"]].append(row)
    return groups


def filter_cleared(events):
    return [row for row in events if row["routing_decision"] == "CLEARED"]


def reference_sigma_clip(events):
    costs_by_department = defaultdict(list)
    for row in filter_cleared(events):
        if row["cost_usd"] > 0:
            costs_by_department[row["department_id"]].append(Fraction(row["cost_usd"]))
    for department_id, all_costs in costs_by_department.items():
        costs, passes = all_costs, 0
        while True:
            mean = sum(costs) / len(costs)
            variance = sum((cost - mean) ** 2 for cost in costs) / len(costs)
            inliers = [
                cost
                for cost in costs
                if cost <= mean or (cost - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(costs):
                break
            costs, passes = inliers, passes + 1
        threshold = float(mean) + 3 * sqrt(variance)
        yield department_id, len(costs), len(all_costs) - len(costs), passes, float(
            mean
        ), threshold


def test_approx_active_users_are_within_five_percent(spark, any_dir):
    groups = group_by_month_and_department(read_stored_rows(any_dir, AUDIT_EVENTS))
    for row in estimates.query_approx_active_users(spark, any_dir).collect():
        events = groups.pop((row.month, row.department_id))
        exact = len({event["user_id"] for event in events})
        assert row.total_events == len(events)
        assert row.active_users >= 1 and abs(row.active_users - exact) <= max(
            2, 0.05 * exact
        )
    assert not groups


def test_token_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    groups = group_by_month_and_department(
        filter_cleared(read_stored_rows(any_dir, AUDIT_EVENTS))
    )
    for row in estimates.query_approx_token_quantiles(spark, any_dir).collect():
        events = groups.pop((row.month, row.department_id))
        totals = [event["prompt_tokens"] + event["response_tokens"] for event in events]
        assert row.cleared_events == len(totals)
        for name, quantile in estimates.TOKEN_QUANTILES.items():
            assert row[name] in totals
            assert sum(total < row[name] for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= row[name] for total in totals) >= (
                quantile - 0.005
            ) * len(totals)
    assert not groups


def test_robust_baseline(spark, any_dir):
    expected = reference_sigma_clip(read_stored_rows(any_dir, AUDIT_EVENTS))
    assert_same_rows(cost_baseline.query_robust_cost_baseline(spark, any_dir), expected)


def test_robust_baseline_with_multiple_passes_and_cost_at_threshold(spark):
    costs = {
        1: ["0.001"] * 40 + ["0.01", "0.1", "1", "10", "100"],
        2: ["1"] * 9 + ["2"],
        3: ["5"],
    }
    events = [
        event(100 * department_id + n, cost=cost, department_id=department_id)
        for department_id, amounts in costs.items()
        for n, cost in enumerate(amounts)
    ]
    baseline = cost_baseline.robust_cost_baseline(
        create_dataframe(spark, AUDIT_EVENTS, events), tail_costs=2
    )
    assert_same_rows(baseline, reference_sigma_clip(events))
