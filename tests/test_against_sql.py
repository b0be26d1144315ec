"""Verify that every query with a SQL equivalent matches the result computed by DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from promptaudit.crosscheck import load_crosscheck_sql
from promptaudit.intake import request_log, scan
from promptaudit.learning import rule_quality
from promptaudit.plans import end_to_end, report_library
from promptaudit.rawlog import archive, retention, rows
from promptaudit.reports import (
    blocks,
    cost_outliers,
    findings,
    operations,
    periods,
    prompts,
    spend,
    usage,
    users,
)
from promptaudit.star import (
    backfill,
    build,
    csv_load,
    csv_restore,
    load,
    usage_summary,
    users_upsert,
)
from promptaudit.streaming import (
    block_bursts,
    cost_alerts,
    live_flow,
    live_usage,
    offender_alerts,
    reply_matching,
    scan_route,
)
from promptaudit.validation import export_checks, gate, log_checks, star_checks
from tests.building import LARGE_SCALE_SETTINGS, settings
from tests.comparing import assert_matches_sql

STATEMENTS = {
    request_log.query_request_intake: "request_intake",
    load.query_star_full_load: "star_full_load",
    csv_load.query_star_csv_load: "star_csv_load",
    report_library.query_report_library_run: "report_library_run",
    gate.query_validation_gate: "validation_gate",
    end_to_end.query_requests_to_report: "requests_to_report",
    load.query_star_incremental_load: "star_incremental_load",
    archive.query_raw_log_sync: "archived_days",
    usage.query_daily_usage: "daily_usage",
    blocks.query_top_blocked_departments: "top_blocked_departments",
    spend.query_cost_per_user_ranked: "cost_per_user_ranked",
    findings.query_block_ratio_by_pii_type: "block_ratio_by_pii_type",
    findings.query_pii_rate: "pii_rate",
    blocks.query_repeat_offenders: "repeat_offenders",
    cost_outliers.query_cost_outliers: "cost_outliers",
    findings.query_pii_rate_mom_trend: "pii_rate_mom_trend",
    star_checks.query_orphan_check: "orphan_check",
    star_checks.query_impossible_blocks: "impossible_blocks",
    star_checks.query_cost_sanity: "cost_sanity",
    scan.query_scan_pii: "scan_pii",
    build.query_build_departments: "build_departments",
    build.query_build_users: "build_users",
    build.query_build_audit_events: "build_audit_events",
    build.query_build_pii_events: "build_pii_events",
    rows.query_raw_log_rejects: "raw_log_rejects",
    csv_load.query_csv_read_audit_events: "csv_read_audit_events",
    cost_outliers.query_cost_outlier_events: "cost_outlier_events",
    spend.query_cost_by_department: "cost_by_department",
    usage.query_decision_ratio: "decision_ratio",
    export_checks.query_pk_violations: "pk_violations",
    export_checks.query_unique_violations: "unique_violations",
    export_checks.query_null_violations: "null_violations",
    star_checks.query_orphan_departments: "orphan_departments",
    star_checks.query_orphan_pii_events: "orphan_pii_events",
    star_checks.query_blocked_with_usage: "blocked_with_usage",
    star_checks.query_pii_flag_mismatches: "pii_flag_mismatches",
    star_checks.query_cost_recompute_audit: "cost_recompute_audit",
    log_checks.query_raw_log_consistency: "raw_log_consistency",
    log_checks.query_log_star_reconciliation: "log_star_reconciliation",
    users_upsert.query_users_upsert: "users_upsert",
    usage_summary.query_daily_usage_merge: "daily_usage_merge",
    users.query_user_department_history: "user_department_history",
    retention.query_log_text_retention: "log_text_retention",
    operations.query_late_arrivals: "late_arrivals",
    prompts.query_repeated_submissions: "repeated_submissions",
    operations.query_audit_sample: "audit_sample",
    log_checks.query_rescan_drift: "rescan_drift",
    scan.query_response_pii_scan: "response_pii_scan",
    findings.query_pii_type_cooccurrence: "pii_type_cooccurrence",
    usage.query_use_case_risk: "use_case_risk",
    prompts.query_risky_prompt_patterns: "risky_prompt_patterns",
    users.query_user_risk_profile: "user_risk_profile",
    blocks.query_repeat_offender_history: "repeat_offender_history",
    users.query_cleared_after_block: "cleared_after_block",
    blocks.query_block_rate_alerts: "block_rate_alerts",
    spend.query_monthly_chargeback: "monthly_chargeback",
    usage.query_usage_rollup: "usage_rollup",
    spend.query_top_spenders_by_department: "top_spenders_by_department",
    usage.query_cross_department_usage: "cross_department_usage",
    cost_outliers.query_cost_percentiles: "cost_percentiles",
    users.query_user_sessions: "user_sessions",
    findings.query_pii_type_trend: "pii_type_trend",
    scan_route.query_stream_scan_route: "routed_requests",
    reply_matching.query_stream_reply_matching: "request_outcomes",
    live_usage.query_stream_daily_usage: "daily_usage",
    offender_alerts.query_stream_repeat_offenders: "offender_alerts",
    cost_alerts.query_stream_cost_outliers: "cost_alerts",
    block_bursts.query_stream_block_bursts: "block_bursts",
    prompts.query_frequent_prompts: "frequent_prompts",
    rule_quality.query_rule_quality: "rule_quality",
    live_flow.query_stream_intake_to_star: "request_statuses",
    csv_restore.query_star_csv_restore: "restored_rows",
    periods.query_period_compliance_report: "period_compliance",
    backfill.query_star_backfill: "repaired_events",
    request_log.query_logged_decisions: "logged_decisions",
    load.query_star_row_counts: "star_row_counts",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently on one dataset and return a future per query."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    items = request.session.items
    cases = [
        item.callspec.params for item in items if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(query):
        assert_matches_sql(
            query(spark, data_dir), load_crosscheck_sql(STATEMENTS[query]), data_dir
        )

    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "awkward" else {}):
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                query: pool.submit(compare_with_sql, query)
                for query in selected_queries
            }


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
