"""Run standard reports by name against one snapshot of the star schema and publish them concurrently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from promptaudit.operators.frames import union_all
from promptaudit.reports import blocks, cost_outliers, findings, spend, usage
from promptaudit.reports.dimensions import read_recent_events
from promptaudit.session import run_concurrently
from promptaudit.sources.schemas import (
    AUDIT_EVENTS,
    DEPARTMENTS,
    PII_EVENTS,
    USERS,
    Table,
)
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store, publish
from promptaudit.validation import star_checks

OPERATIONAL = "operational"
RISK_QUALITY = "risk_quality"
VALIDATION = "validation"


@dataclass(frozen=True)
class Report:
    category: str
    build: Callable[..., DataFrame]
    inputs: tuple[Table, ...] = (AUDIT_EVENTS,)
    # Lookback period from the latest event, or None for the full history.
    period: timedelta | None = None


_EVENTS_AND_DIMENSIONS = (AUDIT_EVENTS, USERS, DEPARTMENTS)

REPORTS = {
    "daily_usage": Report(OPERATIONAL, usage.daily_usage),
    "top_blocked_departments": Report(
        OPERATIONAL, blocks.top_blocked_departments, (AUDIT_EVENTS, DEPARTMENTS)
    ),
    "cost_per_user_ranked": Report(
        OPERATIONAL, spend.cost_per_user_ranked, _EVENTS_AND_DIMENSIONS
    ),
    "block_ratio_by_pii_type": Report(
        OPERATIONAL, findings.block_ratio_by_pii_type, (PII_EVENTS, AUDIT_EVENTS)
    ),
    "pii_rate": Report(RISK_QUALITY, findings.pii_rate),
    "repeat_offenders_7d": Report(
        RISK_QUALITY,
        blocks.repeat_offenders,
        _EVENTS_AND_DIMENSIONS,
        blocks.OFFENDER_PERIOD,
    ),
    "cost_outliers": Report(
        RISK_QUALITY, cost_outliers.cost_outliers, _EVENTS_AND_DIMENSIONS
    ),
    "pii_rate_mom_trend": Report(RISK_QUALITY, findings.pii_rate_mom_trend),
    "orphan_check": Report(VALIDATION, star_checks.orphan_check, (AUDIT_EVENTS, USERS)),
    "impossible_blocks": Report(VALIDATION, star_checks.impossible_blocks),
    "cost_sanity": Report(VALIDATION, star_checks.cost_sanity),
}


def run_reports(
    spark: SparkSession, star_dir: str, out_dir: str, names: Sequence[str] = ()
) -> DataFrame:
    """Publish the named reports (all by default) to `<out_dir>/<category>/<name>/`.

    Returns the row count of each published report.
    """
    unknown = sorted(set(names) - set(REPORTS))
    if unknown:
        raise ValueError(
            f"unknown reports: {', '.join(unknown)}; there are {', '.join(REPORTS)}"
        )
    selected_reports = {name: REPORTS[name] for name in names or REPORTS}
    star_store = Store(spark, star_dir)
    required_tables = {
        table for report in selected_reports.values() for table in report.inputs
    }
    input_dfs = {table: star_store.require(table) for table in required_tables}

    def run_report(name: str, report: Report) -> DataFrame:
        recent_dfs = (
            {AUDIT_EVENTS: read_recent_events(star_store, report.period)}
            if report.period
            else {}
        )
        report_df = report.build(*map((input_dfs | recent_dfs).get, report.inputs))
        return publish(report_df, f"{out_dir}/{report.category}/{name}").agg(
            lit(name).alias("report_name"),
            lit(report.category).alias("category"),
            count("*").alias("row_count"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(run_report, *entry) for entry in selected_reports.items()]
        )
    )


def query_report_library_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standard reports to a new folder and count their rows."""
    return run_reports(spark, data_dir, new_folder(spark, "reports"))
