"""Scan, log, load, validate and report on LLM traffic.

Each command runs one library job and exposes its parameters: directories as positional arguments,
the rest as options. The exit code is 0 on success, 1 if data fails validation, and 2 if an
input is missing or an argument is invalid.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.money import TokenPrices
from promptaudit.intake import request_log
from promptaudit.learning import offender_risk, pii_detector, segments
from promptaudit.plans import ad_hoc, end_to_end, report_library
from promptaudit.rawlog import archive, redaction, retention, rows
from promptaudit.reports import blocks, estimates, periods, spend, usage, users
from promptaudit.session import build_session
from promptaudit.sources import sqlite_log
from promptaudit.star import (
    backfill,
    csv_export,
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
    star_load,
)
from promptaudit.validation import gate
from promptaudit.validation.constraints import ConstraintError

PASSED, FAILED_VALIDATION, BAD_INPUT = 0, 1, 2

JOBS: dict[str, Callable] = {
    "intake": request_log.run_intake,
    "end-to-end": end_to_end.run_end_to_end,
    "import-sqlite": sqlite_log.import_sqlite_log,
    "sync-log": archive.sync_raw_log,
    "expire-texts": retention.apply_retention,
    "export-redacted": redaction.export_redacted_log,
    "quarantine-rejects": rows.quarantine_rejects,
    "load-star": load.load_star,
    "load-increment": load.load_star_increment,
    "backfill": backfill.backfill_star,
    "load-csv": csv_load.load_star_csv,
    "export-csv": csv_export.export_star_csv,
    "restore-csv": csv_restore.restore_star_csv,
    "upsert-users": users_upsert.upsert_users,
    "start-summary": usage_summary.start_usage_summary,
    "merge-summary": usage_summary.merge_usage_summary,
    "validate": gate.run_validation_gate,
    "reports": report_library.run_reports,
    "query": ad_hoc.run_query,
    "sql": ad_hoc.run_sql_file,
    "chargeback": spend.publish_chargeback,
    "period-report": periods.publish_period_report,
    "dashboard": usage.publish_usage_rollup,
    "department-history": users.publish_department_history,
    "block-alerts": blocks.raise_block_rate_alerts,
    "user-sketches": estimates.publish_user_sketches,
    "train-detector": pii_detector.run_pii_detector,
    "offender-risk": offender_risk.run_offender_risk,
    "segments": segments.run_user_segments,
    "stream-flow": live_flow.run_live_flow,
    "stream-intake": live_flow.start_intake,
    "stream-scan": scan_route.start_scan_route,
    "stream-replies": reply_matching.start_reply_matching,
    "stream-star": star_load.start_star_load,
    "stream-daily-usage": live_usage.start_daily_usage,
    "stream-hourly-decisions": live_usage.start_hourly_decisions,
    "stream-offenders": offender_alerts.start_repeat_offenders,
    "stream-cost-outliers": cost_alerts.start_cost_outliers,
    "stream-bursts": block_bursts.start_block_bursts,
}
# Only these jobs print results by default. Other results may contain prompts, which must not be logged.
CONSOLE_OUTPUT_JOBS = ("load-csv", "export-csv", "reports", "query", "sql")
MAX_DISPLAY_ROWS = 40


def prices(text: str) -> TokenPrices:
    try:
        input_price, output_price = map(Decimal, text.split(","))
    except InvalidOperation as error:
        raise ValueError(text) from error
    return TokenPrices(input_price, output_price)


OPTIONS = {
    "prices": {
        "type": prices,
        "metavar": "IN,OUT",
        "help": "dollars per million tokens",
    },
    "up_to_id": {"type": int, "help": "copy no row above this id"},
    "days": {"type": int, "help": "how long texts are kept"},
    "names": {
        "nargs": "+",
        "metavar": "NAME",
        "help": ", ".join(report_library.REPORTS),
    },
    "month": {"metavar": "YYYY-MM", "help": "replace only this month"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "learn from events up to this time",
    },
    "snapshots": {"type": int, "help": "how many four-week periods to learn from"},
    "last_date": {"type": date.fromisoformat, "help": "the period's last day"},
    "length": {"type": int, "help": "the period's length in days"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch each '1 minute' or so",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="promptaudit", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **OPTIONS[parameter.name]
                )
        if inspect.signature(job).return_annotation is DataFrame:
            default_rows = MAX_DISPLAY_ROWS if name in CONSOLE_OUTPUT_JOBS else 0
            subparser.add_argument(
                "--show", type=int, default=default_rows, help="rows to print"
            )
            subparser.add_argument(
                "--save", help="a new folder for the whole result, as Parquet"
            )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:<28}{inspect.getdoc(query)}"
        for name, query in ad_hoc.discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("command")]
    display_rows = args.pop("show", 0)
    save_dir = args.pop("save", None)
    spark = build_session(args.pop("master"))
    try:
        result = job(spark, **args)
    except (FileNotFoundError, ValueError) as error:
        print(f"promptaudit: {error}", file=sys.stderr)
        return FAILED_VALIDATION if isinstance(error, ConstraintError) else BAD_INPUT

    if isinstance(result, bool):
        print(
            "all checks passed"
            if result
            else "some checks failed; see the stored verdicts"
        )
        return PASSED if result else FAILED_VALIDATION
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if save_dir:
        result.write.parquet(save_dir)
    if display_rows:
        result.show(display_rows, truncate=60)
    return PASSED
