"""End-to-end pipeline: ingest requests into the raw log, load the star schema, publish a daily report.

Each stage commits independently and is idempotent, so an interrupted pipeline can simply be rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, zeroifnull

from promptaudit.functions.events import (
    blocked_count,
    event_date,
    total_cost,
    total_tokens,
)
from promptaudit.intake.request_log import (
    AWAITING_REPLY,
    QUARANTINED_REQUESTS,
    run_intake,
)
from promptaudit.operators.frames import cast_to_double, union_all
from promptaudit.rawlog.rows import QUARANTINE
from promptaudit.session import run_concurrently
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS, PII_EVENTS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import publish, read_table, read_tables
from promptaudit.star.load import load_star


def department_days(
    events: DataFrame, departments: DataFrame, findings: DataFrame
) -> DataFrame:
    """Aggregate usage and risk metrics by day and department."""
    finding_counts = findings.groupBy("event_id").count()
    daily_df = (
        events.join(finding_counts, "event_id", "left")
        .groupBy(event_date(), "department_id")
        .agg(
            count("*").alias("total_requests"),
            blocked_count(),
            count_distinct("user_id").alias("active_users"),
            zeroifnull(F.sum("count")).alias("pii_findings"),
            total_tokens(),
            total_cost(),
        )
    )
    measures = daily_df.drop("event_date", "department_id").columns
    enriched_df = daily_df.join(departments, "department_id")
    return cast_to_double(
        enriched_df.select("event_date", "department_name", *measures), "total_cost"
    )


def requests_left_out(spark: SparkSession, log_dir: str, star_dir: str) -> DataFrame:
    """Return the requests that are quarantined or still awaiting a reply, with their `reasons`."""
    intake_rejects, pending_requests = read_tables(
        spark, log_dir, QUARANTINED_REQUESTS, AWAITING_REPLY
    )
    load_rejects = read_table(spark, star_dir, QUARANTINE)
    return union_all(
        [
            intake_rejects.select("request_id", array("reason").alias("reasons")),
            pending_requests.select("request_id", lit(["no_reply"]).alias("reasons")),
            load_rejects.select(col("id").alias("request_id"), "reasons"),
        ]
    )


def run_end_to_end(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Write `log/`, `star/` and `report/` under `out_dir`, and return the published report.

    If the star schema violates its constraints, the load raises before any report is published.
    """
    log_dir, star_dir, report_dir = (
        f"{out_dir}/{stage}" for stage in ("log", "star", "report")
    )
    run_intake(spark, feed_dir, log_dir)
    load_star(spark, log_dir, star_dir)
    daily_df = department_days(
        *read_tables(spark, star_dir, AUDIT_EVENTS, DEPARTMENTS, PII_EVENTS)
    )
    excluded_df = requests_left_out(spark, log_dir, star_dir)
    report_df, _ = run_concurrently(
        spark,
        [
            partial(publish, daily_df, f"{report_dir}/department_days.parquet"),
            partial(publish, excluded_df, f"{report_dir}/requests_left_out.parquet"),
        ],
    )
    return report_df


def query_requests_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the feed and return usage and risk metrics by day and department."""
    return run_end_to_end(spark, data_dir, new_folder(spark, "end-to-end"))
