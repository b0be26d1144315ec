"""End-to-end streaming pipeline: requests to raw log, to star schema, to daily usage.

Each stage consumes the upstream stage's commits, so no data is copied between stages and each
resumes independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions.money import LIST_PRICES, TokenPrices
from promptaudit.intake.request_log import AWAITING_REPLY, QUARANTINED_REQUESTS, settle
from promptaudit.operators.frames import union_all
from promptaudit.rawlog.rows import QUARANTINE
from promptaudit.reports.dimensions import join_dimensions
from promptaudit.sources.schemas import MODEL_REPLIES, PROMPT_REQUESTS, STAR_TABLES
from promptaudit.sources.store import Store
from promptaudit.streaming.live_usage import start_daily_usage
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream
from promptaudit.streaming.star_load import start_star_load


def start_intake(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    every: str | None = None,
    prices: TokenPrices = LIST_PRICES,
) -> StreamingQuery:
    """Append to the raw log in `out_dir` as requests and replies arrive, in either order."""
    tables = [PROMPT_REQUESTS, MODEL_REPLIES]
    return start_incremental_stream(
        spark, feed_dir, tables, out_dir, partial(settle, prices=prices), every
    )


def run_live_flow(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Incrementally update `log/`, `star/` and `usage/` under `out_dir` from the feed.

    Without `every`, the stages process the available data sequentially. With it, they run
    concurrently until one of them is stopped or fails.
    """
    stages = {"log": start_intake, "star": start_star_load, "usage": start_daily_usage}
    queries: list[StreamingQuery] = []
    try:
        for name, start_stage in stages.items():
            output = Store(spark, f"{out_dir}/{name}")
            if output.load_no == 1:
                # The downstream stage needs an initial commit, even if no rows have arrived yet.
                output.commit()
            queries.append(start_stage(spark, feed_dir, output.folder, every))
            if not every:
                queries[-1].awaitTermination()
            feed_dir = output.folder
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def request_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each request's status: `no_message`, `awaiting_reply`, `unusable` or `loaded`."""
    log = Store(spark, f"{out_dir}/log")
    star = Store(spark, f"{out_dir}/star")
    departments, users, events, findings = map(star.read, STAR_TABLES)
    events_with_counts = events.join(
        findings.groupBy("event_id").count(), "event_id", "left"
    )
    loaded = join_dimensions(events_with_counts, users, departments).select(
        col("event_id").alias("request_id"),
        lit("loaded").alias("status"),
        "event_timestamp",
        "username",
        "department_name",
        "routing_decision",
        "cost_usd",
        zeroifnull("count").alias("finding_count"),
    )
    by_status = {
        "no_message": log.read(QUARANTINED_REQUESTS),
        "awaiting_reply": log.read(AWAITING_REPLY),
        "unusable": star.read(QUARANTINE).withColumnRenamed("id", "request_id"),
    }
    not_loaded = [
        df.select("request_id", lit(status).alias("status"))
        for status, df in by_status.items()
    ]
    return union_all([loaded, *not_loaded], fill_missing=True)


def query_stream_intake_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests and replies through the pipeline and return the status of every request."""
    out_dir = replay(spark, data_dir, run_live_flow, PROMPT_REQUESTS, MODEL_REPLIES)
    return request_statuses(spark, out_dir)
