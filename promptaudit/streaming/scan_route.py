"""Scan streaming requests for PII and route each to the blocked or cleared table exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from promptaudit.functions import pii
from promptaudit.functions.events import decision_from_hits, is_blocked, is_cleared
from promptaudit.intake.request_log import QUARANTINED_REQUESTS, build_quarantine_rows
from promptaudit.session import run_concurrently
from promptaudit.sources.following import deduplicate_batch
from promptaudit.sources.schemas import PROMPT_REQUESTS, Table
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import Store
from promptaudit.streaming.replay import replay
from promptaudit.streaming.runner import start_incremental_stream

# Blocked messages contain PII, so only cleared requests pass their message text downstream.
BLOCKED_REQUESTS = Table(
    "blocked_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "user_id": "string",
        "department": "string",
        "pii_detected": "string",
        "pii_count": "bigint",
        "log_action": "string",
    },
    key=("request_id",),
    sorted_by="request_id",
)
CLEARED_REQUESTS = Table(
    "cleared_requests",
    {**BLOCKED_REQUESTS.columns, "use_case": "string", "message": "string"},
    key=("request_id",),
    sorted_by="request_id",
)


def start_scan_route(
    spark: SparkSession, feed_dir: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Route the request feed into `blocked_requests`, `cleared_requests` and a quarantine table."""
    return start_incremental_stream(
        spark, feed_dir, [PROMPT_REQUESTS], out_dir, _route_batch, every
    )


def _route_batch(store: Store, batch: DataFrame) -> None:
    outputs = BLOCKED_REQUESTS, CLEARED_REQUESTS, QUARANTINED_REQUESTS
    scanned = pii.with_pii_hits(
        deduplicate_batch(store, batch, "request_id", outputs), "message"
    )
    hits = col("hits")
    scan_columns = {
        "pii_detected": pii.label_text(hits),
        "pii_count": pii.label_count(hits),
        "log_action": decision_from_hits(hits),
    }
    classified = materialize(scanned.withColumns(scan_columns))
    run_concurrently(
        store.spark,
        [
            partial(
                store.append,
                BLOCKED_REQUESTS,
                classified.filter(is_blocked("log_action")),
            ),
            partial(
                store.append,
                CLEARED_REQUESTS,
                classified.filter(is_cleared("log_action")),
            ),
            partial(
                store.append, QUARANTINED_REQUESTS, build_quarantine_rows(classified)
            ),
        ],
    )


def routed_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the union of blocked and cleared requests, excluding message text."""
    store = Store(spark, out_dir)
    cleared = BLOCKED_REQUESTS.conform(store.read(CLEARED_REQUESTS))
    return store.read(BLOCKED_REQUESTS).unionByName(cleared)


def query_stream_scan_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and return their routing decisions."""
    return routed_requests(
        spark, replay(spark, data_dir, start_scan_route, PROMPT_REQUESTS)
    )
