"""The intake job: scan, route, price and log every incoming request exactly once."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from promptaudit.functions import pii
from promptaudit.functions.events import BLOCKED_RESPONSE, decision_from_hits
from promptaudit.functions.money import LIST_PRICES, TokenPrices, compute_cost
from promptaudit.functions.times import format_time
from promptaudit.operators.frames import union_all
from promptaudit.operators.ranges import in_ranges, compute_covering_ranges
from promptaudit.session import run_concurrently
from promptaudit.sources.schemas import (
    MODEL_REPLIES,
    PROMPT_REQUESTS,
    REQUEST_LOGS,
    Table,
)
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import Store, read_table, read_tables

# Cleared requests awaiting a reply. Upserting a row with a null message (a tombstone) deletes it.
AWAITING_REPLY = replace(
    PROMPT_REQUESTS,
    name="awaiting_reply",
    upserted=True,
    deleted_when="message is null",
)
# Replies that arrived before their request.
EARLY_REPLIES = replace(MODEL_REPLIES, name="early_replies", sorted_by="request_id")
QUARANTINED_REQUESTS = Table(
    "quarantined_requests",
    {**PROMPT_REQUESTS.columns, "reason": "string"},
    key=("request_id",),
    sorted_by="request_id",
)


def build_log_rows(
    resolved_df: DataFrame, prices: TokenPrices = LIST_PRICES
) -> DataFrame:
    """Build raw log rows from requests with their PII `hits` and first `reply`.

    Requests containing PII are blocked at zero cost, even if a reply exists. All others are
    cleared and priced from the reply's token counts.
    """
    hits = col("hits")
    input_tokens = zeroifnull("reply.input_tokens")
    output_tokens = zeroifnull("reply.output_tokens")
    response = col("reply.ai_response")
    return resolved_df.withColumn("reply", when(hits == 0, col("reply"))).select(
        col("request_id").alias("id"),
        format_time(col("received_at")).alias("log_timestamp"),
        "user_id",
        "department",
        "use_case",
        col("message").alias("original_input"),
        pii.label_text(hits).alias("pii_detected"),
        pii.label_count(hits).alias("pii_count"),
        decision_from_hits(hits).alias("log_action"),
        input_tokens.alias("input_tokens"),
        output_tokens.alias("output_tokens"),
        (input_tokens + output_tokens).alias("total_tokens"),
        compute_cost(input_tokens, output_tokens, prices).alias("cost_usd"),
        when(response != "", response).otherwise(BLOCKED_RESPONSE).alias("ai_response"),
    )


def build_quarantine_rows(requests: DataFrame) -> DataFrame:
    """Build quarantine rows for requests with a null message."""
    return requests.filter(isnull("message")).withColumn("reason", lit("null_message"))


def get_pending_requests(
    log: Store, requests: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the merged state of each `request_id` in the batch not yet logged or quarantined.

    Each row has the `request`, the `reply` with the lowest id, the `waited` flag and any stored
    `early_reply_id`. Table reads are pruned to id ranges covering the batch. A single aggregation
    matches and deduplicates, so repeatedly redelivered requests are combined map-side.
    """

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("request_id", struct("*").alias(name))

    batch_ids = requests.select("request_id").union(replies.select("request_id"))
    id_ranges = (
        compute_covering_ranges(batch_ids, batch_ids.request_id)
        if log.parts(REQUEST_LOGS)
        else []
    )
    range_filter = in_ranges("request_id", id_ranges)
    logged_ids = log.read(REQUEST_LOGS, in_ranges("id", id_ranges)).select("id")
    closed_ids = (
        log.read(QUARANTINED_REQUESTS, range_filter)
        .select("request_id")
        .union(logged_ids)
    )
    early_replies = to_keyed_struct(log.read(EARLY_REPLIES, range_filter), "reply")
    state_dfs = [
        to_keyed_struct(requests, "request"),
        to_keyed_struct(replies, "reply"),
        to_keyed_struct(log.read(AWAITING_REPLY, range_filter), "request").withColumn(
            "waited", lit(True)
        ),
        early_replies.withColumn("early_reply_id", col("reply.reply_id")),
        closed_ids.withColumn("closed", lit(True)),
    ]
    state_cols = ("request", "reply", "waited", "early_reply_id", "closed")
    grouped = union_all(state_dfs, fill_missing=True).groupBy("request_id")
    return grouped.agg(*(F.min(name).alias(name) for name in state_cols)).filter(
        isnull("closed")
    )


def settle(
    log: Store,
    requests: DataFrame,
    replies: DataFrame,
    prices: TokenPrices = LIST_PRICES,
) -> None:
    """Log requests this batch resolves and buffer pending requests and replies. Does not commit."""
    pending_df = materialize(
        pii.with_pii_hits(
            get_pending_requests(log, requests, replies), "request.message"
        )
    )
    received_df = pending_df.filter(isnotnull("request")).select(
        "request.*", "reply", "hits", "waited"
    )
    is_resolved = isnotnull("message") & ((col("hits") != 0) | isnotnull("reply"))
    changed_df = received_df.filter(
        isnotnull("message") & (is_resolved == isnotnull("waited"))
    )
    awaiting_updates = changed_df.withColumn(
        "message", when(~is_resolved, col("message"))
    )
    is_reply_stored = col("reply.reply_id").eqNullSafe(col("early_reply_id"))
    early_replies = pending_df.filter(isnull("request") & ~is_reply_stored).select(
        "reply.*"
    )
    run_concurrently(
        log.spark,
        [
            partial(
                log.append,
                REQUEST_LOGS,
                build_log_rows(received_df.filter(is_resolved), prices),
            ),
            partial(
                log.append, QUARANTINED_REQUESTS, build_quarantine_rows(received_df)
            ),
            partial(log.upsert, AWAITING_REPLY, awaiting_updates),
            partial(log.append, EARLY_REPLIES, early_replies),
        ],
    )


def run_intake(
    spark: SparkSession, feed_dir: str, log_dir: str, prices: TokenPrices = LIST_PRICES
) -> None:
    """Append the feed's new requests to the raw log in `log_dir`, creating it if needed.

    The feed may be a full history or an incremental batch; run time scales with the feed size.
    The log, quarantine and pending state tables are updated in a single commit.
    """
    log = Store(spark, log_dir)
    settle(log, *read_tables(spark, feed_dir, PROMPT_REQUESTS, MODEL_REPLIES), prices)
    log.commit()


def logged_decisions(log: DataFrame) -> DataFrame:
    """Select each request's id, user, routing decision and PII labels from the raw log."""
    return log.select("id", "user_id", "log_action", "pii_detected")


def query_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake job into a new directory and return the stored log."""
    log_dir = new_folder(spark, "intake")
    run_intake(spark, data_dir, log_dir)
    return read_table(spark, log_dir, REQUEST_LOGS)


def query_logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, routing decision and PII labels for each logged request."""
    return logged_decisions(read_table(spark, data_dir, REQUEST_LOGS))
