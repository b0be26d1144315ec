"""Scan prompts and replies for PII without logging or pricing them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    transform,
)

from promptaudit.functions import pii
from promptaudit.functions.events import decision_from_hits
from promptaudit.operators.lookup import broadcast_if_small, prefilter_for_join
from promptaudit.sources.schemas import MODEL_REPLIES, PROMPT_REQUESTS
from promptaudit.sources.store import read_table, read_tables

QUARANTINED = "QUARANTINED"


def scan_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its `request_id` and its message's `hits` bitmask.

    Scanning redeliveries and deduplicating afterwards is much cheaper than shuffling the text.
    """
    return (
        pii.with_pii_hits(requests, "message").select("request_id", "hits").distinct()
    )


def scan_pii(requests: DataFrame) -> DataFrame:
    """Return each request's PII labels and routing decision. Null messages are quarantined."""
    hits = col("hits")
    return scan_requests(requests).select(
        "request_id",
        pii.labels(hits).alias("labels"),
        pii.label_count(hits).alias("pii_count"),
        coalesce(decision_from_hits(hits), lit(QUARANTINED)).alias("decision"),
    )


def find_pii_match_instances(requests: DataFrame) -> DataFrame:
    """Return each PII match's 1-based position and length in code points, omitting its value."""
    message = col("message")
    matches_by_label = (
        pii.with_pii_hits(requests, "message")
        .withColumn("pii_type", explode(pii.labels(col("hits"))))
        .select(
            "request_id",
            "pii_type",
            transform(pii.split_after_matches(message, col("pii_type")), length).alias(
                "advance"
            ),
            transform(pii.extract_matches(message, col("pii_type")), length).alias(
                "match_length"
            ),
        )
        .dropDuplicates(["request_id", "pii_type"])
    )
    match_window = Window.partitionBy("request_id", "pii_type").orderBy("pos")
    start_pos = F.sum("col.advance").over(match_window) - col("col.match_length") + 1
    return matches_by_label.select(
        "request_id", "pii_type", posexplode(arrays_zip("advance", "match_length"))
    ).select(
        "request_id",
        "pii_type",
        (col("pos") + 1).alias("match_no"),
        start_pos.cast("int").alias("start_pos"),
        "col.match_length",
    )


def response_pii_scan(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Find replies containing PII and identify the PII types absent from their prompts.

    `new_labels` is null when the prompt is missing.
    """
    new_hits = col("own").bitwiseAND(bitwise_not("hits"))
    flagged_df = (
        pii.with_pii_hits(replies, "ai_response")
        .select("reply_id", "request_id", col("hits").alias("own"))
        .filter(col("own") != 0)
        .distinct()
    )
    flagged_df, prompts = prefilter_for_join(flagged_df, requests, "request_id")
    return flagged_df.join(
        broadcast_if_small(scan_requests(prompts)), "request_id", "left"
    ).select(
        "reply_id",
        "request_id",
        pii.labels(col("own")).alias("response_labels"),
        pii.labels(new_hits).alias("new_labels"),
    )


def query_scan_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII labels and routing decision for each request."""
    return scan_pii(read_table(spark, data_dir, PROMPT_REQUESTS))


def query_pii_match_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII matches in each prompt, for highlighting without storing their values."""
    return find_pii_match_instances(read_table(spark, data_dir, PROMPT_REQUESTS))


def query_response_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies containing PII and the PII types introduced by the model."""
    return response_pii_scan(
        *read_tables(spark, data_dir, MODEL_REPLIES, PROMPT_REQUESTS)
    )
