"""Evaluate the scan rules against human review labels, as a baseline for the PII classifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
)

from promptaudit.functions import pii
from promptaudit.functions.money import safe_divide
from promptaudit.intake.scan import scan_requests
from promptaudit.operators.lookup import prefilter_for_join
from promptaudit.sources.schemas import PROMPT_REQUESTS, PROMPT_REVIEWS
from promptaudit.sources.store import read_tables

ANY_RULE = "ANY"


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `has_pii` label for each `request_id`."""
    labeled = reviews.filter(isnotnull("has_pii"))
    return labeled.groupBy("request_id").agg(
        max_by("has_pii", "review_id").alias("has_pii")
    )


def detection_metrics(flagged: Column) -> list[Column]:
    """Return count, precision and recall aggregates for `flagged` against the `has_pii` label."""
    true_positives = count_if(flagged & col("has_pii"))
    return [
        count_if(flagged).alias("flagged"),
        true_positives.alias("confirmed"),
        safe_divide(true_positives, count_if(flagged)).alias("precision_rate"),
        safe_divide(true_positives, count_if("has_pii")).alias("recall_rate"),
    ]


def rule_quality(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall on labeled requests, per rule and for all rules combined."""
    hits = col("hits")
    rules = {label: pii.has_label(hits, label) for label in pii.LABELS} | {
        ANY_RULE: hits != 0
    }
    rule_metrics = [
        struct(lit(name).alias("rule_name"), *detection_metrics(flagged))
        for name, flagged in rules.items()
    ]
    review_labels, prompts = prefilter_for_join(
        verdicts(reviews), requests, "request_id"
    )
    return (
        scan_requests(prompts.filter(isnotnull("message")))
        .join(review_labels, "request_id")
        .agg(array(*rule_metrics).alias("figures"))
        .select(inline("figures"))
    )


def query_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan rule's precision and recall against human review labels."""
    return rule_quality(*read_tables(spark, data_dir, PROMPT_REQUESTS, PROMPT_REVIEWS))
