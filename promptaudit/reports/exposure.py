"""PII exposure reports on identifiers shared across users. Values appear only as hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lower,
    sha2,
    transform,
)

from promptaudit.functions import pii
from promptaudit.functions.events import is_cleared
from promptaudit.operators.components import connected_components
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table

_PII_VALUE_KEY = ["pii_type", "value_hash"]


def extract_hashed_identifiers(logs: DataFrame) -> DataFrame:
    """Return one row per request and distinct identifier in its prompt, lowercased and hashed."""
    prompt = col("original_input")
    values = array_distinct(
        transform(pii.extract_matches(prompt, col("pii_type")), lower)
    )
    return (
        logs.filter(isnotnull("user_id") & prompt.isNotNull())
        .withColumn(
            "pii_type", explode(pii.candidate_labels(prompt, pii.IDENTIFYING_LABELS))
        )
        .withColumn("value", explode(values))
        .select(
            "id",
            "user_id",
            "log_action",
            "pii_type",
            sha2("value", 256).alias("value_hash"),
        )
    )


def shared_pii_values(logs: DataFrame) -> DataFrame:
    """Return identifiers sent by two or more users, with total and cleared request counts."""
    return (
        extract_hashed_identifiers(logs)
        .groupBy(*_PII_VALUE_KEY)
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("request_count"),
            count_if(is_cleared("log_action")).alias("cleared_count"),
            F.min("id").alias("first_id"),
        )
        .filter(col("user_count") > 1)
    )


def pii_sharing_groups(logs: DataFrame) -> DataFrame:
    """Group users into connected components, linking users who sent the same identifier.

    Each sender of a value is linked only to the sender with the lowest `user_id`. This connects
    them with one edge per sender instead of one per pair.
    """
    user_values = materialize(
        extract_hashed_identifiers(logs).select("user_id", *_PII_VALUE_KEY).distinct()
    )
    sender_stats = user_values.groupBy(*_PII_VALUE_KEY).agg(
        F.min("user_id").alias("b"), count("*").alias("senders")
    )
    min_senders = broadcast_if_small(
        sender_stats.filter(col("senders") > 1).drop("senders")
    )
    edges = user_values.join(min_senders, _PII_VALUE_KEY).select(
        col("user_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = materialize(
        user_values.groupBy("user_id")
        .agg(count("*").alias("value_count"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(broadcast_if_small(groups), "component").select(
        "user_id", "group_id", "group_size", "value_count"
    )


def query_shared_pii_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identifiers that appear in the prompts of more than one user."""
    return shared_pii_values(read_table(spark, data_dir, REQUEST_LOGS))


def query_pii_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users linked by shared identifiers, to scope a leak investigation."""
    return pii_sharing_groups(read_table(spark, data_dir, REQUEST_LOGS))
