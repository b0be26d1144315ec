"""Prompt reports: duplicate submissions, frequent prompts and high-risk prefixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lower,
    min_by,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from promptaudit.functions.events import blocked_count, is_blocked, sum_columns
from promptaudit.functions.money import exact_product, safe_divide
from promptaudit.functions.text import replace_all, unicode_regex
from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table

PREFIX_WORDS = 4
MIN_PATTERN_REQUESTS = 10
FREQUENT_SHARE = 0.001


def repeated_submissions(logs: DataFrame) -> DataFrame:
    """Return each user's duplicate prompts, with the cost of all submissions after the first.

    Rows are grouped by the SHA-256 digest of the full prompt to avoid shuffling the text.
    """
    digest = unhex(sha2("original_input", 256))
    cost = zeroifnull("cost_usd")
    return (
        logs.filter(isnotnull("user_id") & isnotnull("original_input"))
        .groupBy("user_id", digest.alias("digest"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
            count_if(is_blocked("log_action")).alias("blocked_copies"),
            (F.sum(cost) - min_by(cost, "id")).cast("double").alias("repeat_cost"),
        )
        .filter(col("copies") > 1)
        .select(
            "first_id", "user_id", "last_id", "copies", "blocked_copies", "repeat_cost"
        )
    )


def risky_prompt_patterns(
    logs: DataFrame,
    prefix_words: int = PREFIX_WORDS,
    min_requests: int = MIN_PATTERN_REQUESTS,
) -> DataFrame:
    """Return prompt prefixes whose block rate exceeds the overall block rate.

    A prefix is the first `prefix_words` words, lowercased, with each number replaced by '#'.
    """
    prefix_regex = unicode_regex(rf"\S++(?:\s++\S++){{0,{prefix_words - 1}}}")
    prefix = lower(regexp_extract("original_input", prefix_regex, 0))
    pattern = replace_all(replace_all(prefix, r"\s+", " "), r"\d+", "#")
    non_blank_logs = logs.filter(col("original_input").rlike(unicode_regex(r"\S")))
    patterns = non_blank_logs.groupBy(pattern.alias("pattern")).agg(
        count("*").alias("total_requests"), blocked_count("log_action")
    )
    # The subquery reuses the shuffle of `patterns`, so the prompts are read once.
    overall = patterns.agg(
        struct(*sum_columns("total_requests", "blocked_count"))
    ).scalar()
    total = col("total_requests")
    blocked = col("blocked_count")
    overall_total = col("overall.total_requests")
    overall_blocked = col("overall.blocked_count")
    return (
        patterns.filter(total >= min_requests)
        .withColumn("overall", overall)
        .filter(
            exact_product(blocked, overall_total)
            > exact_product(overall_blocked, total)
        )
        .select(
            "pattern",
            total,
            blocked,
            safe_divide(blocked, total).alias("block_rate"),
            safe_divide(
                safe_divide(blocked, total), safe_divide(overall_blocked, overall_total)
            ).alias("lift"),
        )
    )


def frequent_prompts(logs: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return prompts making up at least `min_share` of all prompts, likely scripted or cacheable.

    A fixed-size sketch over prompt hashes finds heavy-hitter candidates with no false negatives.
    A second pass counts each candidate exactly and groups all other prompts under a null key, so
    the long tail is never shuffled.
    """
    prompts = logs.filter(isnotnull("original_input")).select(
        "original_input", xxhash64("original_input").alias("digest")
    )
    # One task merges all sketches, so coalesce to bound their count by cluster size, not data size.
    spark = logs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coalesced = prompts.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    candidate_hashes = coalesced.freqItems(["digest"], min_share / 2).collect()[0][0]
    candidate_prompt = when(col("digest").isin(candidate_hashes), col("original_input"))
    counts = materialize(
        prompts.groupBy(candidate_prompt.alias("original_input")).agg(
            count("*").alias("request_count")
        )
    )
    share = safe_divide(
        col("request_count"), counts.agg(F.sum("request_count")).scalar()
    )
    return counts.filter(isnotnull("original_input") & (share >= min_share))


def query_repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompts resubmitted by the same user and the cost of the duplicates."""
    return repeated_submissions(read_table(spark, data_dir, REQUEST_LOGS))


def query_risky_prompt_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompt prefixes with an above-average block rate."""
    return risky_prompt_patterns(read_table(spark, data_dir, REQUEST_LOGS))


def query_frequent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompts frequent enough to suggest scripted traffic or a caching opportunity."""
    return frequent_prompts(read_table(spark, data_dir, REQUEST_LOGS))
