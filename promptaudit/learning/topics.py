"""Cluster blocked prompts into topics to show which tasks lead users to paste PII.

Prompts are redacted, converted to L2-normalized TF-IDF vectors and clustered with k-means.
Normalization keeps long prompts from outweighing short ones.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    ln,
    lower,
    max_by,
    nullif,
    replace,
    row_number,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from promptaudit.functions import pii
from promptaudit.functions.events import is_blocked
from promptaudit.functions.text import find_all, strip
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.schemas import REQUEST_LOGS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table

NUM_TOPICS = 32
TOP_WORDS = 8
# Minimum distinct users per reported word, to keep personal names out of the report.
MIN_WORD_USERS = 2
NUM_FEATURES = 1 << 12
# Topic id for prompts with no words left after redaction, such as a bare card number.
NO_WORDS_TOPIC = -1


def get_blocked_prompts(logs: DataFrame) -> DataFrame:
    """Return blocked requests with the distinct `words` of the full prompt (empty if null)."""
    prompt = coalesce("original_input", lit(""))
    redacted = replace(pii.redact(prompt), lit(pii.REDACTED), lit(" "))
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = array_except(find_all(lower(redacted), r"\p{L}{3,}"), stop_words)
    return logs.filter(is_blocked("log_action")).select(
        "id",
        "user_id",
        nullif(lower(strip(col("use_case"))), lit("")).alias("use_case"),
        explode(array(words)).alias("words"),
    )


def assign_topics(prompts: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Add each prompt's `topic`: a cluster id below `num_topics`, or NO_WORDS_TOPIC."""
    has_words = array_size("words") > 0
    if prompts.filter(has_words).isEmpty():
        return prompts.withColumn("topic", lit(NO_WORDS_TOPIC))
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        # The block solver fails when there are fewer distinct prompts than topics.
        KMeans(
            k=num_topics,
            predictionCol="topic",
            maxIter=15,
            tol=0.01,
            seed=0,
            solver="row",
        ),
    ]
    clustered = (
        Pipeline(stages=stages).fit(prompts.filter(has_words)).transform(prompts)
    )
    topic = when(has_words, col("topic")).otherwise(NO_WORDS_TOPIC)
    return clustered.select(*prompts.columns, topic.alias("topic"))


def get_top_words(clustered: DataFrame, top_n: int = TOP_WORDS) -> DataFrame:
    """Return each topic's `top_n` words, ranked by log odds ratio against all other topics.

    Two standard errors are subtracted, so a word must also be frequent in the topic to rank highly.
    """
    total = F.sum("count").over(Window.partitionBy())
    topic_sizes = broadcast_if_small(
        clustered.groupBy("topic").count().withColumn("total", total)
    )
    word_counts = (
        clustered.select("topic", "user_id", explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(count("*").alias("prompts"), count_distinct("user_id").alias("users"))
        .join(topic_sizes, "topic")
    )
    topic_freq = col("prompts")
    topic_size = col("count")
    other_freq = F.sum(topic_freq).over(Window.partitionBy("word")) - topic_freq
    other_size = col("total") - topic_size
    a, b, c, d = (
        n + 0.5
        for n in (
            topic_freq,
            topic_size - topic_freq,
            other_freq,
            other_size - other_freq,
        )
    )
    log_odds = ln(a * d / (b * c)) - 2 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    rank_window = Window.partitionBy("topic").orderBy(desc("weight"), "word")
    return (
        word_counts.withColumn("weight", log_odds)
        .filter(col("users") >= MIN_WORD_USERS)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
        )
    )


def summarize_blocked_topics(
    logs: DataFrame, num_topics: int = NUM_TOPICS
) -> DataFrame:
    """Return each topic's size, top words and most common use case, largest topic first.

    Counts sum to the number of blocked prompts; those without words share a row with no `top_words`.
    """
    clustered = materialize(
        assign_topics(materialize(get_blocked_prompts(logs)), num_topics)
    )
    use_case_order = struct(isnotnull("use_case"), "prompts", "use_case")
    topic_stats = (
        clustered.groupBy("topic", "use_case")
        .agg(count("*").alias("prompts"), F.min("id").alias("first_id"))
        .groupBy("topic")
        .agg(
            F.sum("prompts").alias("prompt_count"),
            max_by("use_case", use_case_order).alias("top_use_case"),
            (max_by("prompts", use_case_order) / F.sum("prompts")).alias(
                "top_use_case_share"
            ),
            F.min("first_id").alias("example_id"),
        )
    )
    # Both unpartitioned windows process only one row per topic.
    rank_window = Window.orderBy(desc("prompt_count"), "example_id")
    share = col("prompt_count") / F.sum("prompt_count").over(Window.partitionBy())
    return topic_stats.join(get_top_words(clustered), "topic", "left").select(
        row_number().over(rank_window).alias("topic"),
        "prompt_count",
        share.alias("prompt_share"),
        coalesce("top_words", array()).alias("top_words"),
        "top_use_case",
        "top_use_case_share",
        "example_id",
    )


def query_blocked_prompt_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topics of blocked prompts."""
    return summarize_blocked_topics(read_table(spark, data_dir, REQUEST_LOGS))
