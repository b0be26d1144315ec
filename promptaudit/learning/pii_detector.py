"""PII classifier trained on human review labels.

The rule-based scan misses tax ids without dashes and flags part numbers that look like phone
numbers. Logistic regression over unigrams and bigrams distinguishes them by context. All digits
are normalized to zero first, so the model learns a number's format and never its value.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lower,
)

from promptaudit.functions.money import safe_divide
from promptaudit.functions.text import find_all, replace_all
from promptaudit.learning.classifiers import train_and_save, with_probability
from promptaudit.learning.rule_quality import detection_metrics, verdicts
from promptaudit.sources.schemas import PROMPT_REQUESTS, PROMPT_REVIEWS
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import publish, read_tables

HOLDOUT_MODULUS = 5
THRESHOLD = 0.5
NUM_FEATURES = 1 << 15


def is_held_out() -> Column:
    """Return a predicate matching the requests held out from training for evaluation."""
    return col("request_id") % HOLDOUT_MODULUS == 0


def with_terms(requests: DataFrame) -> DataFrame:
    """Add `terms`: the unigrams and bigrams of the full message."""
    words = find_all(replace_all(lower("message"), r"\d", "0"), r"@?[\w-]+")
    # The lookahead captures a bigram without consuming its second word, so bigrams can overlap.
    bigrams = find_all(array_join("words", " "), r"(?=([^ ]++ [^ ]++))[^ ]++|[^ ]++", 1)
    return requests.withColumn("words", words).withColumn(
        "terms", concat("words", bigrams)
    )


def train_detector(
    requests: DataFrame, reviews: DataFrame, model_dir: str
) -> PipelineModel:
    """Train and save the classifier on labeled requests, excluding the holdout set."""
    examples = (
        requests.filter(isnotnull("message") & ~is_held_out())
        .dropDuplicates(["request_id"])
        .join(verdicts(reviews.filter(~is_held_out())), "request_id")
    )
    # L1 regularization zeroes filler-word weights, which would otherwise add up in long messages.
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.01, elasticNetParam=0.8, maxIter=20),
    ]
    training_data = with_terms(examples).select("terms", col("has_pii").alias("label"))
    model, _ = train_and_save(training_data, stages, model_dir)
    return model


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score every request with a non-null message."""
    scored = with_probability(
        model, with_terms(requests.filter(isnotnull("message"))), "score"
    )
    return (
        scored.select("request_id", is_held_out().alias("held_out"), "score")
        .dropDuplicates(["request_id"])
        .withColumn("predicted_pii", col("score") >= THRESHOLD)
    )


def evaluate_holdout(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with precision, recall and F1 on the labeled holdout requests."""
    predicted = col("predicted_pii")
    actual = col("has_pii")
    f1 = safe_divide(
        2 * count_if(predicted & actual), count_if(predicted) + count_if(actual)
    )
    return (
        scores.filter("held_out")
        .join(verdicts(reviews.filter(is_held_out())), "request_id")
        .agg(
            count("*").alias("requests"), *detection_metrics(predicted), f1.alias("f1")
        )
    )


def run_pii_detector(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Train the detector, write its model, scores and metrics to `out_dir`, and return scores."""
    requests, reviews = read_tables(spark, feed_dir, PROMPT_REQUESTS, PROMPT_REVIEWS)
    model = train_detector(requests, reviews, f"{out_dir}/detector_model")
    scores = publish(score_requests(model, requests), f"{out_dir}/pii_scores.parquet")
    publish(evaluate_holdout(scores, reviews), f"{out_dir}/detector_quality.parquet")
    return scores


def query_learned_pii_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's PII probability, predicted by a model trained on reviews."""
    return run_pii_detector(spark, data_dir, new_folder(spark, "pii-detector"))
