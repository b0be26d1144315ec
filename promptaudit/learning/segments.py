"""Segment users by request volume, block rate and request size using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from promptaudit.functions.events import event_tokens, is_blocked, total_events
from promptaudit.sources.schemas import AUDIT_EVENTS, USERS
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import publish, read_tables

NUM_SEGMENTS = 5
FEATURE_NAMES = ("volume", "blocking", "size")
MAX_FIT_ATTEMPTS = 10


def compute_user_features(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the event count, block rate and mean token count for each known user with events."""
    user_features = events.groupBy("user_id").agg(
        total_events(),
        (count_if(is_blocked()) / count("*")).alias("block_share"),
        (F.sum(event_tokens()) / count("*")).alias("avg_tokens"),
    )
    return user_features.join(users.select("user_id"), "user_id")


def with_scaled_features(user_features: DataFrame) -> DataFrame:
    """Add the feature vector `point`, standardized across users after log-scaling the counts."""
    features = [
        ln("total_events"),
        col("block_share"),
        log1p(greatest("avg_tokens", lit(0.0))),
    ]
    stats = user_features.agg(
        *(struct(avg(x), stddev_pop(x)) for x in features)
    ).collect()[0]

    def standardize(
        feature: Column, mean: float | None, stddev: float | None
    ) -> Column:
        return (feature - mean) / stddev if stddev else lit(0.0)

    scaled = array(
        *(standardize(feature, *stat) for feature, stat in zip(features, stats))
    )
    return user_features.withColumn("point", array_to_vector(scaled))


def fit_segments(
    points: DataFrame, num_segments: int = NUM_SEGMENTS
) -> KMeansModel | None:
    """Fit k-means on the distinct points, weighted by user count. Return None for empty input.

    Small or skewed inputs can leave a cluster empty, in which case the fit retries with a new seed.
    """
    weighted_points = materialize(points.groupBy("point").count())
    expected_clusters = min(num_segments, weighted_points.count())
    if not expected_clusters:
        return None
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        weightCol="count",
        maxIter=200,
        tol=0.01,
        solver="row",
    )
    for seed in range(MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(weighted_points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            break
    return model


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the user count and centroid of each segment."""
    point = vector_to_array(col("point"))
    means = [
        avg(point[index]).alias(f"mean_{name}")
        for index, name in enumerate(FEATURE_NAMES)
    ]
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)


def run_user_segments(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Return each user's features and `segment`, and write the segment profiles to `out_dir`."""
    user_features = compute_user_features(
        *read_tables(spark, star_dir, AUDIT_EVENTS, USERS)
    )
    points = with_scaled_features(materialize(user_features))
    model = fit_segments(points)
    segmented = (
        model.transform(points) if model else points.withColumn("segment", lit(0))
    )
    publish(segment_profiles(segmented), f"{out_dir}/segment_profiles.parquet")
    return segmented.drop("point")


def query_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on their model usage."""
    return run_user_segments(spark, data_dir, new_folder(spark, "segments"))
