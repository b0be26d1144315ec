"""Predict which users will be blocked repeatedly in the next four weeks.

Training uses only data up to the cutoff. Snapshots step back from it one horizon at a time,
each with point-in-time user features and a label taken from the following horizon.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    when,
)

from promptaudit.functions.events import blocked_count, total_events
from promptaudit.functions.times import interval, time_literal
from promptaudit.learning.classifiers import train_and_save, with_probability
from promptaudit.operators.frames import value_range
from promptaudit.reports.blocks import MAX_ALLOWED_BLOCKS
from promptaudit.sources.schemas import AUDIT_EVENTS, USERS
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import publish, read_tables

HORIZON = timedelta(days=28)
TRAINING_SNAPSHOTS = 3


def _feature_columns() -> dict[str, Column]:
    return {
        "usual_blocks": log1p(col("past_blocked") / col("periods")),
        "usual_events": log1p(col("past_events") / col("periods")),
        "recent_blocks": log1p("last_blocked"),
        "recent_events": log1p("last_events"),
        "block_share": col("past_blocked") / (col("past_events") + 10),
    }


def build_user_snapshots(
    events: DataFrame,
    users: DataFrame,
    cutoff: Column,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Build each user's features and `offended` label as of `snapshot` horizons before the cutoff.

    Snapshot 0 is the cutoff itself; only its label uses events after the cutoff.
    """
    event_time = col("event_timestamp")
    horizons_back = call_function("div", cutoff - event_time, interval(HORIZON))
    period = when(event_time <= cutoff, horizons_back).otherwise(-1)
    period_lag = col("period") - col("snapshot")

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)).otherwise(0))

    return (
        events.filter(event_time <= cutoff + interval(HORIZON))
        .groupBy("user_id", period.alias("period"))
        .agg(total_events(), blocked_count())
        .withColumn("snapshot", explode(lit(list(range(snapshots + 1)))))
        .groupBy("user_id", "snapshot")
        .agg(
            sum_if("blocked_count", period_lag >= 0).alias("past_blocked"),
            sum_if("total_events", period_lag >= 0).alias("past_events"),
            sum_if("blocked_count", period_lag == 0).alias("last_blocked"),
            sum_if("total_events", period_lag == 0).alias("last_events"),
            (F.max(period_lag) + 1).alias("periods"),
            (sum_if("blocked_count", period_lag == -1) > MAX_ALLOWED_BLOCKS).alias(
                "offended"
            ),
        )
        .filter(col("past_events") > 0)
        .join(users.select("user_id"), "user_id")
        .withColumns(_feature_columns())
    )


def risk_quality(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics for the risk scores and a past block count baseline."""
    has_both_classes = value_range(scores, "offended") == (False, True)

    def area_under_roc(column: str) -> Column:
        eval_df = scores.select(
            col(column).cast("double"), col("offended").cast("double")
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=column, labelCol="offended"
        )
        return lit(evaluator.evaluate(eval_df) if has_both_classes else None).cast(
            "double"
        )

    error = col("risk_score") - col("offended").cast("double")
    return scores.agg(
        count("*").alias("users"),
        count_if("offended").alias("offenders"),
        avg(error * error).alias("brier_score"),
        area_under_roc("risk_score").alias("model_auc"),
        area_under_roc("past_blocked").alias("past_blocked_auc"),
    )


def run_offender_risk(
    spark: SparkSession,
    star_dir: str,
    out_dir: str,
    cutoff: datetime | None = None,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Return user risk scores as of `cutoff` and write the model, scores and metrics to `out_dir`.

    By default the last four weeks of data are held out. Pass the current time to predict ahead.
    Features cover all history, while `snapshots` limits the training examples per user. If either
    class is missing, a base-rate model is saved; the quality table records the `method` used.
    """
    events, users = read_tables(spark, star_dir, AUDIT_EVENTS, USERS)
    if cutoff:
        cutoff_time = time_literal(cutoff)
    else:
        cutoff_time = time_literal(
            value_range(events, "event_timestamp")[1]
        ) - interval(HORIZON)
    features_df = materialize(
        build_user_snapshots(events, users, cutoff_time, snapshots)
    )
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
    ]
    train_df = features_df.filter(col("snapshot") > 0).withColumnRenamed(
        "offended", "label"
    )
    model, method = train_and_save(train_df, stages, f"{out_dir}/risk_model")

    scored_df = with_probability(
        model, features_df.filter(col("snapshot") == 0), "risk_score"
    )
    scores = publish(
        scored_df.select("user_id", "past_blocked", "offended", "risk_score"),
        f"{out_dir}/risk_scores.parquet",
    )
    metrics_df = risk_quality(scores).withColumn("method", lit(method))
    publish(metrics_df, f"{out_dir}/risk_quality.parquet")
    return scores


def query_offender_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's risk of being blocked repeatedly in the next four weeks."""
    return run_offender_risk(spark, data_dir, new_folder(spark, "offender-risk"))
