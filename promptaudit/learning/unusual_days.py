"""Detect anomalies in daily user activity and rank them for review.

Each day is compared with a leave-one-out baseline of the user's other active days, so an outlier
cannot inflate its own baseline. Five signals are measured in standard deviations above that
baseline: request volume, request size, hour-of-day rarity, blocked requests and PII findings.

Baselines are smoothed with a global prior weighted as a few extra days. A new account is therefore
compared with the overall population, and increasingly with its own history as that grows.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from promptaudit.functions.events import (
    blocked_count,
    event_date,
    sum_columns,
    total_events,
    total_tokens,
)
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.operators.running import with_row_number
from promptaudit.sources.schemas import AUDIT_EVENTS, PII_EVENTS
from promptaudit.sources.scratch import materialize, materialize_measured
from promptaudit.sources.store import read_tables

PRIOR_DAYS = 2
PRIOR_EVENTS = 10
MIN_SCORE = 3.0
# Added to each estimated variance so small changes don't score as extreme for low-variance users.
VARIANCE_FLOOR = 0.1

_COUNT_COLUMNS = ("total_events", "blocked_count", "finding_count", "total_tokens")


def _leave_one_out_sum(value: Column, *partition_cols: str) -> Column:
    return F.sum(value).over(Window.partitionBy("user_id", *partition_cols)) - value


def aggregate_user_days(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Compute counts and `hour_rarity` (mean surprisal of the event hours) per user and day.

    Events are pre-aggregated to one row per user, date and hour, so window sizes are bounded by
    the date range.
    """
    finding_counts = findings.groupBy("event_id").count()
    hourly = materialize(
        events.join(finding_counts, "event_id", "left")
        .groupBy("user_id", event_date(), hour("event_timestamp").alias("hour"))
        .agg(
            total_events(),
            blocked_count(),
            zeroifnull(F.sum("count")).alias("finding_count"),
            total_tokens(),
        )
    )
    count = col("total_events")
    user_window = Window.partitionBy("user_id")
    day_window = Window.partitionBy("user_id", "event_date")
    # Count active user-hours instead of events so one busy account cannot skew the global prior.
    hour_counts = hourly.groupBy("hour").count()
    global_share = col("count") / F.sum("count").over(Window.partitionBy())
    smoothed_count = _leave_one_out_sum(count, "hour") + PRIOR_EVENTS * col(
        "general_share"
    )
    hour_share = smoothed_count / (col("other_events") + PRIOR_EVENTS)
    return (
        hourly.join(
            broadcast_if_small(
                hour_counts.select("hour", global_share.alias("general_share"))
            ),
            "hour",
        )
        .withColumn(
            "other_events",
            F.sum(count).over(user_window) - F.sum(count).over(day_window),
        )
        .withColumn("surprisal", -ln(hour_share) * count)
        .groupBy("user_id", "event_date")
        .agg(
            *sum_columns(*_COUNT_COLUMNS),
            (F.sum("surprisal") / F.sum(count)).alias("hour_rarity"),
        )
    )


def _smoothed_baseline(value: Column, global_mean: float) -> Column:
    """Return the user's leave-one-out mean of a daily value, shrunk toward `global_mean`."""
    return (_leave_one_out_sum(value) + PRIOR_DAYS * global_mean) / (
        _leave_one_out_sum(lit(1)) + PRIOR_DAYS
    )


def _deviation_score(
    value: Column, global_mean: float, global_mean_square: float
) -> Column:
    """Return the z-score of a daily value against the user's smoothed baseline."""
    mean = _smoothed_baseline(value, global_mean)
    variance = _smoothed_baseline(value * value, global_mean_square) - mean * mean
    return (value - mean) / sqrt(variance + VARIANCE_FLOOR)


def _excess_count(count: Column, global_rate: float) -> Column:
    """Return the residual of a count, given the user's baseline rate and the day's requests."""
    request_count = col("total_events")
    smoothed_count = _leave_one_out_sum(count) + PRIOR_EVENTS * global_rate
    expected = (
        request_count
        * smoothed_count
        / (_leave_one_out_sum(request_count) + PRIOR_EVENTS)
    )
    # The Anscombe transform gives small counts roughly unit variance (Anscombe, 1948).
    return 2 * (sqrt(count + 3 / 8) - sqrt(expected + 3 / 8))


def _excess_score(residual: Column) -> Column:
    """Scale a residual by the user's dispersion, since blocks and findings occur in bursts."""
    return residual / sqrt(
        greatest(_smoothed_baseline(residual * residual, 1.0), lit(1.0))
    )


def detect_anomalous_user_days(
    events: DataFrame, findings: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return user-days with `anomaly_score` >= `min_score`, where rank 1 is the most anomalous.

    The score is the L2 norm of the positive signals, and `main_signal` names the largest one.
    Every user-day is scored, including a user's first day.
    """
    request_count = col("total_events")
    features = {
        "volume": ln(request_count),
        "size": log1p(greatest(col("total_tokens") / request_count, lit(0.0))),
        "hours": col("hour_rarity"),
    }
    counts = {"blocks": col("blocked_count"), "findings": col("finding_count")}
    prior_exprs = (
        features
        | {f"{name}_square": value * value for name, value in features.items()}
        | {name: count / request_count for name, count in counts.items()}
    )
    mean_exprs = (zeroifnull(avg(value)) for value in prior_exprs.values())
    user_days, means = materialize_measured(
        aggregate_user_days(events, findings), *mean_exprs
    )
    global_means = dict(zip(prior_exprs, means))

    residuals = {
        name: _excess_count(count, global_means[name]) for name, count in counts.items()
    }
    signals = {
        name: _deviation_score(
            value, global_means[name], global_means[f"{name}_square"]
        )
        for name, value in features.items()
    } | {name: _excess_score(col(name)) for name in counts}
    positive_signals = {
        name: greatest(col(f"{name}_signal"), lit(0.0)) for name in signals
    }
    score = F.round(
        sqrt(reduce(add, (value * value for value in positive_signals.values()))), 4
    )
    top_signal = greatest(
        *(
            struct(positive_signals[name].alias("value"), lit(name).alias("name"))
            for name in signals
        )
    )
    anomalies = (
        user_days.withColumns(residuals)
        .select(
            "user_id",
            "event_date",
            *_COUNT_COLUMNS,
            _leave_one_out_sum(lit(1)).alias("other_days"),
            *(
                F.round(value, 4).alias(f"{name}_signal")
                for name, value in signals.items()
            ),
        )
        .withColumns(
            {"anomaly_score": score, "main_signal": top_signal["name"], "calm": -score}
        )
        .filter(col("anomaly_score") >= min_score)
    )
    return with_row_number(
        anomalies, ["calm", "user_id", "event_date"], "anomaly_rank"
    ).drop("calm")


def query_unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which users deviated from their baseline, ranked by anomaly score."""
    return detect_anomalous_user_days(
        *read_tables(spark, data_dir, AUDIT_EVENTS, PII_EVENTS)
    )
