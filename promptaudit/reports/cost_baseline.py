"""Outlier-robust cost baseline per department.

Uses sigma clipping: remove every cost above the mean plus three standard deviations, and iterate
until nothing more is removed. The retained costs are always those up to some threshold, so each
department's state is a single number and all work is done on the cost histogram.

To run several iterations in one Spark pass, each pass collects a department's highest remaining
costs and clips them in descending order. Most departments converge within that tail; the rest
continue in further passes, with no cap on the number of passes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_multiply,
    when,
)

from promptaudit.functions.events import is_cleared
from promptaudit.functions.money import safe_divide
from promptaudit.operators.frames import union_all
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.reports.cost_outliers import cost_histogram
from promptaudit.sources.schemas import AUDIT_EVENTS
from promptaudit.sources.scratch import materialize
from promptaudit.sources.store import read_table

SIGMAS = 3
# Spark applies a top-k limit on the map side for up to this many rows per group.
TAIL_COSTS = 1000

_MICROS = 1_000_000
_INTEGER_DECIMAL = "decimal(38,0)"


def robust_cost_baseline(events: DataFrame, tail_costs: int = TAIL_COSTS) -> DataFrame:
    """Compute the sigma-clipped mean and upper limit of cleared, positive costs per department.

    `rounds` counts the iterations that removed outliers. `tail_costs` only affects performance.
    """
    histogram = cost_histogram(events.filter(is_cleared() & (col("cost_usd") > 0)))
    remaining = histogram.select(
        "department_id",
        (col("cost_usd") * _MICROS).cast("bigint").alias("cost"),
        "events",
        lit(0).alias("rounds"),
    )
    converged = []
    while True:
        clip_states = materialize(_sigma_clip_tails(remaining, tail_costs))
        converged.append(clip_states.filter(isnotnull("highest_kept")))
        unconverged = clip_states.filter(isnull("highest_kept"))
        if unconverged.isEmpty():
            break
        pending_states = broadcast_if_small(
            unconverged.select("department_id", "judge", "rounds")
        )
        remaining = materialize(
            remaining.drop("rounds")
            .join(pending_states, "department_id")
            .filter(~_is_outlier(col("cost"), col("judge")))
            .drop("judge")
        )

    initial_counts = histogram.groupBy("department_id").agg(
        F.sum("events").alias("events")
    )
    moments = col("kept")
    mean = safe_divide(moments.total, moments.n)
    threshold = mean + SIGMAS * safe_divide(sqrt(_scaled_variance(moments)), moments.n)
    return (
        union_all(converged)
        .join(initial_counts, "department_id")
        .select(
            "department_id",
            moments.n.alias("kept_events"),
            (col("events") - moments.n).alias("removed_events"),
            "rounds",
            (mean / _MICROS).alias("baseline_cost"),
            (greatest(threshold, "highest_kept") / _MICROS).alias("cost_limit"),
        )
    )


def _sigma_clip_tails(histogram: DataFrame, tail_costs: int) -> DataFrame:
    """Sigma-clip each department's highest costs in descending order.

    `kept` holds the moments of the costs retained so far, and `judge` holds the moments that set
    the current iteration's threshold. Clipping stops at the first non-outlier, `highest_kept`.
    """
    cost_desc_window = Window.partitionBy("department_id").orderBy(desc("cost"))
    tails = (
        histogram.withColumn("place", row_number().over(cost_desc_window))
        .filter(col("place") <= tail_costs)
        .groupBy("department_id")
        .agg(
            sort_array(collect_list(struct("cost", "events")), asc=False).alias("tail")
        )
    )
    moments = _moments(*map(F.sum, _moment_terms(col("cost"), col("events"))))
    totals = histogram.groupBy("department_id", "rounds").agg(moments.alias("kept"))

    def make_state(
        retained: Column,
        threshold_moments: Column,
        iterations: Column,
        max_inlier: Column,
    ) -> Column:
        return struct(
            retained.alias("kept"),
            threshold_moments.alias("judge"),
            iterations.alias("rounds"),
            max_inlier.cast("bigint").alias("highest_kept"),
        )

    def clip_entry(acc: Column, entry: Column) -> Column:
        retained, null_cost = acc.kept, lit(None)
        n, total, squares = _moment_terms(entry.cost, entry.events)
        clipped = _moments(
            retained.n - n, retained.total - total, retained.squares - squares
        )
        return (
            when(acc.highest_kept.isNotNull(), acc)
            .when(
                _is_outlier(entry.cost, acc.judge),
                make_state(clipped, acc.judge, acc.rounds, null_cost),
            )
            .when(
                _is_outlier(entry.cost, retained),
                make_state(clipped, retained, acc.rounds + 1, null_cost),
            )
            .otherwise(make_state(retained, retained, acc.rounds, entry.cost))
        )

    null_moments = _moments(lit(None), lit(None), lit(None))
    initial_state = make_state(col("kept"), null_moments, col("rounds"), lit(None))
    final_state = aggregate("tail", initial_state, clip_entry).alias("walk")
    return (
        tails.join(totals, "department_id")
        .select("department_id", final_state)
        .select("department_id", "walk.*")
    )


def _moment_terms(cost: Column, event_count: Column) -> tuple[Column, Column, Column]:
    """Return one histogram entry's contribution to the count, sum and sum of squares."""
    total = cost.cast(_INTEGER_DECIMAL) * event_count
    return event_count, total, total * cost


def _moments(n: Column, total: Column, squares: Column) -> Column:
    return struct(
        n.cast("bigint").alias("n"),
        total.cast(_INTEGER_DECIMAL).alias("total"),
        squares.cast(_INTEGER_DECIMAL).alias("squares"),
    )


def _exact_scaled_variance(moments: Column) -> Column:
    """Return the variance times n squared as an exact integer, or null on 38-digit overflow."""
    return try_multiply(moments.squares, moments.n) - try_multiply(
        moments.total, moments.total
    )


def _scaled_variance(moments: Column) -> Column:
    estimate = moments.squares.cast("double") * moments.n - F.pow(moments.total, 2)
    return coalesce(
        _exact_scaled_variance(moments).cast("double"), greatest(estimate, lit(0.0))
    )


def _is_outlier(cost: Column, moments: Column) -> Column:
    """Check whether `cost` is more than `SIGMAS` standard deviations above the mean.

    Uses integer arithmetic unless it overflows, because a cost can lie exactly on the threshold.
    For example, with nine equal costs and one higher, the higher has a z-score of exactly three.
    """
    deviation = cost.cast(_INTEGER_DECIMAL) * moments.n - moments.total
    squared_threshold = try_multiply(_exact_scaled_variance(moments), lit(SIGMAS**2))
    exact_check = try_multiply(deviation, deviation) > squared_threshold
    return (deviation > 0) & coalesce(
        exact_check, deviation > SIGMAS * sqrt(_scaled_variance(moments))
    )


def query_robust_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's baseline request cost, excluding outliers."""
    return robust_cost_baseline(read_table(spark, data_dir, AUDIT_EVENTS))
