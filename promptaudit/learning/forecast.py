"""Forecast daily requests and spend with a linear trend and multiplicative weekday seasonality.

The model fits all history with exponentially decaying weights. Events are aggregated to daily
totals first, so the unpartitioned windows below only process one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_diff,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from promptaudit.reports.usage import daily_totals
from promptaudit.sources.schemas import AUDIT_EVENTS
from promptaudit.sources.store import read_table

HORIZON_DAYS = 14
HALF_LIFE_WEEKS = 3


def forecast_daily_spend(
    events: DataFrame,
    start_date: date | None = None,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecasts and actuals for two weeks from `start_date`, fitted on all earlier days.

    Defaults to a backtest on the last two weeks of data. Pass tomorrow's date to forecast
    future days. Days without events are filled with 0.
    """
    start = (
        lit(start_date)
        if start_date
        else date_sub(F.max("event_date"), HORIZON_DAYS - 1)
    )
    map_entry = struct("event_date", struct("total_requests", "total_cost"))
    history_df = daily_totals(events).agg(
        start.alias("start"),
        F.min("event_date").alias("first_seen"),
        map_from_entries(collect_list(map_entry)).alias("totals"),
    )
    first_offset = least(date_diff("first_seen", "start"), lit(0))
    day = date_add("start", col("offset"))
    week = floor(col("offset") / 7).cast("int")
    actual = try_element_at("totals", day)
    daily_df = (
        history_df.filter(isnotnull("first_seen"))
        .withColumn("offset", explode(sequence(first_offset, lit(HORIZON_DAYS - 1))))
        .select(
            day.alias("event_date"),
            week.alias("week"),
            when(week < 0, F.pow(2.0, week / half_life_weeks)).alias("weight"),
            zeroifnull(actual.total_requests).alias("actual_requests"),
            zeroifnull(actual.total_cost).cast("double").alias("actual_cost"),
        )
    )
    for measure in ("requests", "cost"):
        daily_df = _with_forecast(
            daily_df, col(f"actual_{measure}"), f"forecast_{measure}"
        )
    return (
        daily_df.filter(col("week") >= 0).drop("week", "weight").orderBy("event_date")
    )


def _with_forecast(
    daily_df: DataFrame, actual: Column, output_column: str
) -> DataFrame:
    """Fit `baseline * (1 + growth * lead)` with per-weekday means and a shared weekly growth rate.

    `lead` is the week index centred per weekday, so a partial first week does not bias the trend.
    """
    weight = col("weight")
    baseline = col("usual")
    lead = col("lead")

    def weighted_mean(value: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy(*partition_cols)
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    weekday = F.weekday("event_date")
    week = col("week")
    centred_df = daily_df.withColumns(
        {
            "usual": weighted_mean(actual, weekday),
            "lead": week - weighted_mean(week, weekday),
        }
    )
    growth = try_divide(
        weighted_mean((actual - baseline) * baseline * lead),
        weighted_mean(F.pow(baseline * lead, 2)),
    )
    forecast = greatest(baseline * (1 + zeroifnull(growth) * lead), lit(0.0))
    return centred_df.withColumn(output_column, forecast).drop("usual", "lead")


def query_daily_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily request and spend forecast against the last two weeks of actuals."""
    return forecast_daily_spend(read_table(spark, data_dir, AUDIT_EVENTS))
