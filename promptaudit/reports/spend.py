"""Spend reports by user, department and cost center."""

from calendar import monthrange
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    row_number,
    zeroifnull,
)

from promptaudit.functions.events import (
    event_month,
    sum_columns,
    total_cost,
    total_events,
    total_tokens,
)
from promptaudit.functions.money import safe_divide, rounded_ratio
from promptaudit.functions.times import format_month
from promptaudit.operators.frames import cast_to_double
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.reports.dimensions import (
    read_events_between,
    read_events_and_dimensions,
    join_dimensions,
)
from promptaudit.sources.schemas import AUDIT_EVENTS, DEPARTMENTS
from promptaudit.sources.scratch import materialize, new_folder
from promptaudit.sources.store import Store, read_tables

UNASSIGNED = "UNASSIGNED"


def spend_per_user(
    events: DataFrame, users: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the exact `total_cost` per known user and billed department."""
    user_costs = events.groupBy("user_id", "department_id").agg(total_cost())
    return join_dimensions(user_costs, users, departments)


def cost_per_user_ranked(
    events: DataFrame, users: DataFrame, departments: DataFrame, top: int = 20
) -> DataFrame:
    """Rank the top spenders by username and department, with the mean cost over all spenders.

    The limit is applied before ranking. Any row that outranks a top-N row is also in the top N,
    so this gives the global rank without sorting all users in a single task.
    """
    spenders = (
        spend_per_user(events, users, departments)
        .groupBy("username", "department_name")
        .agg(*sum_columns("total_cost"))
    )
    avg_cost = spenders.agg(rounded_ratio(F.sum("total_cost"), count("*"), 4)).scalar()
    top_users = spenders.orderBy(
        desc("total_cost"), "username", "department_name"
    ).limit(top)
    return top_users.select(
        "username",
        "department_name",
        F.round("total_cost", 4).cast("double").alias("total_cost"),
        rank()
        .over(Window.orderBy(top_users.total_cost.desc()))
        .cast("bigint")
        .alias("spend_rank"),
        avg_cost.alias("avg_user_cost"),
    ).orderBy("spend_rank", "username", "department_name")


def top_spenders_by_department(
    events: DataFrame, users: DataFrame, departments: DataFrame, top: int = 3
) -> DataFrame:
    """Return each department's top spenders, including ties, and their share of its cost.

    Ranks are computed on distinct amounts, of which only `top` per department are needed. This
    avoids a skewed window partition when all of a department's users tie.
    """
    spend = materialize(
        spend_per_user(events, users, departments).select(
            "department_id", "department_name", "user_id", "username", "total_cost"
        )
    )
    amounts = spend.groupBy("department_id", "total_cost").agg(
        count("*").alias("spenders")
    )
    rank_window = Window.partitionBy("department_id").orderBy(desc("total_cost"))
    ranks = (
        amounts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .withColumn(
            "spend_rank", F.sum("spenders").over(rank_window) - col("spenders") + 1
        )
        .filter(col("spend_rank") <= top)
    )
    totals = spend.groupBy("department_id").agg(
        F.sum("total_cost").alias("department_cost")
    )
    top_amounts = broadcast_if_small(ranks.join(totals, "department_id"))
    return spend.join(top_amounts, ["department_id", "total_cost"]).select(
        "department_name",
        "user_id",
        "username",
        col("total_cost").cast("double"),
        "spend_rank",
        safe_divide(col("total_cost"), col("department_cost")).alias(
            "share_of_department"
        ),
    )


def cost_by_department(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Return tokens, total cost and mean cost per department, including those with no events."""
    totals = events.groupBy("department_id").agg(
        total_events(), total_tokens(), total_cost()
    )
    return departments.join(totals, "department_id", "left").select(
        *DEPARTMENTS.columns,
        zeroifnull("total_events").alias("total_events"),
        zeroifnull("total_tokens").alias("total_tokens"),
        zeroifnull("total_cost").cast("double").alias("total_cost"),
        safe_divide(totals.total_cost, totals.total_events).alias("avg_cost"),
    )


def monthly_chargeback(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate spend by month and cost center. Unknown departments map to 'UNASSIGNED'."""
    token_columns = ("prompt_tokens", "response_tokens")
    month_cost = F.sum("total_cost").over(Window.partitionBy("month"))
    statements = (
        events.groupBy(event_month(), "department_id")
        .agg(total_events(), *sum_columns(*token_columns), total_cost())
        .join(departments, "department_id", "left")
        .groupBy(
            format_month(col("month")).alias("month"),
            coalesce("cost_center", lit(UNASSIGNED)).alias("cost_center"),
        )
        .agg(*sum_columns("total_events", *token_columns, "total_cost"))
        .withColumn("share_of_month", safe_divide(col("total_cost"), month_cost))
    )
    return cast_to_double(statements, "total_cost")


def publish_chargeback(
    spark: SparkSession, star_dir: str, out_dir: str, month: str | None = None
) -> DataFrame:
    """Write the chargeback statements partitioned by month and return all stored statements.

    If `month` ('YYYY-MM') is given, only that partition is overwritten.
    """
    store = Store(spark, star_dir)
    departments = store.require(DEPARTMENTS)
    output_path = f"{out_dir}/chargeback.parquet"
    if month is None:
        statements = monthly_chargeback(store.require(AUDIT_EVENTS), departments)
        statements.write.mode("overwrite").partitionBy("month").parquet(output_path)
    else:
        first_day = datetime.strptime(month, "%Y-%m").date()
        last_day = first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
        statements = monthly_chargeback(
            read_events_between(store, first_day, last_day), departments
        )
        writer = statements.drop("month").write.mode("overwrite")
        writer.parquet(f"{output_path}/month={first_day:%Y-%m}")
    return (
        spark.read.schema(statements.schema)
        .parquet(output_path)
        .select(*statements.columns)
    )


def query_cost_per_user_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by spend, with the average spend per user."""
    return cost_per_user_ranked(*read_events_and_dimensions(spark, data_dir))


def query_top_spenders_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top spenders in each department."""
    return top_spenders_by_department(*read_events_and_dimensions(spark, data_dir))


def query_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total usage and cost per department."""
    return cost_by_department(*read_tables(spark, data_dir, AUDIT_EVENTS, DEPARTMENTS))


def query_monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each cost center's monthly statement."""
    return publish_chargeback(spark, data_dir, new_folder(spark, "chargeback"))
