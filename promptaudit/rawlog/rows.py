"""Validation of raw log rows and their mapping to star schema columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, zeroifnull

from promptaudit.functions.flags import matching_flag_names
from promptaudit.functions.money import MONEY_TYPE
from promptaudit.functions.times import parse_time
from promptaudit.sources.schemas import REQUEST_LOGS, Table
from promptaudit.sources.scratch import new_folder
from promptaudit.sources.store import Store, read_table

QUARANTINE = Table(
    "quarantine",
    {**REQUEST_LOGS.columns, "reasons": "array<string>"},
    key=("id",),
    sorted_by="id",
)


def parse_log_timestamp() -> Column:
    """Parse `log_timestamp`, returning null if it is missing or malformed."""
    return parse_time(col("log_timestamp"))


def _rejection_conditions() -> dict[str, Column]:
    return {
        "null_timestamp": isnull("log_timestamp"),
        "bad_timestamp": isnotnull("log_timestamp") & parse_log_timestamp().isNull(),
        "null_user": isnull("user_id"),
        "null_department": isnull("department"),
        "null_pii_count": isnull("pii_count"),
        "null_action": isnull("log_action"),
    }


def map_to_star_columns(log_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map log rows to star schema columns, with natural keys in place of surrogate keys.

    This is the field mapping between the two layers. PII findings are derived from `label_text`.
    """
    return log_df.select(
        col("id").alias("event_id"),
        parse_log_timestamp().alias("event_timestamp"),
        col("user_id").alias("username"),
        col("department").alias("department_name"),
        (col("pii_count") > 0).cast("int").alias("pii_detected"),
        col("log_action").alias("routing_decision"),
        zeroifnull("input_tokens").alias("prompt_tokens"),
        zeroifnull("output_tokens").alias("response_tokens"),
        zeroifnull("cost_usd").cast(MONEY_TYPE).alias("cost_usd"),
        col("pii_detected").alias("label_text"),
        *extra_cols,
    )


def get_valid_rows(log_df: DataFrame) -> DataFrame:
    """Return the log rows that pass validation, mapped to star schema columns."""
    return map_to_star_columns(
        log_df.filter(~reduce(or_, _rejection_conditions().values()))
    )


def get_rejected_rows(log_df: DataFrame) -> DataFrame:
    """Return the log rows that fail validation, with their original columns and all `reasons`."""
    conditions = _rejection_conditions()
    return log_df.filter(reduce(or_, conditions.values())).withColumn(
        "reasons", matching_flag_names(conditions)
    )


def parse_log_rows(log_df: DataFrame) -> DataFrame:
    """Validate all rows and map them to star schema columns in one pass.

    For invalid rows, the `rejected` struct holds the original row and its `reasons`.
    """
    conditions = _rejection_conditions()
    quarantine_row = struct(
        *REQUEST_LOGS.columns, matching_flag_names(conditions).alias("reasons")
    )
    return map_to_star_columns(
        log_df, when(reduce(or_, conditions.values()), quarantine_row).alias("rejected")
    )


def quarantine_rejects(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Write the rejected rows as the quarantine table in `out_dir`, without loading the star schema."""
    store = Store(spark, out_dir)
    quarantine_df = store.replace(
        QUARANTINE, get_rejected_rows(read_table(spark, log_dir, REQUEST_LOGS))
    )
    store.commit()
    return quarantine_df.select("id", "log_timestamp", "reasons")


def query_raw_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log rows and return them with their rejection reasons."""
    return quarantine_rejects(spark, data_dir, new_folder(spark, "rejects"))
